"""Rows shuffled by block are dealt to more tasks as a table grows, so no task holds ever more of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pulseframe.operators import blocks
from pulseframe.plans.workload import Workload


def largest_task(df) -> int:
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


def test_tasks_stay_small_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 500)
    # one sample a minute, made up for the test
    time = F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, 0, cast(id AS int))")
    rows = spark.range(30_000).select(
        F.col("id").alias("sample_id"), (F.col("id") % 2).alias("recording_id"), time.alias("ts"),
        (F.col("id") % 7 + 92.0).cast("double").alias("spo2"), (F.col("id") % 11 + 70.0).cast("double").alias("pulse_rate"),
    )
    w = Workload(rows)
    for step in (w.unranked, w.flagged):
        assert step.count() == 30_000
        assert largest_task(step) < 2_000
