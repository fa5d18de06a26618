"""Workload intervals: runs of consecutive kept samples at high workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.blocks import running_total

KEY = "recording_id"
HIGH_LEVELS = ("High", "Critical")


def workload_intervals(features: DataFrame, levels: tuple[str, ...] = HIGH_LEVELS) -> DataFrame:
    """Maximal runs of kept samples whose level is in ``levels``, with peak index.

    Runs are gaps and islands over the kept rank ``rn``: among the matching
    samples ``rn - rank`` is constant inside a run.
    """
    matching = features.filter(F.col("workload_level").isin(*levels))
    ranked = running_total(matching, [KEY], "kblock", ["rn"], F.lit(1), "_rank")
    runs = (
        ranked.withColumn("_run", F.col("rn") - F.col("_rank"))
        .groupBy(KEY, "_run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("samples"),
            F.max("cognitive_load_index").alias("peak_index"),
            F.max((F.col("workload_level") == "Critical").cast("int")).alias("_crit"),
            F.min("kblock").alias("_block"),
        )
    )
    numbered = running_total(runs, [KEY], "_block", ["_run"], F.lit(1), "interval")
    return numbered.select(
        KEY,
        F.col("interval").cast("int").alias("interval"),
        "start_ts",
        "end_ts",
        "samples",
        "peak_index",
        (F.col("_crit") == 1).alias("critical"),
    )
