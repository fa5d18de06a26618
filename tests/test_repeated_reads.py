"""Tables that several parts of a result need are computed once, and odd rows don't change what comes out."""

from __future__ import annotations

import datetime as dt

import pytest

from pulseframe.config import WorkloadConfig
from pulseframe.operators import gaze

START = dt.datetime(2024, 1, 1, 8)


def in_plan(df, step: str) -> int:
    """How often a kind of step stands in the plan of ``df`` before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count(step)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_gaze_at_each_level_reads_steps_and_levels_once_computed(spark):
    # made up: two levels an hour apart, in blocks of ten minutes, and a sample without a recording
    levels = [(1, 1, at(0), "Normal"), (1, 2, at(3600), "High"), (1, 3, at(3600), "Elevated"), (1, 4, at(3700), "High"), (None, 5, at(0), "High")]
    levels = spark.createDataFrame(levels, "recording_id long, sample_id long, ts timestamp_ntz, workload_level string")
    times = [-1, 0, 0, 1800, 3599, 3600, 3700, 3700.000001, 9000]
    frames = [(1, i, at(s), float(i), i % 3 == 0, 2.0 + i) for i, s in enumerate(times)]
    # and frames of a recording without samples, and of none
    frames += [(2, 0, at(0), 1.0, True, 3.0), (None, 0, at(0), 1.0, True, 3.0)]
    columns = "recording_id long, frame_number long, ts timestamp_ntz, step double, blink_onset boolean, pupil double"
    cfg = WorkloadConfig(time_block_s=600)
    steps = spark.createDataFrame(frames, columns).selectExpr("*", "step < 4 AS fixation", "floor(unix_seconds(cast(ts AS timestamp)) / 600) AS tblock")
    # each is itself the result of a shuffle, which must not be in the plan again
    found = gaze.gaze_by_workload_level(steps.repartition(3), levels.repartition(3), cfg)
    assert in_plan(found, "REPARTITION_BY_NUM") == 0
    got = {(r.recording_id, r.workload_level): tuple(r)[2:] for r in found.collect()}
    assert got == {(1, "Normal"): (4, 3 / 4, 1, 4.5), (1, "Elevated"): (1, 0.0, 0, 7.0), (1, "High"): (1, 0.0, 1, 8.0)}
