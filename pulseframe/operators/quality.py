"""Feed quality: sampling gaps, conflicting timestamps and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.columns import seconds_between
from pulseframe.operators.blocks import previous_row, spread_to_blocks

KEY = "recording_id"


def sampling_gaps(valid: DataFrame, recordings: DataFrame, factor: float = 2.0) -> DataFrame:
    """Consecutive valid samples further apart than ``factor`` nominal periods."""
    with_prev = previous_row(valid, [KEY], "tblock", ["ts", "sample_id"], ["sample_id", "ts"])
    periods = recordings.select(KEY, "sample_period_s")
    with_period = spread_to_blocks(with_prev, [KEY], "tblock", periods)
    gap = seconds_between("prev_ts", "ts")
    return with_period.filter(
        F.col("prev_ts").isNotNull() & (gap > F.lit(factor) * F.col("sample_period_s"))
    ).select(
        KEY,
        F.col("prev_sample_id"),
        F.col("prev_ts"),
        F.col("ts").alias("next_ts"),
        gap.alias("gap_s"),
    )


def conflicting_timestamps(samples: DataFrame) -> DataFrame:
    """Times held by two or more distinct samples of a recording, with value counts.

    Copies of a sample repeat its values, so distinct counts need no prior
    de-duplication; NaN counts as one value.
    """
    return (
        samples.filter(F.col("ts").isNotNull())
        .groupBy(KEY, "ts")
        .agg(
            F.count_distinct("sample_id").alias("samples"),
            F.count_distinct("spo2").alias("spo2_values"),
            F.count_distinct("pulse_rate").alias("pulse_values"),
        )
        .filter(F.col("samples") >= 2)
    )


def late_sample_report(samples: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per recording: rows, distinct samples, repeats, late samples and largest delay."""
    delay = seconds_between("ts", "ingested_at")
    late_id = F.when(F.col("ts").isNotNull() & (delay > F.lit(late_after_s)), F.col("sample_id"))
    return (
        samples.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("sample_id").alias("samples"),
            F.count_distinct(late_id).alias("late"),
            F.max(delay).alias("max_delay_s"),
        )
        .select(
            KEY,
            "rows",
            "samples",
            (F.col("rows") - F.col("samples")).alias("repeats"),
            "late",
            "max_delay_s",
        )
    )
