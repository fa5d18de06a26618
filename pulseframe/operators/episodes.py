"""Runs of low SpO2 and of fast pulse over valid samples, and what relates to them.

A run is a maximal sequence of consecutive valid samples meeting a condition,
regardless of time gaps.  Runs are found without a per-recording window:
among the matching samples, ``position - rank`` is constant inside a run and
different between runs (gaps and islands), and both numbers come from
block-wise running counts.  Episodes of one kind never overlap.

Interval lookups (samples, frames or episodes inside an episode) join on
``(recording_id, time bucket)``: each interval is listed in every bucket it
touches and rows meet only the intervals of their own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.functions.columns import epoch_seconds, seconds_between, truncate
from pulseframe.operators.blocks import (
    interval_buckets,
    next_match,
    previous_row,
    running_total,
    spread_to_blocks,
)

KEY = "recording_id"


def condition_runs(
    valid: DataFrame, condition: Column, aggs: list[Column], carry: list[str] | None = None
) -> DataFrame:
    """One row per run of ``condition`` with ``episode``, bounds, count and ``aggs``.

    ``valid`` must carry ``position`` and ``tblock`` (see ``valid_samples``).
    ``carry`` columns are taken from the run's last sample.
    """
    matching = valid.filter(condition)
    ranked = running_total(matching, [KEY], "tblock", ["position"], F.lit(1), "_rank")
    ranked = ranked.withColumn("_run", F.col("position") - F.col("_rank"))
    last_aggs = [F.max_by(c, F.col("position")).alias(c) for c in carry or []]
    runs = ranked.groupBy(KEY, "_run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("samples"),
        F.min("tblock").alias("_block"),
        *aggs,
        *last_aggs,
    )
    numbered = running_total(runs, [KEY], "_block", ["_run"], F.lit(1), "episode")
    numbered = numbered.withColumn("episode", F.col("episode").cast("int"))
    return numbered.withColumn(
        "duration_s", seconds_between("start_ts", "end_ts")
    ).drop("_run", "_block")


def severity(min_spo2: Column, cfg: WorkloadConfig = DEFAULT) -> Column:
    return (
        F.when(min_spo2 <= cfg.severe_at_most, "severe")
        .when(min_spo2 <= cfg.moderate_at_most, "moderate")
        .otherwise("mild")
    )


def hypoxemia_episodes(valid: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Runs of SpO2 below the hypoxemia cut with bounds, lowest SpO2, peak pulse, severity."""
    runs = condition_runs(
        valid,
        F.col("spo2") < F.lit(cfg.hypoxemia_below),
        [F.min("spo2").alias("min_spo2"), F.max("pulse_rate").alias("max_pulse")],
    )
    return runs.select(
        KEY,
        "episode",
        "start_ts",
        "end_ts",
        "duration_s",
        "samples",
        "min_spo2",
        "max_pulse",
        severity(F.col("min_spo2"), cfg).alias("severity"),
    )


def elevated_pulse_episodes(valid: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Runs of pulse above the cut with bounds, peak pulse, lowest SpO2 and a spike flag."""
    runs = condition_runs(
        valid,
        F.col("pulse_rate") > F.lit(cfg.pulse_above),
        [F.max("pulse_rate").alias("max_pulse"), F.min("spo2").alias("min_spo2")],
    )
    return runs.select(
        KEY,
        "episode",
        "start_ts",
        "end_ts",
        "duration_s",
        "samples",
        "max_pulse",
        "min_spo2",
        (F.col("samples") == 1).alias("brief"),
    )


def episode_recovery(valid: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """For each hypoxemia episode, the first later sample back at the recovery level."""
    with_next = next_match(
        valid,
        [KEY],
        "tblock",
        ["ts", "sample_id"],
        F.when(F.col("spo2") >= F.lit(cfg.recovery_spo2), F.col("ts")),
        "recovered_ts",
    )
    runs = condition_runs(
        with_next, F.col("spo2") < F.lit(cfg.hypoxemia_below), [], ["recovered_ts"]
    )
    return runs.select(
        KEY,
        "episode",
        "end_ts",
        "recovered_ts",
        seconds_between("end_ts", "recovered_ts").alias("recovery_s"),
    )


def _bucketed(intervals: DataFrame, width_s: int, name: str = "tblock") -> DataFrame:
    return intervals.withColumn(name, F.explode(interval_buckets(F.col("start_ts"), F.col("end_ts"), width_s)))


def rows_in_intervals(
    rows: DataFrame, intervals: DataFrame, width_s: int, block: str = "tblock"
) -> DataFrame:
    """Pairs of a row and an interval of the same recording with start <= ts <= end.

    ``rows`` must carry the time bucket ``block`` of their ``ts`` for the same
    ``width_s``; each interval is repeated for every bucket it touches.
    """
    spread = _bucketed(intervals, width_s, block)
    joined = rows.join(spread, [KEY, block])
    return joined.filter((F.col("ts") >= F.col("start_ts")) & (F.col("ts") <= F.col("end_ts")))


def pulse_episode_overlap(
    valid: DataFrame, pulse_eps: DataFrame, hypox_eps: DataFrame, cfg: WorkloadConfig = DEFAULT
) -> DataFrame:
    """Lowest SpO2 during each pulse episode and the hypoxemia episodes it meets."""
    inside = rows_in_intervals(
        valid.select(KEY, "tblock", "ts", "spo2"),
        pulse_eps.select(KEY, "episode", "start_ts", "end_ts"),
        cfg.time_block_s,
    )
    lowest = inside.groupBy(KEY, "episode").agg(F.min("spo2").alias("lowest_spo2"))
    p = _bucketed(pulse_eps.select(KEY, "episode", "start_ts", "end_ts"), cfg.time_block_s)
    h = _bucketed(
        hypox_eps.select(KEY, F.col("episode").alias("h_episode"), "start_ts", "end_ts"),
        cfg.time_block_s,
    ).withColumnsRenamed({"start_ts": "h_start", "end_ts": "h_end"})
    pairs = (
        p.join(h, [KEY, "tblock"])
        .filter((F.col("h_start") <= F.col("end_ts")) & (F.col("start_ts") <= F.col("h_end")))
        .groupBy(KEY, "episode")
        .agg(F.count_distinct("h_episode").alias("overlapping_hypoxemia"))
    )
    out = (
        pulse_eps.select(KEY, "episode", "duration_s", "start_ts")
        .join(lowest, [KEY, "episode"], "left")
        .join(pairs, [KEY, "episode"], "left")
        .withColumn("overlapping_hypoxemia", F.coalesce("overlapping_hypoxemia", F.lit(0)).cast("long"))
        .withColumn("with_hypoxemia", F.col("overlapping_hypoxemia") > 0)
    )
    return out


def overlap_session_summary(overlap: DataFrame) -> DataFrame:
    """Per recording: pulse episodes with and without hypoxemia, and the longest one."""
    longest_key = F.struct((-F.col("duration_s")).alias("d"), F.col("start_ts").alias("s"))
    return overlap.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if("with_hypoxemia").alias("with_hypoxemia"),
        F.count_if(~F.col("with_hypoxemia")).alias("without_hypoxemia"),
        F.min_by("episode", longest_key).alias("longest_episode"),
        F.max("duration_s").alias("longest_duration_s"),
    )


def time_in_range(valid: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Share of valid samples with SpO2 and with pulse inside their bands (inclusive)."""
    s_lo, s_hi = cfg.spo2_range
    p_lo, p_hi = cfg.pulse_range
    return valid.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.col("spo2").between(s_lo, s_hi).cast("double")).alias("spo2_in_range"),
        F.avg(F.col("pulse_rate").between(p_lo, p_hi).cast("double")).alias("pulse_in_range"),
    )


def session_extremes(valid: DataFrame) -> DataFrame:
    """Every sample at the recording's lowest SpO2 and at its highest pulse."""
    ext = valid.groupBy(KEY).agg(F.min("spo2").alias("_lo"), F.max("pulse_rate").alias("_hi"))
    rows = spread_to_blocks(valid, [KEY], "tblock", ext)
    low = rows.filter(F.col("spo2") == F.col("_lo")).select(
        KEY, F.lit("lowest_spo2").alias("kind"), "sample_id", "ts", F.col("_lo").alias("value")
    )
    high = rows.filter(F.col("pulse_rate") == F.col("_hi")).select(
        KEY, F.lit("highest_pulse").alias("kind"), "sample_id", "ts", F.col("_hi").alias("value")
    )
    return low.unionByName(high)


def hourly_vitals_rollup(valid: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Per recording and clock hour: samples, SpO2 mean and min, pulse mean and max, low share."""
    hour = truncate("ts", "1 hour")
    return valid.groupBy(KEY, hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("spo2").alias("mean_spo2"),
        F.min("spo2").alias("min_spo2"),
        F.avg("pulse_rate").alias("mean_pulse"),
        F.max("pulse_rate").alias("max_pulse"),
        F.avg((F.col("spo2") < F.lit(cfg.hypoxemia_below)).cast("double")).alias("low_share"),
    )



def episode_timeline(
    hypox_eps: DataFrame, pulse_eps: DataFrame, detected: DataFrame, cfg: WorkloadConfig = DEFAULT
) -> DataFrame:
    """Hypoxemia and elevated-pulse episodes and detected periods of each recording, in time order.

    Items are ordered by ``(start_ts, kind)``; one kind never has two items
    starting together.  ``item`` numbers them from 1 and ``gap_s`` is the time
    from the previous item's end to this item's start (negative when they
    overlap, null for the first).  Numbering and the previous item are found
    block-wise on the start's time bucket, so a recording with very many
    episodes is spread over many tasks.
    """
    def items(df: DataFrame, kind: str, name: Column) -> DataFrame:
        return df.select(KEY, F.lit(kind).alias("kind"), name.alias("name"), "start_ts", "end_ts")

    all_items = (
        items(hypox_eps, "hypoxemia", F.concat(F.lit("hypoxemia_"), F.col("episode").cast("string")))
        .unionByName(
            items(pulse_eps, "elevated_pulse", F.concat(F.lit("elevated_pulse_"), F.col("episode").cast("string")))
        )
        .unionByName(items(detected, "detected_period", F.col("period")))
        .withColumn("_block", F.floor(epoch_seconds("start_ts") / F.lit(cfg.time_block_s)).cast("long"))
    )
    order = ["start_ts", "kind", "end_ts", "name"]
    numbered = running_total(all_items, [KEY], "_block", order, F.lit(1), "item")
    with_prev = previous_row(numbered, [KEY], "_block", order, ["end_ts"])
    return with_prev.select(
        KEY,
        F.col("item").cast("int").alias("item"),
        "kind",
        "name",
        "start_ts",
        "end_ts",
        seconds_between("prev_end_ts", "start_ts").alias("gap_s"),
    )
