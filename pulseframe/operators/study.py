"""Results over many recordings: courses around episodes, effects of protocol periods, device faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.functions.columns import finite, micros_between, seconds_between, truncate
from pulseframe.operators.blocks import previous_row, running_total, spread_to_blocks
from pulseframe.operators.clean import time_block
from pulseframe.operators.episodes import condition_runs, hypoxemia_episodes, rows_in_intervals
from pulseframe.operators.periods import recording_periods

KEY = "recording_id"
PROBE_OFF_SPO2 = 0.0
ERROR_PULSE = 255.0
MEASURES = ("spo2", "pulse_rate", "cognitive_load_index")


def without_faults(samples: DataFrame) -> DataFrame:
    """Samples other than those of a probe that was off or a device that reports an error."""
    return samples.filter(~F.coalesce((F.col("spo2") == PROBE_OFF_SPO2) | (F.col("pulse_rate") == ERROR_PULSE), F.lit(False)))


def hypoxemia_response_profile(
    valid: DataFrame,
    cfg: WorkloadConfig = DEFAULT,
    quiet_minutes: int = 5,
    before_minutes: int = 5,
    after_minutes: int = 15,
) -> DataFrame:
    """Mean SpO2 and pulse by minute from the onset of hypoxemia, per severity.

    ``valid`` holds valid samples of working devices.  An episode is an onset
    if the one before ended over ``quiet_minutes`` earlier.  A sample near
    several onsets serves each of them, and every onset weighs the same.
    """
    minutes = lambda n: F.make_dt_interval(mins=F.lit(n))
    found = hypoxemia_episodes(valid, cfg).withColumn("tblock", time_block("start_ts", cfg))
    found = previous_row(found, [KEY], "tblock", ["start_ts", "episode"], ["end_ts"])
    onsets = found.filter(F.col("prev_end_ts").isNull() | (F.col("start_ts") > F.col("prev_end_ts") + minutes(quiet_minutes)))
    windows = onsets.select(
        KEY,
        "episode",
        "severity",
        F.col("start_ts").alias("onset"),
        (F.col("start_ts") - minutes(before_minutes)).alias("start_ts"),
        (F.col("start_ts") + minutes(after_minutes) - F.expr("INTERVAL 1 MICROSECOND")).alias("end_ts"),
    )
    near = rows_in_intervals(valid.select(KEY, "tblock", "ts", "spo2", "pulse_rate"), windows, cfg.time_block_s)
    offset = F.floor(micros_between("onset", "ts") / 60_000_000).cast("int")
    per_onset = near.groupBy(KEY, "episode", "severity", offset.alias("offset_minute")).agg(
        F.avg("spo2").alias("spo2"), F.avg("pulse_rate").alias("pulse_rate")
    )
    return per_onset.groupBy("severity", "offset_minute").agg(
        F.count(F.lit(1)).alias("onsets"), F.avg("spo2").alias("mean_spo2"), F.avg("pulse_rate").alias("mean_pulse")
    )


def protocol_period_effects(
    features: DataFrame, recordings: DataFrame, schedule: DataFrame, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Per protocol period and measure: how far recordings differ in it from their own baseline.

    The baseline is the mean over samples in none of the recording's periods;
    periods may overlap.  Each recording's periods travel to its blocks of
    samples as one array, so a sample finds its periods without another join.
    """
    period = F.struct("period", "start_ts", "end_ts")
    periods = recording_periods(features, recordings, schedule).groupBy(KEY).agg(F.collect_set(period).alias("periods"))
    rows = spread_to_blocks(features.select(KEY, "kblock", "ts", *measures), [KEY], "kblock", periods)
    inside = F.transform(
        F.filter("periods", lambda p: F.col("ts").between(p["start_ts"], p["end_ts"])), lambda p: p["period"]
    )
    means = rows.select(KEY, F.explode_outer(inside).alias("period"), *measures).groupBy(KEY, "period").agg(
        *[F.avg(m).alias(m) for m in measures]
    )
    baseline = means.filter(F.col("period").isNull()).select(KEY, *[F.col(m).alias(f"base_{m}") for m in measures])
    differences = (
        means.filter(F.col("period").isNotNull())
        .join(baseline, KEY)
        .join(recordings.select(KEY, "protocol"), KEY)
        .select("protocol", "period", _long(measures, lambda m: F.col(m) - F.col(f"base_{m}")))
        .select("protocol", "period", "m.*")
    )
    effects = differences.groupBy("protocol", "period", "measure").agg(
        F.count("value").alias("recordings"), F.avg("value").alias("mean_difference"), F.stddev_samp("value").alias("std_difference")
    )
    listed = schedule.select("protocol", "period").distinct()
    listed = listed.select("protocol", "period", F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    return listed.join(effects, ["protocol", "period", "measure"], "left").fillna(0, ["recordings"])


def complete_study_samples(valid: DataFrame, uploaded: DataFrame) -> DataFrame:
    """The device feed together with the uploaded samples that it lacks.

    ``uploaded`` holds parsed file lines (see ``sources.landing``).  Files
    carry whole seconds, so a line repeats a feed sample of the same values
    within its second; equal lines count once, however many files hold them.
    """
    key = [KEY, "ts", "spo2", "pulse_rate"]
    lines = uploaded.filter(F.col("valid") & F.col(KEY).isNotNull()).select(*key).dropDuplicates()
    known = valid.select(KEY, truncate("ts", "1 second").alias("ts"), "spo2", "pulse_rate").distinct()
    feed = valid.select(KEY, "sample_id", *key[1:], F.lit("feed").alias("source"))
    new = lines.join(known, key, "left_anti").withColumn("source", F.lit("file"))
    return feed.unionByName(new, allowMissingColumns=True)


def _long(measures: tuple[str, ...], value) -> Column:
    """One row per measure, as struct ``m`` of measure and value."""
    return F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), value(m).alias("value")) for m in measures])).alias("m")


def device_fault_report(samples: DataFrame, recordings: DataFrame, valid: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Per device model: faulty samples, and hypoxemia episodes that are nothing but a probe that was off."""
    off, error = F.col("spo2") == PROBE_OFF_SPO2, F.col("pulse_rate") == ERROR_PULSE
    unusable = F.col("ts").isNull() | ~finite("spo2") | ~finite("pulse_rate")
    faulty = F.coalesce(off, F.lit(False)) | F.coalesce(error, F.lit(False)) | unusable
    each = samples.select(KEY, "sample_id", "ts", "spo2", "pulse_rate").dropDuplicates([KEY, "sample_id"])
    faults = each.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(off).alias("probe_off"),
        F.count_if(error).alias("error_codes"),
        F.count_if(unusable).alias("unusable"),
        F.count_if(faulty).alias("faulty"),
    )
    runs = condition_runs(valid, F.col("spo2") < cfg.hypoxemia_below, [F.max("spo2").alias("highest")])
    found = runs.groupBy(KEY).agg(F.count(F.lit(1)).alias("episodes"), F.count_if(F.col("highest") == PROBE_OFF_SPO2).alias("false_episodes"))
    counts = ("samples", "probe_off", "error_codes", "unusable", "faulty", "episodes", "false_episodes")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    per_model = (
        recordings.select(KEY, "device_model")
        .join(faults, KEY, "left")
        .join(found, KEY, "left")
        .groupBy("device_model")
        .agg(F.count(F.lit(1)).alias("recordings"), *map(total, counts))
    )
    share = F.try_divide(F.col("faulty").cast("double"), F.col("samples")).alias("fault_share")
    return per_model.select("device_model", "recordings", *counts[:4], share, *counts[5:])


def unfiltered_hypoxemia_periods(
    valid: DataFrame, recordings: DataFrame, cfg: WorkloadConfig = DEFAULT, gap_factor: float = 2.0
) -> DataFrame:
    """Long runs of low SpO2 over all valid samples, outliers included, that never cross a gap.

    A gap is a distance of more than ``gap_factor`` nominal sample periods;
    recordings that aren't listed have none.  A run begins where a low sample
    follows a normal one, a gap or nothing, also across the edge of a block.
    """
    order = ["ts", "sample_id"]
    low = lambda c: F.col(c) < F.lit(cfg.low_spo2)
    rows = previous_row(valid.select(KEY, "tblock", *order, "spo2"), [KEY], "tblock", order, ["ts", "spo2"])
    periods = valid.select(KEY).distinct().join(recordings.select(KEY, "sample_period_s"), KEY, "left")
    rows = spread_to_blocks(rows, [KEY], "tblock", periods)
    gap = F.coalesce(seconds_between("prev_ts", "ts") > F.lit(gap_factor) * F.col("sample_period_s"), F.lit(False))
    begins = low("spo2") & (F.col("prev_ts").isNull() | ~low("prev_spo2") | gap)
    numbered = running_total(rows, [KEY], "tblock", order, begins.cast("int"), "run")
    runs = numbered.filter(low("spo2")).groupBy(KEY, "run").agg(
        F.count(F.lit(1)).alias("samples"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.min("spo2").alias("lowest_spo2")
    )
    name = F.concat(F.lit("detected_hypoxemia_"), F.col("run").cast("string")).alias("period")
    return runs.filter(F.col("samples") > cfg.detected_min_rows).select(KEY, name, "samples", "start_ts", "end_ts", "lowest_spo2")
