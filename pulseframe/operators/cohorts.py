"""Roll-ups over recordings: sites and subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.columns import site_key
from pulseframe.operators.blocks import spread_to_blocks

KEY = "recording_id"
SIGNALS = ("spo2", "pulse_rate")


def site_summary(
    recordings: DataFrame,
    valid: DataFrame,
    in_range: DataFrame,
    hypox_eps: DataFrame,
    pulse_eps: DataFrame,
) -> DataFrame:
    """Per cleaned site name: recordings, subjects, samples, SpO2 in range, episodes."""
    per_rec = (
        recordings.select(KEY, site_key("site").alias("site_key"), "subject_code")
        .join(valid.groupBy(KEY).agg(F.count(F.lit(1)).alias("_samples")), KEY, "left")
        .join(in_range.select(KEY, "spo2_in_range"), KEY, "left")
        .join(hypox_eps.groupBy(KEY).agg(F.count(F.lit(1)).alias("_hyp")), KEY, "left")
        .join(pulse_eps.groupBy(KEY).agg(F.count(F.lit(1)).alias("_pul")), KEY, "left")
    )
    return per_rec.groupBy("site_key").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.count_distinct("subject_code").alias("subjects"),
        F.coalesce(F.sum("_samples"), F.lit(0)).cast("long").alias("samples"),
        F.avg("spo2_in_range").alias("mean_spo2_in_range"),
        F.coalesce(F.sum("_hyp"), F.lit(0)).cast("long").alias("hypoxemia_episodes"),
        F.coalesce(F.sum("_pul"), F.lit(0)).cast("long").alias("pulse_episodes"),
    )


def subject_episode_burden(recordings: DataFrame, hypox_eps: DataFrame) -> DataFrame:
    """Per subject across recordings: episodes, total and longest duration, lowest SpO2."""
    recs = recordings.filter(F.col("subject_code").isNotNull()).select(KEY, "subject_code")
    per_rec = hypox_eps.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_eps"),
        F.sum("duration_s").alias("_total"),
        F.max("duration_s").alias("_longest"),
        F.min("min_spo2").alias("_lowest"),
    )
    return (
        recs.join(per_rec, KEY, "left")
        .groupBy("subject_code")
        .agg(
            F.count(F.lit(1)).alias("recordings"),
            F.coalesce(F.sum("_eps"), F.lit(0)).cast("long").alias("episodes"),
            F.coalesce(F.sum("_total"), F.lit(0.0)).alias("total_duration_s"),
            F.max("_longest").alias("longest_duration_s"),
            F.min("_lowest").alias("lowest_spo2"),
        )
    )


def approx_site_percentiles(
    valid: DataFrame, recordings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of both signals per cleaned site."""
    sites = recordings.select(KEY, site_key("site").alias("site_key"))
    rows = spread_to_blocks(valid.select(KEY, "tblock", *SIGNALS), [KEY], "tblock", sites)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in SIGNALS])
    )
    long = rows.select("site_key", stacked.alias("s")).select("site_key", "s.signal", "s.value")
    qs = F.percentile_approx("value", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), accuracy)
    return (
        long.groupBy("site_key", "signal")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(
            "site_key",
            "signal",
            "n",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )
