"""Valid samples, their order within a recording, and per-recording status.

A sample is valid when it has a time and two finite signals.  Re-delivered
copies share every value, so one row per ``sample_id`` is kept.  Sample order
within a recording is ``(ts, sample_id)``; ``position`` is the 1-based rank in
that order, computed block by block (see :mod:`pulseframe.operators.blocks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.functions.columns import epoch_seconds, finite
from pulseframe.operators.blocks import deal, running_total

KEY = "recording_id"
ORDER = ["ts", "sample_id"]


def time_block(ts: str, cfg: WorkloadConfig) -> object:
    """Bucket of a sample time; buckets are non-decreasing along sample order."""
    return F.floor(epoch_seconds(ts) / F.lit(cfg.time_block_s)).cast("long")


def distinct_valid_samples(samples: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """One row per valid sample with its time bucket ``tblock``.

    The rows are hash-partitioned on ``(recording_id, tblock)``.
    """
    rows = samples.select("sample_id", KEY, "ts", "spo2", "pulse_rate").filter(
        F.col("ts").isNotNull() & finite("spo2") & finite("pulse_rate")
    )
    rows = rows.withColumn("tblock", time_block("ts", cfg))
    return deal(rows, [KEY, "tblock"], samples.count()).dropDuplicates([KEY, "tblock", "sample_id"])


def valid_samples(samples: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """V: one row per valid sample with its ``position`` and time bucket ``tblock``.

    The ranking reuses the partitioning of the de-duplication.
    """
    rows = distinct_valid_samples(samples, cfg)
    ranked = running_total(rows, [KEY], "tblock", ORDER, F.lit(1), "position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def clean_vital_samples(samples: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """The valid samples as stored, with their 1-based position in the recording."""
    return valid_samples(samples, cfg).select(
        KEY, "sample_id", "ts", "spo2", "pulse_rate", "position"
    )


def sample_reasons(samples: DataFrame) -> DataFrame:
    """Per recording, distinct samples and the counts dropped for each reason."""
    distinct = samples.select(KEY, "sample_id", "ts", "spo2", "pulse_rate").dropDuplicates(
        [KEY, "sample_id"]
    )
    has_time = F.col("ts").isNotNull()
    good = finite("spo2") & finite("pulse_rate")
    return distinct.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(~has_time).alias("no_time"),
        F.count_if(has_time & ~good).alias("bad_signal"),
    )


def validate_recordings(
    samples: DataFrame, flags: DataFrame, cfg: WorkloadConfig = DEFAULT, strict: bool = False
) -> DataFrame:
    """One status row per recording: read, dropped per reason, outliers, kept.

    ``flags`` is the output of :func:`pulseframe.operators.outliers.outlier_flags`.
    Status is ``empty`` with no kept sample, ``short`` when too few kept samples
    remain for a load index, else ``ok``.  With ``strict`` the job fails and
    names every empty recording, if there are any.
    """
    flag_counts = flags.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(F.col("spo2_outlier") | F.col("pulse_outlier")).alias("outliers"),
    )
    out = (
        sample_reasons(samples)
        .join(flag_counts, KEY, "left")
        .select(
            KEY,
            "samples",
            "no_time",
            "bad_signal",
            F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
            F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
        )
        .withColumn("kept", F.col("valid") - F.col("outliers"))
        .withColumn(
            "status",
            F.when(F.col("kept") == 0, "empty")
            .when(F.col("kept") < cfg.short_below, "short")
            .otherwise("ok"),
        )
    )
    if strict:
        empty = out.filter(F.col("status") == "empty").select(KEY).orderBy(KEY).collect()
        if empty:
            ids = ", ".join(str(r[KEY]) for r in empty)
            raise ValueError(f"recordings with no kept samples: {ids}")
    return out
