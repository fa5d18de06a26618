"""Interquartile-range fences, outlier flags and the kept samples.

Fences are fitted once per recording on all valid samples.  The exact
``percentile`` aggregate keeps a map from distinct value to count and merges
partial maps, so a long recording is aggregated in parallel; its buffer grows
with the number of distinct values, which for one-decimal SpO2 and whole-number
pulse is small.  :func:`approx_iqr_fences` uses a fixed-size sketch instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.operators.blocks import running_total, spread_to_blocks

KEY = "recording_id"
SIGNALS = ("spo2", "pulse_rate")


def _quartiles(valid: DataFrame, approx_accuracy: int | None) -> DataFrame:
    qs = F.array(F.lit(0.25), F.lit(0.75))
    aggs = []
    for s in SIGNALS:
        if approx_accuracy is None:
            aggs.append(F.percentile(s, qs).alias(s))
        else:
            aggs.append(F.percentile_approx(s, qs, approx_accuracy).alias(s))
    return valid.groupBy(KEY).agg(*aggs)


def _long_fences(wide: DataFrame, cfg: WorkloadConfig) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s).alias("signal"),
                    F.col(s)[0].cast("double").alias("q1"),
                    F.col(s)[1].cast("double").alias("q3"),
                )
                for s in SIGNALS
            ]
        )
    )
    long = wide.select(KEY, rows.alias("f")).select(KEY, "f.*")
    iqr = F.col("q3") - F.col("q1")
    return long.select(
        KEY,
        "signal",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(cfg.iqr_k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(cfg.iqr_k) * iqr).alias("upper"),
    )


def iqr_fences(valid: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Per recording and signal: exact quartiles, IQR and the fences."""
    return _long_fences(_quartiles(valid, None), cfg)


def approx_iqr_fences(
    valid: DataFrame, cfg: WorkloadConfig = DEFAULT, accuracy: int = 10_000
) -> DataFrame:
    """Fences from approximate quartiles (rank error about 1/accuracy)."""
    return _long_fences(_quartiles(valid, accuracy), cfg)


def wide_fences(fences: DataFrame) -> DataFrame:
    """One row per recording with ``<signal>_lower`` and ``<signal>_upper``."""
    aggs = []
    for s in SIGNALS:
        is_s = F.col("signal") == s
        aggs.append(F.max(F.when(is_s, F.col("lower"))).alias(f"{s}_lower"))
        aggs.append(F.max(F.when(is_s, F.col("upper"))).alias(f"{s}_upper"))
    return fences.groupBy(KEY).agg(*aggs)


def flag_outliers(valid: DataFrame, fences: DataFrame) -> DataFrame:
    """Add ``spo2_outlier`` and ``pulse_outlier``: strictly outside the fences."""
    with_f = spread_to_blocks(valid, [KEY], "tblock", wide_fences(fences), valid.count())
    for s, name in (("spo2", "spo2_outlier"), ("pulse_rate", "pulse_outlier")):
        v = F.col(s)
        with_f = with_f.withColumn(name, (v < F.col(f"{s}_lower")) | (v > F.col(f"{s}_upper")))
    return with_f.drop(*[f"{s}_{e}" for s in SIGNALS for e in ("lower", "upper")])


def outlier_flags(flagged: DataFrame) -> DataFrame:
    return flagged.select(KEY, "sample_id", "spo2_outlier", "pulse_outlier")


def outlier_rows(flagged: DataFrame) -> DataFrame:
    """The valid samples flagged on either signal."""
    return flagged.filter(F.col("spo2_outlier") | F.col("pulse_outlier")).select(
        KEY, "sample_id", "ts", "spo2", "pulse_rate", "spo2_outlier", "pulse_outlier"
    )


def kept_samples(flagged: DataFrame) -> DataFrame:
    """Valid samples that are not outliers, with ``rn``: rank among kept samples."""
    kept = flagged.filter(~(F.col("spo2_outlier") | F.col("pulse_outlier")))
    ranked = running_total(kept, [KEY], "tblock", ["position"], F.lit(1), "rn")
    return ranked.withColumn("rn", F.col("rn").cast("int")).drop(
        "spo2_outlier", "pulse_outlier"
    )
