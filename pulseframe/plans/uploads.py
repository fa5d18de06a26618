"""Scoring uploaded vitals files, each as a recording of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.plans.materialize import materialize
from pulseframe.plans.workload import Workload
from pulseframe.sources import landing
from pulseframe.sources.versions import write_groups

FILE, KEY = "file_path", "recording_id"
LEVELS = ("Normal", "Elevated", "High", "Critical")


def file_samples(lines: DataFrame) -> DataFrame:
    """Valid lines of every accepted file as samples, keyed by their file; the line number tells them apart."""
    parsed = landing.ingest_vital_files(lines).filter("valid")
    return parsed.select(F.col("line_no").cast("long").alias("sample_id"), F.col(FILE).alias(KEY), "ts", "spo2", "pulse_rate")


def score_files(lines: DataFrame, out_dir: str, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Score each vitals file by itself, write the scored samples, and report every file.

    The operators take whatever the key column holds, so two files of one
    recording are never mixed.  ``out_dir`` gets the kept samples with their
    features and level as table ``features``, and a listing of all files with
    their report and the columns that a rejected file lacks (see
    :mod:`pulseframe.sources.versions`).
    """
    w = Workload(materialize(file_samples(lines)), cfg)
    scored = materialize(w.features.withColumnRenamed(KEY, FILE))
    flags = w.flagged.groupBy(F.col(KEY).alias(FILE)).agg(
        F.count(F.lit(1)).alias("valid"), F.count_if(F.col("spo2_outlier") | F.col("pulse_outlier")).alias("outliers")
    )
    levels = scored.groupBy(FILE).agg(*[F.count_if(F.col("workload_level") == level).alias(level.lower()) for level in LEVELS])
    files = landing.file_status(lines, "vitals_", landing.VITAL_COLUMNS).withColumnRenamed("status", "accepted")
    counts = ["valid", "outliers", *[level.lower() for level in LEVELS]]
    kept = F.col("valid") - F.col("outliers")
    status = (
        F.when(F.col("accepted") == "rejected", "rejected").when(kept == 0, "empty").when(kept < cfg.short_below, "short").otherwise("ok")
    )
    report = files.join(flags, FILE, "left").join(levels, FILE, "left").fillna(0, counts).withColumn("status", status)
    # a file without kept samples has no outliers to report either
    used = F.col("status").isin("short", "ok")
    report = materialize(
        report.select(
            FILE,
            landing.recording_of(F.col(FILE)).alias(KEY),
            "status",
            *[F.when(used, F.col(c)).otherwise(0).alias(c) for c in counts[:2]],
            F.when(used, kept).otherwise(0).alias("kept"),
            *counts[2:],
            "missing",
        )
    )
    write_groups(out_dir, FILE, report, {"features": scored})
    return report.drop("missing")
