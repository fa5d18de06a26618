"""Parquet tables of recordings, samples, gaze frames and schedules."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

VITAL_COLUMNS = ["sample_id", "recording_id", "ts", "spo2", "pulse_rate", "ingested_at"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def vital_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vital_samples").select(*VITAL_COLUMNS)


def recordings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recordings")


def gaze_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gaze_frames")


def protocol_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "protocol_schedule")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")
