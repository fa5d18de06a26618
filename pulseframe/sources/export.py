"""CSV export of valid samples, one folder per recording."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_recording_csv(valid: DataFrame, out_dir: str) -> None:
    """Write samples as CSV (header ``timestamp,SpO2,pulse_rate``) under ``recording_id=<id>``.

    Tasks take ranges of recordings and times, so a short recording is one
    file and a long one several, written by different tasks.  Files of a
    folder, read in the order of their names, hold the samples in order.
    Dynamic partition overwrite replaces exactly the folders of the recordings written.
    """
    spark = valid.sparkSession
    rows = valid.select(
        "recording_id",
        F.col("ts").alias("timestamp"),
        F.col("spo2").alias("SpO2"),
        "pulse_rate",
        "sample_id",
    )
    order = ["recording_id", "timestamp", "sample_id"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("sample_id")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("recording_id").option("header", True).option(
            "timestampNTZFormat", TIME_FORMAT
        ).csv(out_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_recording_csv(spark, out_dir: str) -> DataFrame:
    """Read exported files back, binding columns by header name."""
    schema = "timestamp timestamp_ntz, SpO2 double, pulse_rate double, recording_id long"
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("timestampNTZFormat", TIME_FORMAT)
        .schema(schema)
        .csv(out_dir)
    )


def rows_written(spark, out_dir: str) -> DataFrame:
    """Data lines per recording folder, counted from the files themselves."""
    return read_recording_csv(spark, out_dir).groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("rows_written")
    )
