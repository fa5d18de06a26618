"""Uploaded text files as a table of numbered lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.plans.materialize import materialize


def read_lines(spark: SparkSession, paths: str | Sequence[str], pattern: str = "*.csv") -> DataFrame:
    """``(file_path, line_no, line, modified_at, file_bytes)`` for all lines of the files under ``paths``.

    Folders are searched to any depth for names like ``pattern``.  A large
    file is read in splits by many tasks; a line's number is its place in its
    split plus the lines of all splits before it.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(paths if isinstance(paths, str) else list(paths), lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_size").alias("file_bytes"),
        )
    )
    raw = materialize(raw)
    splits = raw.groupBy("file_path", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "split", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    line_no = (F.col("at") - F.col("first") + F.col("before") + 1).cast("int").alias("line_no")
    return raw.join(splits, ["file_path", "split"]).select("file_path", line_no, "line", "modified_at", "file_bytes")
