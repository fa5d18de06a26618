"""Staged tables: cutting lineage between stages of iterative or widely reused results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# the tables that this process has staged and not yet deleted, by folder
_staged: dict[str, DataFrame | None] = {}
# makes Spark delete a query's shuffle files when the query ends
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` is on, and ``path`` as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A session on one machine may do without the setting and gets a temporary
    folder; on a cluster that folder would not be shared, so it must be set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="pulseframe-"))
    return context.getCheckpointDir().rstrip("/")


def staging_path(spark: SparkSession) -> str:
    """A new folder under the one that the session names in ``spark.checkpoint.dir``.

    That folder is shared by the whole cluster, so what is written there
    survives the loss of any executor.  The new one is deleted by
    :func:`release`, at the latest when the session's JVM ends.
    """
    path = f"{shared_folder(spark)}/staged/{uuid.uuid4().hex}"
    files, target = file_system(spark, path)
    files.deleteOnExit(target)
    _staged[path] = None
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a staged Parquet table and read it back.

    Plans stop growing there, a lost executor recomputes only what came
    after, and later reads take only the columns and rows they need.  The
    table replaces the shuffle files it was made from, so those are deleted.
    """
    spark = df.sparkSession
    path, before = staging_path(spark), spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    _staged[path] = spark.read.schema(df.schema).parquet(path)
    return _staged[path]


def discard(*tables: DataFrame) -> None:
    """Delete staged tables early, once all that is built on them is staged itself."""
    for path in [p for p, staged in _staged.items() if any(staged is t for t in tables)]:
        files, target = file_system(_staged.pop(path).sparkSession, path)
        files.delete(target, True)


def release(spark: SparkSession) -> None:
    """Delete every table staged so far; call it once the results built on them are written."""
    while _staged:
        files, target = file_system(spark, _staged.popitem()[0])
        files.delete(target, True)
