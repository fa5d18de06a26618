"""Re-scoring recordings as their samples stream in.

Quartiles, warm-up values and z-scores need the whole recording, so a
recording cannot be scored row by row.  Each micro-batch is stored, the
recordings it touches are found, and only those recordings are scored again
from everything stored for them.

Every write of batch ``b`` goes to folders named for ``b`` and replaces them,
so a batch replayed after a failure rewrites the same files instead of
adding rows.  The number of files does not follow the number of recordings:

    <store>/feed/batch_id=<b>/part=<p>/   samples; a recording's are all in one part
    <result>/rows/batch_id=<b>/           result rows of the recordings that the batch touched
    <result>/scored/batch_id=<b>/         the ids of these recordings

A batch reads only the parts that hold its recordings.  The current rows of
a recording are those of the last batch that scored it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.plans.materialize import discard, materialize

KEY = "recording_id"
# folders that the samples of a batch are split into, by recording
PARTS = 32


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class RecordingRescorer:
    """``foreachBatch`` handler that re-scores the recordings a batch touches.

    ``score`` maps all stored rows of some recordings to their result rows
    (with ``recording_id``).  ``on_change`` may record differences between
    the previous and the new result of the touched recordings; it runs once
    per batch, before the result table is replaced.
    """

    def __init__(
        self,
        store_dir: str,
        result_dir: str,
        score: Callable[[DataFrame], DataFrame],
        on_change: Callable[[DataFrame, DataFrame | None, int], None] | None = None,
    ) -> None:
        self.store_dir = store_dir
        self.result_dir = result_dir
        self.score = score
        self.on_change = on_change

    def stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.store_dir}/feed").drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_dir = f"{self.store_dir}/feed/batch_id={batch_id}"
        samples = batch.withColumn(KEY, F.col(KEY).cast("long")).withColumn("part", F.pmod(F.hash(KEY), F.lit(PARTS)))
        samples.write.mode("overwrite").partitionBy("part").parquet(batch_dir)
        touched = materialize(spark.read.schema(f"{KEY} long, part int").parquet(batch_dir).distinct())
        parts = [r.part for r in touched.select("part").distinct().collect()]
        if not parts:
            return
        touched = touched.select(KEY)
        rows = self.stored(spark).filter(F.col("part").isin(parts)).drop("part")
        rows = materialize(rows.join(touched, KEY, "left_semi"))
        result = materialize(self.score(rows))
        if self.on_change is not None:
            before = self._current(spark, batch_id)
            self.on_change(result, before and before.join(touched, KEY, "left_semi"), batch_id)
        result.write.mode("overwrite").parquet(f"{self.result_dir}/rows/batch_id={batch_id}")
        touched.write.mode("overwrite").parquet(f"{self.result_dir}/scored/batch_id={batch_id}")
        discard(rows, result)

    def _current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame | None:
        """The current result rows, or those before a batch; none if nothing was scored by then."""
        if not _exists(spark, f"{self.result_dir}/scored"):
            return None
        # with a given schema, a first write that was cut off reads as no rows
        scored = spark.read.schema(f"{KEY} long, batch_id int").parquet(f"{self.result_dir}/scored")
        if before_batch is not None:
            scored = scored.filter(F.col("batch_id") < before_batch)
        if scored.isEmpty():
            return None
        last = scored.groupBy(KEY).agg(F.max("batch_id").alias("batch_id"))
        return spark.read.parquet(f"{self.result_dir}/rows").join(last, [KEY, "batch_id"], "left_semi").drop("batch_id")

    def result(self, spark: SparkSession) -> DataFrame:
        rows = self._current(spark)
        if rows is None:
            raise FileNotFoundError(f"no scored recordings in {self.result_dir}")
        return rows


def start_rescoring(
    feed: DataFrame,
    rescorer: RecordingRescorer,
    checkpoint_dir: str,
    available_now: bool = True,
):
    writer = feed.writeStream.foreachBatch(rescorer).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
