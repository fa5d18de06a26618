"""The stored feed and the results of rescoring: few files for any number of recordings, and replays change nothing."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from pulseframe.streaming.rescoring import PARTS, RecordingRescorer


def counted(rows):
    return rows.groupBy("recording_id").agg(F.count(F.lit(1)).alias("samples"))


def test_files_do_not_follow_the_number_of_recordings(spark, tmp_out):
    seen = []
    rescorer = RecordingRescorer(
        f"{tmp_out}/store", f"{tmp_out}/result", counted,
        lambda now, before, batch_id: seen.append((now.count(), before and {r.recording_id: r.samples for r in before.collect()})),
    )
    Path(f"{tmp_out}/result/scored/batch_id=0/_temporary").mkdir(parents=True)  # left by a write that was cut off
    first = spark.range(0, 1000, 1, 1).select(F.col("id").alias("sample_id"), (F.col("id") % 500).alias("recording_id"))
    rescorer(first, 0)
    assert len(list(Path(tmp_out).rglob("*.parquet"))) <= PARTS + 2 * spark.sparkContext.defaultParallelism
    late = spark.createDataFrame([(1000, 7), (1001, 600)], "sample_id long, recording_id long")
    for _ in range(2):  # the second time as after a failure
        rescorer(late, 1)
    got = {r.recording_id: r.samples for r in rescorer.result(spark).collect()}
    assert got == dict.fromkeys(range(500), 2) | {7: 3, 600: 1}
    assert seen == [(500, None), (2, {7: 2}), (2, {7: 2})]
    rescorer(late.limit(0), 2)
    assert rescorer.result(spark).count() == 501
