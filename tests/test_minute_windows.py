"""Minute windows of a live feed."""

from __future__ import annotations

from pulseframe.streaming.minute_vitals import rows_behind_watermark, start_minute_vitals

SCHEMA = "sample_id long, recording_id long, ts timestamp_ntz, spo2 double, pulse_rate double, ingested_at timestamp_ntz"


def test_a_clock_running_ahead_closes_no_window_of_others(spark, tmp_out):
    # made-up samples; the second is dated decades after its arrival, the last lets all windows end
    arriving = [
        [(1, 1, "2024-01-01 10:00:05", "2024-01-01 10:00:06"), (2, 2, "2060-01-01 00:00:00", "2024-01-01 10:01:00")],
        [(3, 1, "2024-01-01 10:02:05", "2024-01-01 10:03:00")],
        [(4, 3, "9999-01-01 00:00:00", "9999-01-01 00:00:00")],
    ]
    for n, samples in enumerate(arriving):
        rows = spark.createDataFrame(samples, "sample_id long, recording_id long, ts string, ingested_at string")
        rows.selectExpr(
            "sample_id", "recording_id", "cast(ts as timestamp_ntz) ts", "97D spo2", "80D pulse_rate", "cast(ingested_at as timestamp_ntz) ingested_at"
        ).coalesce(1).write.parquet(f"{tmp_out}/feed/{n}")
        feed = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{tmp_out}/feed")
        for query in start_minute_vitals(feed, f"{tmp_out}/out", f"{tmp_out}/checkpoint"):
            query.awaitTermination()
            assert rows_behind_watermark(query) == 0
    found = spark.read.parquet(f"{tmp_out}/out/windows").filter("recording_id < 3").collect()
    assert sorted((r.recording_id, str(r.window_start), r.samples) for r in found) == [
        (1, "2024-01-01 10:00:00", 1), (1, "2024-01-01 10:02:00", 1), (2, "2060-01-01 00:00:00", 1)
    ]
