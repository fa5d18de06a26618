"""Per-minute vitals from the live feed, with a fixed allowance for late rows.

A row counts for its minute window ``[truncate(ts), +1 minute)`` only when
it arrives (``ingested_at``) no later than the window's end plus the
allowed lateness; other rows go to a late-row table.  Each window is keyed
by its ``deadline`` (end plus lateness), and the event-time watermark runs
on that deadline.  Rows arrive in ``ingested_at`` order and no later than
their deadline, so with a watermark delay of the lateness plus one minute
plus ``clock_skew`` no counted row is ever behind the watermark; a window is
emitted once, in append mode, when the watermark passes its deadline.
A second watermark runs on the arrival time, and Spark follows the slower
one, so a device whose clock runs ahead can't close the windows of others.
Re-delivered copies share every value and are dropped by the streaming
de-duplication on ``(sample_id, deadline)``, whose state expires with the
same watermark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.functions.columns import epoch, finite, micros_between, truncate

KEY = "recording_id"


@dataclass(frozen=True)
class MinuteStreams:
    windows: DataFrame
    late: DataFrame


def minute_vitals(
    feed: DataFrame, lateness_minutes: int = 60, clock_skew_minutes: int = 10
) -> MinuteStreams:
    """The windowed aggregate stream and the late-row stream of a sample feed."""
    rows = feed.filter(F.col("ts").isNotNull() & finite("spo2") & finite("pulse_rate"))
    start = truncate("ts", "1 minute")
    rows = rows.withColumn("window_start", start).withColumn(
        "deadline",
        F.col("window_start") + F.make_dt_interval(mins=F.lit(1 + lateness_minutes)),
    )
    # watermarks need a zoned timestamp: the same microseconds read as an instant
    rows = rows.withColumn("_wm", F.timestamp_micros(micros_between(epoch(), "deadline")))
    on_time = F.col("ingested_at") <= F.col("deadline")
    delay = f"{lateness_minutes + 1 + clock_skew_minutes} minutes"
    # no row of this branch gets past the filter; it only holds the watermark back to the time of arrival
    arrivals = (
        feed.select(F.timestamp_micros(micros_between(epoch(), "ingested_at")).alias("_wm"))
        .withWatermark("_wm", f"{clock_skew_minutes} minutes")
        .filter(F.col("_wm") < F.timestamp_micros(F.lit(-(2**55))))
    )
    windows = (
        rows.filter(on_time)
        .withWatermark("_wm", delay)
        .unionByName(arrivals, allowMissingColumns=True)
        .dropDuplicates(["sample_id", "_wm"])
        .groupBy(KEY, "window_start", "_wm")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("spo2").alias("mean_spo2"),
            F.min("spo2").alias("min_spo2"),
            F.max("pulse_rate").alias("max_pulse"),
        )
        .drop("_wm")
    )
    late = rows.filter(~on_time).select(
        "sample_id", KEY, "ts", "ingested_at", "window_start", "deadline"
    )
    return MinuteStreams(windows, late)


def start_minute_vitals(
    feed: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    lateness_minutes: int = 60,
) -> list[StreamingQuery]:
    """Start the window query and the late-row query, both to Parquet file sinks.

    File sinks commit each micro-batch exactly once, and the checkpoint lets a
    restarted query resume from the last committed batch.
    """
    streams = minute_vitals(feed, lateness_minutes)
    queries = []
    for name, df in (("windows", streams.windows), ("late", streams.late)):
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    return queries


def rows_behind_watermark(query: StreamingQuery) -> int:
    """On-time rows that the recent batches dropped; any means the feed is out of order."""
    return sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)


# DuckDB statement of the final result: windows of counted valid samples
MINUTE_VITALS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (sample_id) * FROM vital_samples
  WHERE ts IS NOT NULL AND isfinite(spo2) AND isfinite(pulse_rate)),
w AS (SELECT *, time_bucket(INTERVAL 1 minute, ts) AS window_start FROM d)
SELECT recording_id, window_start, count(*) AS samples, avg(spo2) AS mean_spo2,
       min(spo2) AS min_spo2, max(pulse_rate) AS max_pulse
FROM w WHERE ingested_at <= window_start + INTERVAL 61 minute
GROUP BY recording_id, window_start"""
