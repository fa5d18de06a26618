"""Hypoxemia alerts and workload scores maintained while samples stream in."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.operators.clean import valid_samples
from pulseframe.operators.episodes import hypoxemia_episodes
from pulseframe.plans.workload import Workload
from pulseframe.streaming.rescoring import RecordingRescorer, _exists

KEY = "recording_id"
ALERT_COLUMNS = ["recording_id", "episode", "start_ts", "end_ts", "min_spo2", "severity"]


def episode_scores(cfg: WorkloadConfig = DEFAULT):
    def score(rows: DataFrame) -> DataFrame:
        return hypoxemia_episodes(valid_samples(rows, cfg), cfg).select(*ALERT_COLUMNS)

    return score


def level_scores(cfg: WorkloadConfig = DEFAULT):
    def score(rows: DataFrame) -> DataFrame:
        return Workload(rows, cfg).level_counts()

    return score


class AlertLog:
    """Writes ``alert`` rows for new episodes and ``revision`` rows for changed ones.

    The log of batch ``b`` is written once: a replayed batch finds its log
    and leaves it as it is, so a restart never repeats an alert.
    """

    def __init__(self, log_dir: str) -> None:
        self.log_dir = log_dir

    def __call__(self, now: DataFrame, before: DataFrame | None, batch_id: int) -> None:
        spark = now.sparkSession
        path = f"{self.log_dir}/batch_id={batch_id}"
        if _exists(spark, f"{path}/_SUCCESS"):  # without it, the log was cut off and is written again
            return
        values = [c for c in ALERT_COLUMNS if c not in (KEY, "episode")]
        if before is None:
            events = now.withColumn("event", F.lit("alert"))
        else:
            # a late sample may renumber, split or join episodes, so they are matched by their times; an
            # old episode that was split goes on in its first part, and the others are new
            old = before.select(*[F.col(c).alias(f"old_{c}") for c in (KEY, *values)])
            overlap = (F.col(KEY) == F.col(f"old_{KEY}")) & (F.col("start_ts") <= F.col("old_end_ts")) & (F.col("old_start_ts") <= F.col("end_ts"))
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in values])
            goes_on = now.join(old, overlap).groupBy(KEY, *old.columns[1:]).agg(F.min("episode").alias("episode"))
            matched = now.join(goes_on, [KEY, "episode"], "left").groupBy(*ALERT_COLUMNS).agg(
                F.count("old_start_ts").alias("known"), F.max(same).alias("same")
            )
            event = F.when(F.col("known") == 0, "alert").when(~F.col("same"), "revision")
            events = matched.select(*ALERT_COLUMNS, event.alias("event")).filter(F.col("event").isNotNull())
        events.write.mode("overwrite").parquet(path)


def hypoxemia_alerts(store_dir: str, cfg: WorkloadConfig = DEFAULT) -> RecordingRescorer:
    """A rescorer keeping current episodes in ``<store>/episodes`` and the log in ``<store>/alerts``."""
    return RecordingRescorer(
        f"{store_dir}/store", f"{store_dir}/episodes", episode_scores(cfg), AlertLog(f"{store_dir}/alerts")
    )


def incremental_scoring(store_dir: str, cfg: WorkloadConfig = DEFAULT) -> RecordingRescorer:
    """A rescorer keeping each recording's workload level counts in ``<store>/levels``."""
    return RecordingRescorer(f"{store_dir}/store", f"{store_dir}/levels", level_scores(cfg))
