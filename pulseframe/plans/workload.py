"""The scoring job as one lazy bundle of DataFrames.

``Workload(samples)`` wires the stages in their order: valid samples, fences,
flags, kept samples, the feature table.  Three intermediate results are
staged when first used (valid samples, kept samples, windowed features; see
:func:`pulseframe.plans.materialize.materialize`); everything after them is a
plain lazy DataFrame, so Catalyst prunes what a query does not read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.operators import clean, features, outliers
from pulseframe.operators.blocks import spread_to_blocks
from pulseframe.plans.materialize import materialize


class Workload:
    """Lazy results of the scoring job over a table of raw samples."""

    def __init__(self, samples: DataFrame, cfg: WorkloadConfig = DEFAULT) -> None:
        self.samples = samples
        self.cfg = cfg

    @cached_property
    def unranked(self) -> DataFrame:
        """Valid samples without their position; not staged, for jobs that aggregate them once."""
        return clean.distinct_valid_samples(self.samples, self.cfg)

    @cached_property
    def valid(self) -> DataFrame:
        """Valid samples with ``position`` and time bucket ``tblock`` (staged)."""
        return materialize(clean.valid_samples(self.samples, self.cfg))

    @cached_property
    def fences(self) -> DataFrame:
        return outliers.iqr_fences(self.valid, self.cfg)

    @cached_property
    def flagged(self) -> DataFrame:
        return outliers.flag_outliers(self.valid, self.fences)

    @cached_property
    def kept(self) -> DataFrame:
        """Kept samples with their rank ``rn`` (staged)."""
        return materialize(outliers.kept_samples(self.flagged))

    @cached_property
    def sized(self) -> DataFrame:
        """Kept samples with the size ``n`` of their recording (staged)."""
        sizes = self.kept.groupBy("recording_id").agg(F.max("rn").alias("n"))
        return materialize(spread_to_blocks(self.kept, ["recording_id"], "tblock", sizes, self.kept.count()))

    @cached_property
    def windowed(self) -> DataFrame:
        """Windowed and row-wise features of kept samples (staged)."""
        return materialize(features.sample_features(self.kept, self.cfg))

    @cached_property
    def features(self) -> DataFrame:
        """Kept samples with every feature, z-score, level and scaled value."""
        return features.finish_features(self.windowed, self.cfg)

    @cached_property
    def scaled(self) -> DataFrame:
        """Kept samples with their scaled values and what these are made from; the other features are not staged."""
        needed = features.sample_features(self.kept, self.cfg).select(
            "recording_id", "kblock", "sample_id", "pulse_diff", *features.SCALED_COLUMNS
        )
        return features.finish_features(materialize(needed), self.cfg)

    def status(self, strict: bool = False) -> DataFrame:
        return clean.validate_recordings(self.samples, self.flagged, self.cfg, strict)

    @cached_property
    def levels(self) -> DataFrame:
        return self.features.select(
            "recording_id", "sample_id", "ts", "cognitive_load_zscore", "workload_level"
        )

    @cached_property
    def events(self) -> DataFrame:
        """Kept samples whose load z-score exceeds the lowest cut."""
        return self.features.filter(
            F.col("cognitive_load_zscore") > F.lit(self.cfg.level_cuts[0])
        ).select(
            "recording_id",
            "sample_id",
            "ts",
            "pulse_rate",
            "spo2",
            "cognitive_load_index",
            "cognitive_load_zscore",
            "workload_level",
        )

    def level_counts(self) -> DataFrame:
        return self.features.groupBy("recording_id", "workload_level").agg(
            F.count(F.lit(1)).alias("samples")
        )
