"""Thresholds, windows and layout parameters of the workload job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WorkloadConfig:
    """Parameters of the scoring job; the defaults are the published rules.

    Layout parameters decide how a recording is split into bounded groups so
    that no single task ever holds a whole long recording:

    * ``time_block_s``: width in seconds of the time buckets that order raw
      samples; a bucket holds at most ``time_block_s`` times the device's
      sampling rate rows.
    * ``block_rows``: rows per block of kept samples; trailing windows read
      ``max(windows) - 1`` halo rows from the block before.
    * ``whole_rows``: a task may smooth or cluster a recording up to this size whole;
      longer ones are spread over many tasks.
    """

    # outlier fences: k * IQR beyond the quartiles
    iqr_k: float = 1.5
    # heart-rate variability proxy: trailing sample deviation of pulse
    hrv_window: int = 10
    # trailing windows (in kept samples) of the rolling statistics
    windows: tuple[int, ...] = (5, 10, 30, 60)
    # the window whose pulse mean is the baseline of the load index
    baseline_window: int = 60
    # load index weights: relative pulse, normalised HRV, |SpO2 change|
    load_weights: tuple[float, float, float] = (0.5, 0.3, 0.2)
    # absolute z-score cuts of Elevated, High and Critical
    level_cuts: tuple[float, float, float] = (1.5, 2.0, 2.5)
    # SpO2 strictly below this is a low sample for segments
    low_spo2: float = 95.0
    # low runs longer than this many kept samples are detected periods
    detected_min_rows: int = 20
    # episode rules over valid samples
    hypoxemia_below: float = 92.0
    severe_at_most: float = 80.0
    moderate_at_most: float = 87.0
    pulse_above: float = 100.0
    recovery_spo2: float = 95.0
    # in-range bands (inclusive)
    spo2_range: tuple[float, float] = (92.0, 99.0)
    pulse_range: tuple[float, float] = (80.0, 100.0)
    # clustering
    max_clusters: int = 3
    rows_per_cluster: int = 100
    # k-means runs until nothing moves; more rounds than this are an error
    kmeans_rounds: int = 1000
    # smoothing
    lowess_frac: float = 0.05
    lowess_iterations: int = 3
    # layout
    time_block_s: int = 3600
    block_rows: int = 250_000
    # recordings of at most this many kept samples are smoothed and clustered in one piece each
    whole_rows: int = 50_000
    # recordings with fewer kept samples than this get status 'short'
    short_below: int = 60

    def __post_init__(self) -> None:
        if self.block_rows < max(self.windows) + 1:
            raise ValueError("block_rows must exceed the longest trailing window")
        if self.time_block_s <= 0:
            raise ValueError("time_block_s must be positive")

    @property
    def halo(self) -> int:
        """Rows a block borrows from the block before for trailing windows."""
        return max(max(self.windows), self.hrv_window) - 1


DEFAULT = WorkloadConfig()
