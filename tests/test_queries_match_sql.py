"""Each job against the DuckDB statement that defines its result.

The statements use whole-recording windows; the jobs run block-wise.  A small
block size makes even the smallest tables cross many block boundaries.
"""

from __future__ import annotations

import pytest

from pulseframe.config import WorkloadConfig
from pulseframe.operators import sql_definitions as R
from pulseframe.plans import jobs
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "clean_vital_samples": (R.CLEAN_VITAL_SAMPLES, ["sample_id"]),
    "validate_recordings": (R.VALIDATE_RECORDINGS, ["recording_id"]),
    "iqr_fences": (R.IQR_FENCES, ["recording_id", "signal"]),
    "outlier_flags": (R.OUTLIER_FLAGS, ["sample_id"]),
    "outlier_rows": (R.OUTLIER_ROWS, ["sample_id"]),
    "kept_samples": (R.KEPT_SAMPLES, ["sample_id"]),
    "time_of_day_features": (R.TIME_OF_DAY_FEATURES, ["sample_id"]),
    "hrv_features": (R.HRV_FEATURES, ["sample_id"]),
    "rmssd": (R.RMSSD, ["recording_id"]),
    "spo2_dynamics": (R.SPO2_DYNAMICS, ["sample_id"]),
    "rolling_vital_stats": (R.ROLLING_VITAL_STATS, ["sample_id"]),
    "combined_pulse_hrv": (R.COMBINED_PULSE_HRV, ["sample_id"]),
    "baseline_relative_features": (R.BASELINE_RELATIVE_FEATURES, ["sample_id"]),
    "cognitive_load_index": (R.COGNITIVE_LOAD_INDEX, ["sample_id"]),
    "load_zscores": (R.LOAD_ZSCORES, ["sample_id"]),
    "workload_levels": (R.WORKLOAD_LEVELS, ["sample_id"]),
    "workload_events": (R.WORKLOAD_EVENTS, ["sample_id"]),
    "workload_level_counts": (R.WORKLOAD_LEVEL_COUNTS, ["recording_id", "workload_level"]),
    "earliest_workload_events": (R.EARLIEST_WORKLOAD_EVENTS, ["recording_id", "rank"]),
    "minmax_scaled_features": (R.MINMAX_SCALED_FEATURES, ["sample_id"]),
    "low_spo2_segments": (R.LOW_SPO2_SEGMENTS, ["sample_id"]),
    "detected_hypoxemia_periods": (R.DETECTED_HYPOXEMIA_PERIODS, ["recording_id", "period"]),
    "protocol_period_members": (R.PROTOCOL_PERIOD_MEMBERS, ["period", "sample_id"]),
    "critical_period_members": (R.CRITICAL_PERIOD_MEMBERS, ["recording_id", "period", "sample_id"]),
    "period_summary": (R.PERIOD_SUMMARY, ["recording_id", "period"]),
    "workload_by_protocol_period": (
        R.WORKLOAD_BY_PROTOCOL_PERIOD,
        ["recording_id", "period", "workload_level"],
    ),
    "hypoxemia_episodes": (R.HYPOXEMIA_EPISODES, ["recording_id", "episode"]),
    "elevated_pulse_episodes": (R.ELEVATED_PULSE_EPISODES, ["recording_id", "episode"]),
    "episode_recovery": (R.EPISODE_RECOVERY, ["recording_id", "episode"]),
    "episode_timeline": (R.EPISODE_TIMELINE, ["recording_id", "item"]),
    "pulse_episode_overlap": (R.PULSE_EPISODE_OVERLAP, ["recording_id", "episode"]),
    "overlap_session_summary": (R.OVERLAP_SESSION_SUMMARY, ["recording_id"]),
    "time_in_range": (R.TIME_IN_RANGE, ["recording_id"]),
    "session_extremes": (R.SESSION_EXTREMES, ["kind", "sample_id"]),
    "hourly_vitals_rollup": (R.HOURLY_VITALS_ROLLUP, ["recording_id", "hour"]),
    "sampling_gaps": (R.SAMPLING_GAPS, ["prev_sample_id"]),
    "conflicting_timestamps": (R.CONFLICTING_TIMESTAMPS, ["recording_id", "ts"]),
    "late_sample_report": (R.LATE_SAMPLE_REPORT, ["recording_id"]),
    "site_summary": (R.SITE_SUMMARY, ["site_key"]),
    "subject_episode_burden": (R.SUBJECT_EPISODE_BURDEN, ["subject_code"]),
    "summary_statistics": (R.SUMMARY_STATISTICS, ["recording_id", "feature"]),
    "feature_correlations": (R.FEATURE_CORRELATIONS, ["recording_id", "feature_a", "feature_b"]),
    "workload_intervals": (R.WORKLOAD_INTERVALS, ["recording_id", "interval"]),
    "session_totals": (R.SESSION_TOTALS, ["recording_id"]),
    "gaze_frame_gaps": (R.GAZE_FRAME_GAPS, ["recording_id"]),
    "gaze_validity": (R.GAZE_VALIDITY, ["recording_id"]),
    "gaze_metrics": (R.GAZE_METRICS, ["recording_id", "minute"]),
    "gaze_by_episode": (R.GAZE_BY_EPISODE, ["recording_id", "episode"]),
    "gaze_pulse_minute_correlation": (R.GAZE_PULSE_MINUTE_CORRELATION, ["recording_id"]),
    "gaze_by_workload_level": (R.GAZE_BY_WORKLOAD_LEVEL, ["recording_id", "workload_level"]),
    "hypoxemia_response_profile": (R.HYPOXEMIA_RESPONSE_PROFILE, ["severity", "offset_minute"]),
    "unfiltered_hypoxemia_periods": (R.UNFILTERED_HYPOXEMIA_PERIODS, ["recording_id", "period"]),
    "protocol_period_effects": (R.PROTOCOL_PERIOD_EFFECTS, ["protocol", "period", "measure"]),
    "device_fault_report": (R.DEVICE_FAULT_REPORT, ["device_model"]),
    "oxygen_desaturation_index": (R.OXYGEN_DESATURATION_INDEX, ["recording_id"]),
    "even_rate_vitals": (R.EVEN_RATE_VITALS, ["recording_id", "slot_ts"]),
    "copied_recordings": (R.COPIED_RECORDINGS, ["recording_id"]),
    "gaze_fixations": (R.GAZE_FIXATIONS, ["recording_id", "fixation"]),
}

SMALL_BLOCKS = WorkloadConfig(block_rows=64, time_block_s=600)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    import os

    root = os.environ["TEST_DATA_DIR"]
    path = data_dir(request.param) if request.param != "odd" else os.path.join(root, "odd")
    if not os.path.exists(path):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, folder, con, name, monkeypatch):
    sql, key = CASES[name]
    monkeypatch.setattr(jobs, "DEFAULT", SMALL_BLOCKS)
    real = jobs.workload
    monkeypatch.setattr(jobs, "workload", lambda s, f, cfg=SMALL_BLOCKS: real(s, f, cfg))
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = con.execute(sql).df()
    assert_same(got, want, key)
