"""Named jobs: each reads the tables in a folder and returns one DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the Parquet tables
``vital_samples``, ``recordings``, ``gaze_frames``, ``landing_lines`` and
``protocol_schedule``.  Jobs are thin: they wire tables into the operators of
:mod:`pulseframe.operators` through the lazy :class:`Workload` bundle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.operators import (
    clean,
    cohorts,
    copies,
    early_warning,
    episodes,
    gaze,
    outliers,
    periods,
    quality,
    sampling,
    stats,
    study,
)
from pulseframe.plans.materialize import materialize, shared_folder
from pulseframe.plans.workload import Workload
from pulseframe.sources import tables
from pulseframe.sources.versions import write_groups

KEY = "recording_id"


def workload(spark: SparkSession, folder: str, cfg: WorkloadConfig = DEFAULT) -> Workload:
    return Workload(tables.vital_samples(spark, folder), cfg)


def working_devices(spark: SparkSession, folder: str) -> Workload:
    """The workload without samples of a probe that was off or a device that reported an error."""
    w = workload(spark, folder)
    return Workload(study.without_faults(w.samples), w.cfg)


# --- valid samples and status -------------------------------------------------


def clean_vital_samples(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The valid samples; writes how many others each recording had, by reason."""
    samples = tables.vital_samples(spark, folder)
    dropped = clean.sample_reasons(samples)
    _write_recordings(dropped, out_dir or f"{shared_folder(spark)}/clean_vital_samples", "dropped")
    return clean.clean_vital_samples(samples)


def validate_recordings(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).status()


def recording_status_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The status of every recording; fails, naming them, if any has no kept sample."""
    return workload(spark, folder).status(strict=True)


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.iqr_fences(workload(spark, folder).unranked)


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.approx_iqr_fences(workload(spark, folder).unranked)


def outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.outlier_flags(workload(spark, folder).flagged)


def outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.outlier_rows(workload(spark, folder).flagged)


def kept_samples(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).kept.select(KEY, "sample_id", "ts", "spo2", "pulse_rate", "rn")


# --- features of kept samples ---------------------------------------------------


def _features(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return workload(spark, folder).features.select(*cols)


def time_of_day_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder, "sample_id", "hour", "minute", "second", "time_of_day")


def hrv_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder, "sample_id", "hrv", "hrv_normalized")


def rmssd(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rmssd(workload(spark, folder).features)


def spo2_dynamics(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder, "sample_id", "spo2_change", "spo2_accel")


def rolling_vital_stats(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["sample_id"]
    for w in DEFAULT.windows:
        cols += [f"pulse_rate_mean_{w}", f"pulse_rate_std_{w}", f"spo2_mean_{w}", f"spo2_min_{w}"]
    return _features(spark, folder, *cols)


def combined_pulse_hrv(spark: SparkSession, folder: str) -> DataFrame:
    return _features(
        spark, folder, "sample_id", "pulse_hrv_sum", "pulse_hrv_prod", "pulse_hrv_max", "pulse_hrv_min"
    )


def baseline_relative_features(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["sample_id"]
    for x in ("pulse_rate", "hrv", "spo2_change"):
        cols += [f"{x}_sub_base", f"{x}_div_base"]
    return _features(spark, folder, *cols)


def cognitive_load_index(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder, KEY, "sample_id", "cognitive_load_index")


def load_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder, "sample_id", "pulse_zscore", "spo2_zscore", "cognitive_load_zscore")


def minmax_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(
        spark,
        folder,
        "sample_id",
        "pulse_rate_scaled",
        "spo2_scaled",
        "hrv_scaled",
        "cognitive_load_index_scaled",
    )


def workload_levels(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).levels


def workload_events(spark: SparkSession, folder: str) -> DataFrame:
    return workload(spark, folder).events


def _write_recordings(rows: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Write ``rows`` as the current ones of their recordings (see ``sources.versions``) and return them."""
    rows = materialize(rows)
    write_groups(out_dir, KEY, rows.select(KEY).distinct(), {table: rows})
    return rows


def workload_level_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Count and write how many kept samples each recording spent at each level."""
    counts = stats.workload_level_counts(workload(spark, folder).features)
    return _write_recordings(counts, out_dir or f"{shared_folder(spark)}/workload_level_counts", "levels")


def earliest_workload_events(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """The first ``limit`` events of each recording in sample order (the report's sample)."""
    from pulseframe.plans.reports import earliest_events

    return earliest_events(workload(spark, folder).events, limit)


def workload_intervals(spark: SparkSession, folder: str) -> DataFrame:
    from pulseframe.operators.scoring import workload_intervals as intervals

    return intervals(workload(spark, folder).features)


def summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return stats.summary_statistics(w.features, w.cfg, w.windowed)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return stats.feature_correlations(workload(spark, folder).features)


# --- segments and periods --------------------------------------------------------


def low_spo2_segments(spark: SparkSession, folder: str) -> DataFrame:
    return periods.low_spo2_segments(workload(spark, folder).features)


def detected_hypoxemia_periods(spark: SparkSession, folder: str) -> DataFrame:
    return periods.detected_periods(workload(spark, folder).features).select(
        KEY, "period", "samples", "start_ts", "end_ts"
    )


def _fixed_periods(spark: SparkSession, folder: str, w: Workload) -> DataFrame:
    return periods.recording_periods(
        w.kept, tables.recordings(spark, folder), tables.protocol_schedule(spark, folder)
    )


def protocol_period_members(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return periods.protocol_period_members(w.kept, _fixed_periods(spark, folder, w), w.cfg)


def _critical(spark: SparkSession, folder: str):
    w = workload(spark, folder)
    fixed_periods = _fixed_periods(spark, folder, w)
    fixed = periods.protocol_period_members(w.kept, fixed_periods, w.cfg)
    detected = periods.detected_periods(w.features, w.cfg)
    found = periods.detected_period_members(w.features, detected, w.cfg)
    return fixed_periods, fixed, detected, found


def critical_period_members(spark: SparkSession, folder: str) -> DataFrame:
    _, fixed, _, found = _critical(spark, folder)
    return periods.critical_period_members(fixed, found)


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    fixed_periods, fixed, detected, _ = _critical(spark, folder)
    return periods.period_summary(fixed_periods, fixed, detected)


def workload_by_protocol_period(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    members = periods.protocol_period_members(
        w.features, _fixed_periods(spark, folder, w), w.cfg, extra=("workload_level",)
    )
    return members.groupBy(KEY, "period", "workload_level").agg(
        F.count(F.lit(1)).alias("samples")
    )


def unfiltered_hypoxemia_periods(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return study.unfiltered_hypoxemia_periods(w.valid, tables.recordings(spark, folder), w.cfg)


def protocol_period_effects(spark: SparkSession, folder: str) -> DataFrame:
    return study.protocol_period_effects(
        workload(spark, folder).windowed, tables.recordings(spark, folder), tables.protocol_schedule(spark, folder)
    )


# --- episodes over valid samples ------------------------------------------------------


def hypoxemia_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.hypoxemia_episodes(workload(spark, folder).valid)


def elevated_pulse_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.elevated_pulse_episodes(workload(spark, folder).valid)


def _overlap(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return episodes.pulse_episode_overlap(
        w.valid,
        episodes.elevated_pulse_episodes(w.valid, w.cfg),
        episodes.hypoxemia_episodes(w.valid, w.cfg),
        w.cfg,
    )


def pulse_episode_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return _overlap(spark, folder).select(
        KEY, "episode", "lowest_spo2", "with_hypoxemia", "overlapping_hypoxemia"
    )


def overlap_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.overlap_session_summary(_overlap(spark, folder))


def episode_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.episode_recovery(workload(spark, folder).valid)


def episode_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of both kinds and detected periods of every recording as one ordered timeline."""
    w = workload(spark, folder)
    return episodes.episode_timeline(
        episodes.hypoxemia_episodes(w.valid, w.cfg),
        episodes.elevated_pulse_episodes(w.valid, w.cfg),
        periods.detected_periods(w.features, w.cfg),
        w.cfg,
    )


def hypoxemia_response_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The mean course of SpO2 and pulse around the onset of hypoxemia, over samples of working devices."""
    w = working_devices(spark, folder)
    return study.hypoxemia_response_profile(w.valid, w.cfg)


def oxygen_desaturation_index(spark: SparkSession, folder: str) -> DataFrame:
    """Desaturations per recorded hour against each recording's own moving baseline."""
    w = working_devices(spark, folder)
    return sampling.oxygen_desaturation_index(w.unranked, w.cfg)


def even_rate_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """All recordings at one row per ten seconds, whatever the rate of their oximeter."""
    w = working_devices(spark, folder)
    return sampling.even_rate_vitals(w.unranked, w.cfg)


def hypoxemia_early_warning(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The risk of hypoxemia within five minutes, for each minute, learned from other subjects.

    Writes the model, which ``early_warning.score_minutes`` applies to new
    recordings, and how well the risks tell the minutes of unseen subjects apart.
    """
    w = working_devices(spark, folder)
    minutes = materialize(early_warning.warning_minutes(w.unranked, w.cfg).filter(F.col("label").isNotNull()))
    model = materialize(early_warning.fit_warning_model(minutes))
    scored = materialize(early_warning.risk_from_other_subjects(minutes, tables.recordings(spark, folder), model))
    name = F.lit("hypoxemia_early_warning").alias("model")
    results = {"states": model.select(name, "*"), "separation": early_warning.separation(scored).select(name, "*")}
    write_groups(out_dir or f"{shared_folder(spark)}/hypoxemia_early_warning", "model", spark.range(1).select(name), results)
    return scored.select(KEY, "minute", "label", "risk")


def time_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.time_in_range(workload(spark, folder).unranked)


def session_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.session_extremes(workload(spark, folder).valid)


def hourly_vitals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.hourly_vitals_rollup(workload(spark, folder).unranked)


# --- feed quality -------------------------------------------------------------------------


def sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sampling_gaps(workload(spark, folder).valid, tables.recordings(spark, folder))


def conflicting_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_timestamps(tables.vital_samples(spark, folder))


def late_sample_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_sample_report(tables.vital_samples(spark, folder))


def device_fault_report(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return study.device_fault_report(w.samples, tables.recordings(spark, folder), w.valid, w.cfg)


def copied_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """For each recording, the other one that holds most of the same data."""
    return copies.copied_recordings(materialize(workload(spark, folder).unranked), tables.recordings(spark, folder))


# --- sites and subjects ---------------------------------------------------------------------


def site_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return cohorts.site_summary(
        tables.recordings(spark, folder),
        w.valid,
        episodes.time_in_range(w.valid, w.cfg),
        episodes.hypoxemia_episodes(w.valid, w.cfg),
        episodes.elevated_pulse_episodes(w.valid, w.cfg),
    )


def subject_episode_burden(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return cohorts.subject_episode_burden(
        tables.recordings(spark, folder), episodes.hypoxemia_episodes(w.valid, w.cfg)
    )


def approx_site_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.approx_site_percentiles(
        workload(spark, folder).unranked, tables.recordings(spark, folder)
    )


# --- gaze -----------------------------------------------------------------------------------------


def gaze_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return gaze.gaze_metrics(gaze.frame_steps(tables.gaze_frames(spark, folder)))


def gaze_fixations(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return gaze.gaze_fixations(tables.gaze_frames(spark, folder), w.cfg)


def gaze_by_episode(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    steps = gaze.frame_steps(tables.gaze_frames(spark, folder), w.cfg)
    return gaze.gaze_by_episode(steps, episodes.elevated_pulse_episodes(w.valid, w.cfg), w.cfg)


def gaze_by_workload_level(spark: SparkSession, folder: str) -> DataFrame:
    w = workload(spark, folder)
    return gaze.gaze_by_workload_level(gaze.frame_steps(tables.gaze_frames(spark, folder), w.cfg), w.levels, w.cfg)


def gaze_pulse_minute_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording, the correlation of minute pupil dilation and fixation share with minute vitals."""
    w = workload(spark, folder)
    minutes = gaze.gaze_metrics(gaze.frame_steps(tables.gaze_frames(spark, folder), w.cfg))
    return gaze.gaze_vitals_correlation(minutes, w.unranked)


def gaze_frame_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return gaze.gaze_frame_gaps(tables.gaze_frames(spark, folder))


def gaze_validity(spark: SparkSession, folder: str) -> DataFrame:
    return gaze.gaze_validity(tables.gaze_frames(spark, folder))


def session_totals(spark: SparkSession, folder: str) -> DataFrame:
    from pulseframe.plans.reports import session_totals as totals

    w = workload(spark, folder)
    return totals(w.status(), w.events, w.cfg)


# --- clustering, smoothing and the whole job --------------------------------------------------


def recording_state_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from pulseframe.operators.clustering import recording_state_clusters as fit

    w = workload(spark, folder)
    return fit(w.scaled, w.cfg)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    from pulseframe.operators import clustering

    w = workload(spark, folder)
    return clustering.cluster_summary(w.scaled, w.cfg)


def global_state_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from pulseframe.operators.clustering import global_state_clusters as fit

    w = workload(spark, folder)
    return fit(w.scaled, cfg=w.cfg)


def lowess_spo2_smooth(spark: SparkSession, folder: str) -> DataFrame:
    from pulseframe.operators.smoothing import lowess_smooth

    w = workload(spark, folder)
    return lowess_smooth(w.sized, w.cfg).select("sample_id", "spo2_smooth")


def cognitive_workload_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole scoring job: write every feature, level, cluster, segment and smoothed SpO2 per recording."""
    from pulseframe.operators.clustering import recording_state_clusters as fit
    from pulseframe.operators.smoothing import lowess_smooth

    w = workload(spark, folder)
    feats = materialize(w.features)
    clusters = fit(feats, w.cfg).select("sample_id", "cluster")
    smooth = lowess_smooth(feats, w.cfg).select("sample_id", "spo2_smooth")
    table = (
        feats.join(clusters, "sample_id", "left")
        .join(smooth, "sample_id", "left")
        .drop("kblock", "pulse_diff", "hour", "minute", "second")
    )
    return _write_recordings(table, out_dir or f"{shared_folder(spark)}/cognitive_workload_features", "features")


def recording_reports(spark: SparkSession, folder: str) -> DataFrame:
    from pulseframe.operators import clustering
    from pulseframe.plans import reports

    w = workload(spark, folder)
    feats = materialize(w.features)
    fixed_periods = _fixed_periods(spark, folder, w)
    fixed = periods.protocol_period_members(w.kept, fixed_periods, w.cfg)
    detected = periods.detected_periods(feats, w.cfg)
    summary = periods.period_summary(fixed_periods, fixed, detected)
    clusters = clustering.cluster_summary(feats, w.cfg)
    lines = reports.report_lines(
        w.status(),
        stats.summary_statistics(feats, w.cfg),
        w.events,
        reports.earliest_events(w.events, 5, w.cfg),
        clusters,
        summary,
    )
    return reports.assemble_reports(lines)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    from pulseframe.operators.clustering import recording_state_clusters as fit
    from pulseframe.operators.smoothing import lowess_smooth
    from pulseframe.plans import reports

    w = workload(spark, folder)
    feats = materialize(w.features)
    fixed = periods.protocol_period_members(w.kept, _fixed_periods(spark, folder, w), w.cfg)
    detected = periods.detected_periods(feats, w.cfg)
    members = periods.critical_period_members(fixed, periods.detected_period_members(feats, detected, w.cfg))
    return reports.chart_series(
        feats, lowess_smooth(feats, w.cfg), fit(feats, w.cfg), members
    )


# --- files ------------------------------------------------------------------------------------


def ingest_vital_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the vitals table, quarantine and file status, and list every data line as typed."""
    from pulseframe.sources.landing import ingest_vital_files as ingest
    from pulseframe.sources.landing import write_ingested_vitals

    lines = tables.landing_lines(spark, folder)
    write_ingested_vitals(lines, out_dir or f"{shared_folder(spark)}/ingest_vital_files")
    return ingest(lines)


def ingest_gaze_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the gaze table and file status, and list every data line as typed."""
    from pulseframe.sources.landing import ingest_gaze_files as ingest
    from pulseframe.sources.landing import write_ingested_gaze

    lines = tables.landing_lines(spark, folder)
    write_ingested_gaze(lines, out_dir or f"{shared_folder(spark)}/ingest_gaze_files")
    return ingest(lines).select(
        "file_path", "line_no", KEY, "ts", "frame_number", "left_pupil_size", "right_pupil_size"
    )


def complete_study_samples(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one sample table of the whole study, from the feed and the uploaded files."""
    from pulseframe.sources.landing import ingest_vital_files as ingest

    merged = study.complete_study_samples(workload(spark, folder).unranked, ingest(tables.landing_lines(spark, folder)))
    return _write_recordings(merged, out_dir or f"{shared_folder(spark)}/complete_study_samples", "samples")


def score_uploaded_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score every uploaded vitals file by itself, write its scored samples and report each file's result."""
    from pulseframe.plans.uploads import score_files

    return score_files(tables.landing_lines(spark, folder), out_dir or f"{shared_folder(spark)}/score_uploaded_files")


def export_recording_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every recording's valid samples as CSV and count the lines written.

    Without ``out_dir`` the files go to ``export_recording_csv`` under the
    session's checkpoint folder, the shared folder the cluster names.
    """
    from pulseframe.sources.export import rows_written, write_recording_csv

    if out_dir is None:
        out_dir = f"{shared_folder(spark)}/export_recording_csv"
    valid = workload(spark, folder).valid
    write_recording_csv(valid, out_dir)
    # the folder may hold recordings of earlier exports
    return rows_written(spark, out_dir).join(valid.select(KEY).distinct(), KEY, "left_semi")
