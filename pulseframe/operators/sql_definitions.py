"""DuckDB statements that state what the core operators return.

They run over views named like the tables (``vital_samples``, ``recordings``,
``protocol_schedule``, ``gaze_frames``) and use whole-recording windows, the
plain definition, so they check the block-wise Spark plans.  Each statement
is assembled from the common steps below and ends in one ``SELECT``.
"""

from __future__ import annotations

WINDOWS = (5, 10, 30, 60)

# valid samples (V) with their position, fences, flags and kept samples (K)
VALID_STEPS = """
dedup AS (SELECT DISTINCT ON (sample_id) * FROM vital_samples),
v AS (
  SELECT recording_id, sample_id, ts, spo2, pulse_rate,
         CAST(row_number() OVER (PARTITION BY recording_id ORDER BY ts, sample_id) AS INTEGER)
           AS position
  FROM dedup
  WHERE ts IS NOT NULL AND isfinite(spo2) AND isfinite(pulse_rate)),
fq AS (
  SELECT recording_id, 'spo2' AS signal, quantile_cont(spo2, 0.25) AS q1,
         quantile_cont(spo2, 0.75) AS q3 FROM v GROUP BY recording_id
  UNION ALL
  SELECT recording_id, 'pulse_rate', quantile_cont(pulse_rate, 0.25),
         quantile_cont(pulse_rate, 0.75) FROM v GROUP BY recording_id),
fences AS (
  SELECT recording_id, signal, q1, q3, q3 - q1 AS iqr,
         q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM fq),
flags AS (
  SELECT v.*,
         (v.spo2 < s.lower OR v.spo2 > s.upper) AS spo2_outlier,
         (v.pulse_rate < p.lower OR v.pulse_rate > p.upper) AS pulse_outlier
  FROM v
  JOIN fences s ON s.recording_id = v.recording_id AND s.signal = 'spo2'
  JOIN fences p ON p.recording_id = v.recording_id AND p.signal = 'pulse_rate'),
kept AS (
  SELECT recording_id, sample_id, ts, spo2, pulse_rate,
         CAST(row_number() OVER (PARTITION BY recording_id ORDER BY ts, sample_id) AS INTEGER)
           AS rn
  FROM flags WHERE NOT (spo2_outlier OR pulse_outlier))
"""


def _rolling() -> str:
    parts = []
    for w in WINDOWS:
        frame = f"(PARTITION BY recording_id ORDER BY rn ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"
        parts.append(f"CASE WHEN rn >= {w} THEN avg(pulse_rate) OVER {frame} END AS pm{w}")
        parts.append(
            f"CASE WHEN rn >= {w} THEN stddev_samp(pulse_rate) OVER {frame} ELSE 0 END"
            f" AS pulse_rate_std_{w}"
        )
        parts.append(f"CASE WHEN rn >= {w} THEN avg(spo2) OVER {frame} END AS sm{w}")
        parts.append(f"CASE WHEN rn >= {w} THEN min(spo2) OVER {frame} END AS sn{w}")
    return ",\n    ".join(parts)


def _backfill() -> str:
    parts = []
    for w in WINDOWS:
        for raw, name in (
            (f"pm{w}", f"pulse_rate_mean_{w}"),
            (f"sm{w}", f"spo2_mean_{w}"),
            (f"sn{w}", f"spo2_min_{w}"),
        ):
            parts.append(
                f"CASE WHEN rn >= {w} THEN {raw} ELSE max(CASE WHEN rn = {w} THEN {raw} END)"
                f" OVER (PARTITION BY recording_id) END AS {name}"
            )
    return ",\n    ".join(parts)


# every feature of kept samples, recording-wide values, levels and segments
FEATURE_STEPS = (
    VALID_STEPS
    + f""",
w1 AS (
  SELECT *,
    CASE WHEN rn >= 10 THEN stddev_samp(pulse_rate) OVER (PARTITION BY recording_id ORDER BY rn
         ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) ELSE 0 END AS hrv,
    COALESCE(spo2 - lag(spo2) OVER (PARTITION BY recording_id ORDER BY rn), 0) AS spo2_change,
    pulse_rate - lag(pulse_rate) OVER (PARTITION BY recording_id ORDER BY rn) AS pulse_diff,
    spo2 < 95 AS low_spo2,
    CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
    CAST(second(ts) AS INTEGER) AS second,
    {_rolling()}
  FROM kept),
w2 AS (
  SELECT *,
    COALESCE(spo2_change - lag(spo2_change) OVER (PARTITION BY recording_id ORDER BY rn), 0)
      AS spo2_accel,
    COALESCE(low_spo2 <> lag(low_spo2) OVER (PARTITION BY recording_id ORDER BY rn), TRUE)
      AS low_change,
    {_backfill()}
  FROM w1),
w3 AS (
  SELECT *,
    hour * 3600 + minute * 60 + second AS time_of_day,
    hrv / NULLIF(pulse_rate, 0) AS hrv_normalized,
    0.5 * (pulse_rate / NULLIF(pulse_rate_mean_60, 0)) + 0.3 * (hrv / NULLIF(pulse_rate, 0))
      + 0.2 * abs(spo2_change) AS cognitive_load_index,
    CAST(sum(CAST(low_change AS INTEGER)) OVER (PARTITION BY recording_id ORDER BY rn
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS segment
  FROM w2),
feat AS (
  SELECT *,
    abs(pulse_rate - avg(pulse_rate) OVER r) / NULLIF(stddev_pop(pulse_rate) OVER r, 0)
      AS pulse_zscore,
    abs(spo2 - avg(spo2) OVER r) / NULLIF(stddev_pop(spo2) OVER r, 0) AS spo2_zscore,
    abs(cognitive_load_index - avg(cognitive_load_index) OVER r)
      / NULLIF(stddev_pop(cognitive_load_index) OVER r, 0) AS cognitive_load_zscore
  FROM w3 WINDOW r AS (PARTITION BY recording_id)),
levels AS (
  SELECT *,
    CASE WHEN cognitive_load_zscore > 2.5 THEN 'Critical'
         WHEN cognitive_load_zscore > 2 THEN 'High'
         WHEN cognitive_load_zscore > 1.5 THEN 'Elevated'
         ELSE 'Normal' END AS workload_level
  FROM feat)
"""
)


def statement(steps: str, select: str, more: str = "") -> str:
    """``WITH <steps>, <more> <select>`` as one statement."""
    body = steps.strip()
    if more.strip():
        body += ",\n" + more.strip()
    return "WITH " + body + "\n" + select.strip()


# --- statements, one per result ---------------------------------------------------------

CLEAN_VITAL_SAMPLES = statement(
    VALID_STEPS, "SELECT recording_id, sample_id, ts, spo2, pulse_rate, position FROM v"
)

VALIDATE_RECORDINGS = statement(
    VALID_STEPS,
    """
SELECT *, CASE WHEN kept = 0 THEN 'empty' WHEN kept < 60 THEN 'short' ELSE 'ok' END AS status
FROM st""",
    """
reasons AS (
  SELECT recording_id, count(*) AS samples,
         count(*) FILTER (WHERE ts IS NULL) AS no_time,
         count(*) FILTER (WHERE ts IS NOT NULL
                          AND NOT coalesce(isfinite(spo2) AND isfinite(pulse_rate), FALSE))
           AS bad_signal
  FROM dedup GROUP BY recording_id),
fl AS (
  SELECT recording_id, count(*) AS valid,
         count(*) FILTER (WHERE spo2_outlier OR pulse_outlier) AS outliers
  FROM flags GROUP BY recording_id),
st AS (
  SELECT r.recording_id, r.samples, r.no_time, r.bad_signal,
         coalesce(fl.valid, 0) AS valid, coalesce(fl.outliers, 0) AS outliers,
         coalesce(fl.valid, 0) - coalesce(fl.outliers, 0) AS kept
  FROM reasons r LEFT JOIN fl USING (recording_id))""",
)

IQR_FENCES = statement(VALID_STEPS, "SELECT * FROM fences")

OUTLIER_FLAGS = statement(
    VALID_STEPS, "SELECT recording_id, sample_id, spo2_outlier, pulse_outlier FROM flags"
)

OUTLIER_ROWS = statement(
    VALID_STEPS,
    """SELECT recording_id, sample_id, ts, spo2, pulse_rate, spo2_outlier, pulse_outlier
FROM flags WHERE spo2_outlier OR pulse_outlier""",
)

KEPT_SAMPLES = statement(VALID_STEPS, "SELECT * FROM kept")


def _features(cols: str) -> str:
    return statement(FEATURE_STEPS, f"SELECT {cols} FROM levels")


TIME_OF_DAY_FEATURES = _features("sample_id, hour, minute, second, time_of_day")
HRV_FEATURES = _features("sample_id, hrv, hrv_normalized")
SPO2_DYNAMICS = _features("sample_id, spo2_change, spo2_accel")
ROLLING_VITAL_STATS = _features(
    "sample_id, "
    + ", ".join(
        f"pulse_rate_mean_{w}, pulse_rate_std_{w}, spo2_mean_{w}, spo2_min_{w}" for w in WINDOWS
    )
)
COMBINED_PULSE_HRV = _features(
    """sample_id, pulse_rate + hrv AS pulse_hrv_sum, pulse_rate * hrv AS pulse_hrv_prod,
greatest(pulse_rate, hrv) AS pulse_hrv_max, least(pulse_rate, hrv) AS pulse_hrv_min"""
)
BASELINE_RELATIVE_FEATURES = _features(
    ", ".join(
        ["sample_id"]
        + [
            f"{x} - pulse_rate_mean_60 AS {x}_sub_base, {x} / NULLIF(pulse_rate_mean_60, 0) AS {x}_div_base"
            for x in ("pulse_rate", "hrv", "spo2_change")
        ]
    )
)
COGNITIVE_LOAD_INDEX = _features("recording_id, sample_id, cognitive_load_index")
LOAD_ZSCORES = _features("sample_id, pulse_zscore, spo2_zscore, cognitive_load_zscore")
WORKLOAD_LEVELS = _features(
    "recording_id, sample_id, ts, cognitive_load_zscore, workload_level"
)
WORKLOAD_EVENTS = statement(
    FEATURE_STEPS,
    """SELECT recording_id, sample_id, ts, pulse_rate, spo2, cognitive_load_index,
       cognitive_load_zscore, workload_level
FROM levels WHERE cognitive_load_zscore > 1.5""",
)
WORKLOAD_LEVEL_COUNTS = statement(
    FEATURE_STEPS,
    "SELECT recording_id, workload_level, count(*) AS samples FROM levels GROUP BY ALL",
)
EARLIEST_WORKLOAD_EVENTS = statement(
    FEATURE_STEPS,
    """SELECT * FROM (
  SELECT recording_id,
         CAST(row_number() OVER (PARTITION BY recording_id ORDER BY ts, sample_id) AS INTEGER)
           AS rank,
         sample_id, ts, cognitive_load_zscore, workload_level
  FROM levels WHERE cognitive_load_zscore > 1.5) WHERE rank <= 5""",
)
RMSSD = statement(
    FEATURE_STEPS,
    "SELECT recording_id, count(*) AS n, sqrt(avg(pulse_diff * pulse_diff)) AS rmssd FROM levels GROUP BY ALL",
)
MINMAX_SCALED_FEATURES = statement(
    FEATURE_STEPS,
    "SELECT sample_id, "
    + ", ".join(
        f"""CASE WHEN {c} IS NULL THEN NULL
     WHEN max({c}) OVER r = min({c}) OVER r THEN 0
     ELSE ({c} - min({c}) OVER r) / (max({c}) OVER r - min({c}) OVER r) END AS {c}_scaled"""
        for c in ("pulse_rate", "spo2", "hrv", "cognitive_load_index")
    )
    + " FROM levels WINDOW r AS (PARTITION BY recording_id)",
)
LOW_SPO2_SEGMENTS = _features("recording_id, sample_id, low_spo2, segment")
DETECTED_STEPS = """
lowruns AS (
  SELECT recording_id, segment, count(*) AS samples, min(ts) AS start_ts, max(ts) AS end_ts
  FROM levels WHERE low_spo2 GROUP BY recording_id, segment),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY segment) AS i FROM lowruns),
detected AS (
  SELECT recording_id, 'detected_hypoxemia_' || CAST(i AS VARCHAR) AS period, segment,
         samples, start_ts, end_ts
  FROM numbered WHERE samples > 20)"""
DETECTED_HYPOXEMIA_PERIODS = statement(
    FEATURE_STEPS,
    "SELECT recording_id, period, samples, start_ts, end_ts FROM detected",
    DETECTED_STEPS,
)
PERIOD_STEPS = """
t0 AS (SELECT recording_id, min(ts) AS t0 FROM kept GROUP BY recording_id),
periods AS (
  SELECT r.recording_id, s.period,
         t0.t0 + to_minutes(CAST(s.start_minute AS BIGINT)) AS start_ts,
         t0.t0 + to_minutes(CAST(s.end_minute AS BIGINT)) AS end_ts
  FROM recordings r JOIN protocol_schedule s ON s.protocol = r.protocol
  JOIN t0 ON t0.recording_id = r.recording_id),
fixed AS (
  SELECT p.recording_id, p.period, k.sample_id, k.ts
  FROM periods p JOIN kept k ON k.recording_id = p.recording_id
   AND k.ts BETWEEN p.start_ts AND p.end_ts)"""
PROTOCOL_PERIOD_MEMBERS = statement(
    VALID_STEPS, "SELECT recording_id, period, sample_id, ts FROM fixed", PERIOD_STEPS
)
CRITICAL_PERIOD_MEMBERS = statement(
    FEATURE_STEPS,
    """SELECT recording_id, period, 'fixed' AS kind, sample_id, ts FROM fixed
UNION ALL
SELECT l.recording_id, d.period, 'detected', l.sample_id, l.ts
FROM levels l JOIN detected d ON d.recording_id = l.recording_id AND d.segment = l.segment""",
    DETECTED_STEPS + ",\n" + PERIOD_STEPS,
)
PERIOD_SUMMARY = statement(
    FEATURE_STEPS,
    """SELECT p.recording_id, p.period, 'fixed' AS kind, count(f.sample_id) AS samples,
       min(f.ts) AS first_ts, max(f.ts) AS last_ts
FROM periods p LEFT JOIN fixed f ON f.recording_id = p.recording_id AND f.period = p.period
GROUP BY ALL
UNION ALL
SELECT recording_id, period, 'detected', samples, start_ts, end_ts FROM detected""",
    DETECTED_STEPS + ",\n" + PERIOD_STEPS,
)
WORKLOAD_BY_PROTOCOL_PERIOD = statement(
    FEATURE_STEPS,
    """SELECT f.recording_id, f.period, l.workload_level, count(*) AS samples
FROM fixed f JOIN levels l ON l.sample_id = f.sample_id GROUP BY ALL""",
    PERIOD_STEPS,
)


def _runs(name: str, condition: str, aggs: str) -> str:
    return f"""
{name}_m AS (
  SELECT *, position - row_number() OVER (PARTITION BY recording_id ORDER BY position) AS grp
  FROM v WHERE {condition}),
{name} AS (
  SELECT recording_id,
         CAST(row_number() OVER (PARTITION BY recording_id ORDER BY min(position)) AS INTEGER)
           AS episode,
         min(ts) AS start_ts, max(ts) AS end_ts,
         date_diff('microsecond', min(ts), max(ts)) / 1e6 AS duration_s,
         count(*) AS samples, max(position) AS last_position, {aggs}
  FROM {name}_m GROUP BY recording_id, grp)"""


HYPOXEMIA_STEPS = _runs("hyp", "spo2 < 92", "min(spo2) AS min_spo2, max(pulse_rate) AS max_pulse")
PULSE_STEPS = _runs("pul", "pulse_rate > 100", "max(pulse_rate) AS max_pulse, min(spo2) AS min_spo2")
SEVERITY = "CASE WHEN min_spo2 <= 80 THEN 'severe' WHEN min_spo2 <= 87 THEN 'moderate' ELSE 'mild' END"

HYPOXEMIA_EPISODES = statement(
    VALID_STEPS,
    f"""SELECT recording_id, episode, start_ts, end_ts, duration_s, samples, min_spo2, max_pulse,
       {SEVERITY} AS severity FROM hyp""",
    HYPOXEMIA_STEPS,
)
ELEVATED_PULSE_EPISODES = statement(
    VALID_STEPS,
    """SELECT recording_id, episode, start_ts, end_ts, duration_s, samples, max_pulse, min_spo2,
       samples = 1 AS brief FROM pul""",
    PULSE_STEPS,
)
EPISODE_RECOVERY = statement(
    VALID_STEPS,
    """SELECT h.recording_id, h.episode, h.end_ts, r.ts AS recovered_ts,
       date_diff('microsecond', h.end_ts, r.ts) / 1e6 AS recovery_s
FROM hyp h LEFT JOIN LATERAL (
  SELECT ts FROM v WHERE v.recording_id = h.recording_id AND v.position > h.last_position
    AND v.spo2 >= 95 ORDER BY v.position LIMIT 1) r ON TRUE""",
    HYPOXEMIA_STEPS,
)
OVERLAP_STEPS = """
ov AS (
  SELECT p.recording_id, p.episode, p.duration_s, p.start_ts,
         (SELECT min(v.spo2) FROM v WHERE v.recording_id = p.recording_id
            AND v.ts BETWEEN p.start_ts AND p.end_ts) AS lowest_spo2,
         (SELECT count(*) FROM hyp h WHERE h.recording_id = p.recording_id
            AND h.start_ts <= p.end_ts AND p.start_ts <= h.end_ts) AS overlapping_hypoxemia
  FROM pul p)"""
PULSE_EPISODE_OVERLAP = statement(
    VALID_STEPS,
    """SELECT recording_id, episode, lowest_spo2, overlapping_hypoxemia > 0 AS with_hypoxemia,
       overlapping_hypoxemia FROM ov""",
    HYPOXEMIA_STEPS + ",\n" + PULSE_STEPS + ",\n" + OVERLAP_STEPS,
)
OVERLAP_SESSION_SUMMARY = statement(
    VALID_STEPS,
    """SELECT recording_id, count(*) AS episodes,
       count(*) FILTER (WHERE overlapping_hypoxemia > 0) AS with_hypoxemia,
       count(*) FILTER (WHERE overlapping_hypoxemia = 0) AS without_hypoxemia,
       CAST(arg_min(episode, (-duration_s, start_ts)) AS INTEGER) AS longest_episode,
       max(duration_s) AS longest_duration_s
FROM ov GROUP BY recording_id""",
    HYPOXEMIA_STEPS + ",\n" + PULSE_STEPS + ",\n" + OVERLAP_STEPS,
)
TIME_IN_RANGE = statement(
    VALID_STEPS,
    """SELECT recording_id, count(*) AS samples,
       avg(CASE WHEN spo2 BETWEEN 92 AND 99 THEN 1.0 ELSE 0.0 END) AS spo2_in_range,
       avg(CASE WHEN pulse_rate BETWEEN 80 AND 100 THEN 1.0 ELSE 0.0 END) AS pulse_in_range
FROM v GROUP BY recording_id""",
)
SESSION_EXTREMES = statement(
    VALID_STEPS,
    """SELECT recording_id, 'lowest_spo2' AS kind, sample_id, ts, spo2 AS value
FROM v QUALIFY spo2 = min(spo2) OVER (PARTITION BY recording_id)
UNION ALL
SELECT recording_id, 'highest_pulse', sample_id, ts, pulse_rate
FROM v QUALIFY pulse_rate = max(pulse_rate) OVER (PARTITION BY recording_id)""",
)
HOURLY_VITALS_ROLLUP = statement(
    VALID_STEPS,
    """SELECT recording_id, date_trunc('hour', ts) AS hour, count(*) AS samples,
       avg(spo2) AS mean_spo2, min(spo2) AS min_spo2, avg(pulse_rate) AS mean_pulse,
       max(pulse_rate) AS max_pulse, avg(CASE WHEN spo2 < 92 THEN 1.0 ELSE 0.0 END) AS low_share
FROM v GROUP BY ALL""",
)
SAMPLING_GAPS = statement(
    VALID_STEPS,
    """SELECT recording_id, prev_sample_id, prev_ts, next_ts, gap_s FROM (
  SELECT v.recording_id,
         lag(sample_id) OVER w AS prev_sample_id, lag(ts) OVER w AS prev_ts, ts AS next_ts,
         date_diff('microsecond', lag(ts) OVER w, ts) / 1e6 AS gap_s, r.sample_period_s
  FROM v JOIN recordings r USING (recording_id)
  WINDOW w AS (PARTITION BY v.recording_id ORDER BY ts, sample_id))
WHERE gap_s > 2 * sample_period_s""",
)
CONFLICTING_TIMESTAMPS = """
WITH d AS (SELECT DISTINCT ON (sample_id) * FROM vital_samples WHERE ts IS NOT NULL)
SELECT recording_id, ts, count(*) AS samples,
       count(DISTINCT spo2) AS spo2_values, count(DISTINCT pulse_rate) AS pulse_values
FROM d GROUP BY recording_id, ts HAVING count(*) >= 2"""
LATE_SAMPLE_REPORT = """
SELECT recording_id, count(*) AS rows, count(DISTINCT sample_id) AS samples,
       count(*) - count(DISTINCT sample_id) AS repeats,
       count(DISTINCT sample_id) FILTER (
         WHERE ts IS NOT NULL AND date_diff('microsecond', ts, ingested_at) > 3600e6) AS late,
       max(date_diff('microsecond', ts, ingested_at)) / 1e6 AS max_delay_s
FROM vital_samples GROUP BY recording_id"""
SITE_KEY = "lower(regexp_replace(site, '^\\s+|\\s+$', '', 'g'))"
SITE_SUMMARY = statement(
    VALID_STEPS,
    f"""SELECT {SITE_KEY} AS site_key, count(*) AS recordings,
       count(DISTINCT subject_code) AS subjects,
       coalesce(sum((SELECT count(*) FROM v WHERE v.recording_id = r.recording_id)), 0) AS samples,
       avg((SELECT avg(CASE WHEN spo2 BETWEEN 92 AND 99 THEN 1.0 ELSE 0.0 END) FROM v
            WHERE v.recording_id = r.recording_id)) AS mean_spo2_in_range,
       sum((SELECT count(*) FROM hyp WHERE hyp.recording_id = r.recording_id)) AS hypoxemia_episodes,
       sum((SELECT count(*) FROM pul WHERE pul.recording_id = r.recording_id)) AS pulse_episodes
FROM recordings r GROUP BY 1""",
    HYPOXEMIA_STEPS + ",\n" + PULSE_STEPS,
)
SUBJECT_EPISODE_BURDEN = statement(
    VALID_STEPS,
    """SELECT r.subject_code, count(DISTINCT r.recording_id) AS recordings, count(h.episode) AS episodes,
       coalesce(sum(h.duration_s), 0) AS total_duration_s, max(h.duration_s) AS longest_duration_s,
       min(h.min_spo2) AS lowest_spo2
FROM recordings r LEFT JOIN hyp h USING (recording_id)
WHERE r.subject_code IS NOT NULL GROUP BY r.subject_code""",
    HYPOXEMIA_STEPS,
)
SUMMARY_NAMES = (
    "spo2", "pulse_rate", "time_of_day", "hrv", "hrv_normalized", "spo2_change", "spo2_accel",
    "pulse_rate_mean_60", "cognitive_load_index",
)
SUMMARY_STATISTICS = statement(
    FEATURE_STEPS,
    """SELECT recording_id, feature, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.10) AS p10,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.50) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.90) AS p90,
       quantile_cont(value, 0.95) AS p95, max(value) AS max
FROM ("""
    + " UNION ALL ".join(
        f"SELECT recording_id, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM levels"
        for f in SUMMARY_NAMES
    )
    + """)
GROUP BY recording_id, feature""",
)
CORRELATION_NAMES = ("spo2", "pulse_rate", "hrv", "cognitive_load_index", "spo2_change", "pulse_rate_mean_30")
FEATURE_CORRELATIONS = statement(
    FEATURE_STEPS,
    "SELECT recording_id, feature_a, feature_b, "
    "CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) < 2 THEN NULL "
    "WHEN stddev_samp(a) FILTER (WHERE b IS NOT NULL) = 0 OR stddev_samp(b) FILTER (WHERE a IS NOT NULL) = 0 THEN NULL "
    "ELSE covar_samp(a, b) / (stddev_samp(a) FILTER (WHERE b IS NOT NULL) * stddev_samp(b) FILTER (WHERE a IS NOT NULL)) END AS r "
    "FROM ("
    + " UNION ALL ".join(
        f"SELECT recording_id, '{x}' AS feature_a, '{y}' AS feature_b, {x} AS a, {y} AS b FROM levels"
        for x in CORRELATION_NAMES
        for y in CORRELATION_NAMES
    )
    + ") GROUP BY recording_id, feature_a, feature_b",
)
WORKLOAD_INTERVALS = statement(
    FEATURE_STEPS,
    """SELECT recording_id,
       CAST(row_number() OVER (PARTITION BY recording_id ORDER BY min(rn)) AS INTEGER) AS interval,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
       max(cognitive_load_index) AS peak_index, bool_or(workload_level = 'Critical') AS critical
FROM (SELECT *, rn - row_number() OVER (PARTITION BY recording_id ORDER BY rn) AS grp
      FROM levels WHERE workload_level IN ('High', 'Critical'))
GROUP BY recording_id, grp""",
)
SESSION_TOTALS = statement(
    FEATURE_STEPS,
    """SELECT s.recording_id, s.kept AS processed, s.outliers,
       coalesce(e.events, 0) AS events,
       CASE WHEN s.kept >= 2 THEN CAST(least(3, greatest(1, s.kept // 100)) AS INTEGER) END AS clusters
FROM st s LEFT JOIN (SELECT recording_id, count(*) FILTER (WHERE cognitive_load_zscore > 1.5) AS events
                     FROM levels GROUP BY ALL) e USING (recording_id)
WHERE s.valid > 0""",
    """
fl AS (
  SELECT recording_id, count(*) AS valid,
         count(*) FILTER (WHERE spo2_outlier OR pulse_outlier) AS outliers
  FROM flags GROUP BY recording_id),
st AS (SELECT recording_id, valid, outliers, valid - outliers AS kept FROM fl)""",
)
STREAMING_HYPOXEMIA_ALERTS = statement(
    VALID_STEPS,
    f"SELECT recording_id, episode, start_ts, end_ts, min_spo2, {SEVERITY} AS severity FROM hyp",
    HYPOXEMIA_STEPS,
)

# timed, distinct eye-tracker frames (G) with step size, blink onset and pupil
GAZE_STEPS = """
gf AS (SELECT DISTINCT ON (recording_id, frame_number) * FROM gaze_frames),
g0 AS (
  SELECT recording_id, frame_number, ts, gaze_x, gaze_y, left_blink,
         lag(gaze_x) OVER w AS px, lag(gaze_y) OVER w AS py, lag(left_blink) OVER w AS pb,
         CASE WHEN left_pupil_size > 0 AND right_pupil_size > 0
                THEN (left_pupil_size + right_pupil_size) / 2
              WHEN left_pupil_size > 0 THEN left_pupil_size
              WHEN right_pupil_size > 0 THEN right_pupil_size END AS pupil
  FROM gf WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY recording_id ORDER BY ts, frame_number)),
g AS (
  SELECT *, sqrt((gaze_x - px) * (gaze_x - px) + (gaze_y - py) * (gaze_y - py)) AS step,
         left_blink = 1 AND (pb IS NULL OR pb = 0) AS blink_onset
  FROM g0)
"""
GAZE_FRAME_GAPS = statement(
    GAZE_STEPS,
    """SELECT c.recording_id, c.frames, c.lost_frames, t.first_ts, t.last_ts, t.max_gap_ms,
       CASE WHEN date_diff('microsecond', t.first_ts, t.last_ts) > 0
            THEN (t.timed - 1) / (date_diff('microsecond', t.first_ts, t.last_ts) / 1e6) END
         AS frame_rate
FROM (SELECT recording_id, count(*) AS frames,
             max(frame_number) - min(frame_number) + 1 - count(*) AS lost_frames
      FROM gf GROUP BY recording_id) c
LEFT JOIN (SELECT recording_id, count(*) AS timed, min(ts) AS first_ts, max(ts) AS last_ts,
                  max(date_diff('microsecond', prev_ts, ts) / 1e3) AS max_gap_ms
           FROM (SELECT recording_id, ts,
                        lag(ts) OVER (PARTITION BY recording_id ORDER BY ts, frame_number) AS prev_ts
                 FROM gf WHERE ts IS NOT NULL) GROUP BY recording_id) t USING (recording_id)""",
)
GAZE_VALIDITY = statement(
    GAZE_STEPS,
    """SELECT recording_id, count(*) AS frames,
       avg(CASE WHEN left_pupil_size = 0 OR right_pupil_size = 0 THEN 1.0 ELSE 0.0 END)
         AS pupil_missing,
       avg(CASE WHEN left_blink = 1 OR right_blink = 1 THEN 1.0 ELSE 0.0 END) AS blink_share,
       avg(CASE WHEN left_blink <> right_blink THEN 1.0 ELSE 0.0 END) AS blink_disagree,
       avg(CASE WHEN gaze_x = 0 AND gaze_y = 0 THEN 1.0 ELSE 0.0 END) AS zero_gaze,
       count(*) FILTER (WHERE ts IS NULL) AS no_time
FROM gf GROUP BY recording_id""",
)
GAZE_METRICS = statement(
    GAZE_STEPS,
    """SELECT m.recording_id, m.minute, m.frames, m.fixation_share, m.blink_onsets,
       m.pupil - r.pupil AS pupil_dilation
FROM (SELECT recording_id, date_trunc('minute', ts) AS minute, count(*) AS frames,
             CAST(count(*) FILTER (WHERE step < 50) AS DOUBLE) / nullif(count(step), 0)
               AS fixation_share,
             count(*) FILTER (WHERE blink_onset) AS blink_onsets, avg(pupil) AS pupil
      FROM g GROUP BY ALL) m
JOIN (SELECT recording_id, avg(pupil) AS pupil FROM g GROUP BY ALL) r USING (recording_id)""",
)
GAZE_BY_EPISODE = statement(
    VALID_STEPS,
    """SELECT p.recording_id, p.episode,
       count(*) FILTER (WHERE g.ts BETWEEN p.start_ts AND p.end_ts) AS frames_in,
       count(*) FILTER (WHERE NOT g.ts BETWEEN p.start_ts AND p.end_ts) AS frames_out,
       CAST(count(*) FILTER (WHERE g.ts BETWEEN p.start_ts AND p.end_ts AND g.step < 50) AS DOUBLE)
         / nullif(count(g.step) FILTER (WHERE g.ts BETWEEN p.start_ts AND p.end_ts), 0)
         AS fixation_share_in,
       CAST(count(*) FILTER (WHERE NOT g.ts BETWEEN p.start_ts AND p.end_ts AND g.step < 50) AS DOUBLE)
         / nullif(count(g.step) FILTER (WHERE NOT g.ts BETWEEN p.start_ts AND p.end_ts), 0)
         AS fixation_share_out,
       avg(g.pupil) FILTER (WHERE g.ts BETWEEN p.start_ts AND p.end_ts) AS pupil_in,
       avg(g.pupil) FILTER (WHERE NOT g.ts BETWEEN p.start_ts AND p.end_ts) AS pupil_out
FROM pul p JOIN g ON g.recording_id = p.recording_id
GROUP BY p.recording_id, p.episode""",
    PULSE_STEPS + ",\n" + GAZE_STEPS,
)

GAZE_PULSE_MINUTE_CORRELATION = statement(
    VALID_STEPS,
    """SELECT recording_id, count(*) AS minutes,
       covar_samp(CASE WHEN mean_pulse IS NOT NULL THEN pupil_dilation END, CASE WHEN pupil_dilation IS NOT NULL THEN mean_pulse END)
         / nullif(stddev_samp(CASE WHEN mean_pulse IS NOT NULL THEN pupil_dilation END) * stddev_samp(CASE WHEN pupil_dilation IS NOT NULL THEN mean_pulse END), 0) AS r_pupil_pulse,
       covar_samp(CASE WHEN mean_pulse IS NOT NULL THEN fixation_share END, CASE WHEN fixation_share IS NOT NULL THEN mean_pulse END)
         / nullif(stddev_samp(CASE WHEN mean_pulse IS NOT NULL THEN fixation_share END) * stddev_samp(CASE WHEN fixation_share IS NOT NULL THEN mean_pulse END), 0) AS r_fixation_pulse,
       covar_samp(CASE WHEN mean_spo2 IS NOT NULL THEN pupil_dilation END, CASE WHEN pupil_dilation IS NOT NULL THEN mean_spo2 END)
         / nullif(stddev_samp(CASE WHEN mean_spo2 IS NOT NULL THEN pupil_dilation END) * stddev_samp(CASE WHEN pupil_dilation IS NOT NULL THEN mean_spo2 END), 0) AS r_pupil_spo2,
       covar_samp(CASE WHEN mean_spo2 IS NOT NULL THEN fixation_share END, CASE WHEN fixation_share IS NOT NULL THEN mean_spo2 END)
         / nullif(stddev_samp(CASE WHEN mean_spo2 IS NOT NULL THEN fixation_share END) * stddev_samp(CASE WHEN fixation_share IS NOT NULL THEN mean_spo2 END), 0) AS r_fixation_spo2
FROM (
  SELECT recording_id, minute, fixation_share, pupil - rec_pupil AS pupil_dilation
  FROM (SELECT recording_id, date_trunc('minute', ts) AS minute,
               CAST(count(*) FILTER (WHERE step < 50) AS DOUBLE) / nullif(count(step), 0)
                 AS fixation_share,
               avg(pupil) AS pupil
        FROM g GROUP BY ALL) gm
  JOIN (SELECT recording_id, avg(pupil) AS rec_pupil FROM g GROUP BY ALL) gr USING (recording_id)) m
JOIN (SELECT recording_id, date_trunc('minute', ts) AS minute, avg(pulse_rate) AS mean_pulse,
             avg(spo2) AS mean_spo2
      FROM v GROUP BY ALL) vm USING (recording_id, minute)
GROUP BY recording_id""",
    GAZE_STEPS,
)

EPISODE_TIMELINE = statement(
    FEATURE_STEPS,
    """SELECT recording_id,
       CAST(row_number() OVER w AS INTEGER) AS item, kind, name, start_ts, end_ts,
       date_diff('microsecond', lag(end_ts) OVER w, start_ts) / 1e6 AS gap_s
FROM (
  SELECT recording_id, 'hypoxemia' AS kind, 'hypoxemia_' || CAST(episode AS VARCHAR) AS name,
         start_ts, end_ts FROM hyp
  UNION ALL
  SELECT recording_id, 'elevated_pulse', 'elevated_pulse_' || CAST(episode AS VARCHAR),
         start_ts, end_ts FROM pul
  UNION ALL
  SELECT recording_id, 'detected_period', period, start_ts, end_ts FROM detected)
WINDOW w AS (PARTITION BY recording_id ORDER BY start_ts, kind)""",
    DETECTED_STEPS + ",\n" + HYPOXEMIA_STEPS + ",\n" + PULSE_STEPS,
)

GAZE_BY_WORKLOAD_LEVEL = statement(
    FEATURE_STEPS,
    """SELECT g.recording_id, l.workload_level, count(*) AS frames,
       CAST(count(*) FILTER (WHERE step < 50) AS DOUBLE) / nullif(count(step), 0) AS fixation_share,
       count(*) FILTER (WHERE g.blink_onset) AS blink_onsets, avg(g.pupil) AS mean_pupil
FROM g ASOF JOIN latest l ON g.recording_id = l.recording_id AND g.ts >= l.ts
WHERE g.ts <= l.last_ts GROUP BY ALL""",
    GAZE_STEPS
    + """, latest AS (
  SELECT recording_id, ts, arg_max(workload_level, sample_id) AS workload_level,
         max(ts) OVER (PARTITION BY recording_id) AS last_ts
  FROM levels GROUP BY recording_id, ts)""",
)
# valid samples without those of a probe that was off or a device that reports an error
WORKING_STEPS = VALID_STEPS.replace("isfinite(pulse_rate))", "isfinite(pulse_rate) AND spo2 <> 0 AND pulse_rate <> 255)")
HYPOXEMIA_RESPONSE_PROFILE = statement(
    WORKING_STEPS,
    """SELECT severity, offset_minute, count(*) AS onsets, avg(spo2) AS mean_spo2, avg(pulse_rate) AS mean_pulse
FROM near GROUP BY ALL""",
    HYPOXEMIA_STEPS
    + f""",
onsets AS (
  SELECT *, {SEVERITY} AS severity FROM hyp
  QUALIFY coalesce(start_ts > lag(end_ts) OVER (PARTITION BY recording_id ORDER BY episode) + INTERVAL 5 minute, TRUE)),
near AS (
  SELECT o.recording_id, o.episode, o.severity, avg(v.spo2) AS spo2, avg(v.pulse_rate) AS pulse_rate,
         CAST(floor(date_diff('microsecond', o.start_ts, v.ts) / 6e7) AS INTEGER) AS offset_minute
  FROM onsets o JOIN v ON v.recording_id = o.recording_id
   AND v.ts >= o.start_ts - INTERVAL 5 minute AND v.ts < o.start_ts + INTERVAL 15 minute
  GROUP BY ALL)""",
)
UNFILTERED_HYPOXEMIA_PERIODS = statement(
    VALID_STEPS,
    """SELECT recording_id, 'detected_hypoxemia_' || CAST(run AS VARCHAR) AS period, count(*) AS samples,
       min(ts) AS start_ts, max(ts) AS end_ts, min(spo2) AS lowest_spo2
FROM numbered WHERE spo2 < 95 GROUP BY recording_id, run HAVING count(*) > 20""",
    """steps AS (
  SELECT v.*, lag(spo2) OVER w AS prev_spo2,
         coalesce(date_diff('microsecond', lag(ts) OVER w, ts) / 1e6 > 2 * sample_period_s, FALSE) AS gap
  FROM v LEFT JOIN recordings r USING (recording_id)
  WINDOW w AS (PARTITION BY v.recording_id ORDER BY ts, sample_id)),
numbered AS (
  SELECT *, sum(CASE WHEN spo2 < 95 AND (prev_spo2 IS NULL OR prev_spo2 >= 95 OR gap) THEN 1 ELSE 0 END)
              OVER (PARTITION BY recording_id ORDER BY ts, sample_id ROWS UNBOUNDED PRECEDING) AS run
  FROM steps)""",
)
PROTOCOL_PERIOD_EFFECTS = statement(
    FEATURE_STEPS,
    """SELECT s.protocol, s.period, m.measure, count(d.value) AS recordings, avg(d.value) AS mean_difference,
       stddev_samp(d.value) AS std_difference
FROM (SELECT DISTINCT protocol, period FROM protocol_schedule) s
CROSS JOIN (SELECT DISTINCT measure FROM measured) m
LEFT JOIN (
  SELECT r.protocol, i.period, i.measure, i.value - b.value AS value
  FROM (SELECT f.recording_id, f.period, m.measure, avg(m.value) AS value
        FROM fixed f JOIN measured m USING (sample_id) GROUP BY ALL) i
  JOIN (SELECT recording_id, measure, avg(value) AS value FROM measured
        WHERE sample_id NOT IN (SELECT sample_id FROM fixed) GROUP BY ALL) b USING (recording_id, measure)
  JOIN recordings r USING (recording_id)) d USING (protocol, period, measure)
GROUP BY ALL""",
    PERIOD_STEPS
    + """,
measured AS (
  SELECT recording_id, sample_id, unnest(['spo2', 'pulse_rate', 'cognitive_load_index']) AS measure,
         unnest([spo2, pulse_rate, cognitive_load_index]) AS value
  FROM levels)""",
)
DEVICE_FAULT_REPORT = statement(
    VALID_STEPS,
    """SELECT device_model, count(*) AS recordings, coalesce(sum(samples), 0) AS samples,
       coalesce(sum(probe_off), 0) AS probe_off, coalesce(sum(error_codes), 0) AS error_codes,
       coalesce(sum(unusable), 0) AS unusable, CAST(sum(faulty) AS DOUBLE) / sum(samples) AS fault_share,
       coalesce(sum(episodes), 0) AS episodes, coalesce(sum(false_episodes), 0) AS false_episodes
FROM recordings LEFT JOIN faults USING (recording_id)
LEFT JOIN (SELECT recording_id, count(*) AS episodes, count(*) FILTER (WHERE highest = 0) AS false_episodes
           FROM hyp GROUP BY ALL) USING (recording_id)
GROUP BY device_model""",
    _runs("hyp", "spo2 < 92", "max(spo2) AS highest")
    + """,
marked AS (
  SELECT *, coalesce(spo2 = 0, FALSE) AS off, coalesce(pulse_rate = 255, FALSE) AS error,
         ts IS NULL OR NOT coalesce(isfinite(spo2) AND isfinite(pulse_rate), FALSE) AS bad
  FROM dedup),
faults AS (
  SELECT recording_id, count(*) AS samples, count(*) FILTER (WHERE off) AS probe_off,
         count(*) FILTER (WHERE error) AS error_codes, count(*) FILTER (WHERE bad) AS unusable,
         count(*) FILTER (WHERE off OR error OR bad) AS faulty
  FROM marked GROUP BY recording_id)""",
)
OXYGEN_DESATURATION_INDEX = statement(
    WORKING_STEPS,
    """SELECT recording_id, sum(recorded) / 3.6e9 AS hours,
       count(*) FILTER (WHERE low AND NOT coalesce(prev_low, FALSE)) AS desaturations,
       count(*) FILTER (WHERE low AND NOT coalesce(prev_low, FALSE)) / nullif(sum(recorded) / 3.6e9, 0) AS odi,
       sum(CASE WHEN prev_spo2 < 90 THEN recorded ELSE 0 END) / nullif(sum(recorded), 0) AS share_below_90
FROM steps GROUP BY recording_id""",
    """marked AS (
  SELECT *, coalesce(round(avg(spo2) OVER (PARTITION BY recording_id ORDER BY ts
    RANGE BETWEEN INTERVAL 120 second PRECEDING AND INTERVAL 1 microsecond PRECEDING) - spo2, 6) >= 4, FALSE) AS low
  FROM v),
steps AS (
  SELECT *, lag(low) OVER w AS prev_low, lag(spo2) OVER w AS prev_spo2,
         CASE WHEN ts - lag(ts) OVER w <= INTERVAL 120 second THEN date_diff('microsecond', lag(ts) OVER w, ts) ELSE 0 END AS recorded
  FROM marked WINDOW w AS (PARTITION BY recording_id ORDER BY ts, sample_id))""",
)
EVEN_RATE_VITALS = statement(
    WORKING_STEPS,
    """SELECT recording_id, slot_ts, spo2, pulse_rate, samples FROM slots
UNION ALL
SELECT recording_id, prev_ts + to_seconds(10 * k), prev_spo2 + (spo2 - prev_spo2) * k / n,
       prev_pulse + (pulse_rate - prev_pulse) * k / n, 0
FROM (SELECT *, unnest(range(1, n)) AS k FROM steps WHERE n <= 12)""",
    """slots AS (
  SELECT recording_id, time_bucket(INTERVAL 10 second, ts) AS slot_ts, avg(spo2) AS spo2,
         avg(pulse_rate) AS pulse_rate, count(*) AS samples
  FROM v GROUP BY ALL),
steps AS (
  SELECT *, lag(slot_ts) OVER w AS prev_ts, lag(spo2) OVER w AS prev_spo2, lag(pulse_rate) OVER w AS prev_pulse,
         date_diff('second', lag(slot_ts) OVER w, slot_ts) // 10 AS n
  FROM slots WINDOW w AS (PARTITION BY recording_id ORDER BY slot_ts))""",
)
COPIED_RECORDINGS = statement(
    VALID_STEPS,
    """SELECT n.recording_id, n.points, t.twin_id, coalesce(t.shared, 0) AS shared,
       coalesce(t.shared, 0) / n.points AS shared_share, a.subject_code = b.subject_code AS same_subject
FROM (SELECT recording_id, count(*) AS points FROM points GROUP BY ALL) n
LEFT JOIN twins t USING (recording_id)
LEFT JOIN recordings a ON a.recording_id = n.recording_id
LEFT JOIN recordings b ON b.recording_id = t.twin_id""",
    """points AS (SELECT DISTINCT recording_id, ts, spo2, pulse_rate FROM v),
twins AS (
  SELECT p.recording_id, q.recording_id AS twin_id, count(*) AS shared
  FROM points p JOIN points q USING (ts, spo2, pulse_rate) WHERE p.recording_id <> q.recording_id
  GROUP BY p.recording_id, q.recording_id
  QUALIFY row_number() OVER (PARTITION BY p.recording_id ORDER BY count(*) DESC, q.recording_id) = 1)""",
)
GAZE_FIXATIONS = """WITH frames AS (
  SELECT DISTINCT ON (recording_id, frame_number) *,
         left_blink = 0 AND right_blink = 0 AND NOT (gaze_x = 0 AND gaze_y = 0) AS usable
  FROM gaze_frames WHERE ts IS NOT NULL),
steps AS (
  SELECT *, usable AND lag(usable) OVER w AND ts - lag(ts) OVER w <= INTERVAL 200 millisecond
         AND sqrt(pow(gaze_x - lag(gaze_x) OVER w, 2) + pow(gaze_y - lag(gaze_y) OVER w, 2)) < 50 AS follows
  FROM frames WINDOW w AS (PARTITION BY recording_id ORDER BY ts, frame_number)),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT coalesce(follows, FALSE)) OVER (
    PARTITION BY recording_id ORDER BY ts, frame_number ROWS UNBOUNDED PRECEDING) AS run
  FROM steps)
SELECT recording_id, CAST(row_number() OVER (PARTITION BY recording_id ORDER BY run) AS INTEGER) AS fixation,
       min(ts) AS start_ts, max(ts) AS end_ts, date_diff('microsecond', min(ts), max(ts)) / 1000 AS duration_ms,
       count(*) AS frames, avg(gaze_x) AS mean_x, avg(gaze_y) AS mean_y
FROM runs WHERE usable GROUP BY recording_id, run HAVING max(ts) - min(ts) >= INTERVAL 100 millisecond"""
