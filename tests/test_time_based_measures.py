"""Early warning of hypoxemia against plain loops, and copied recordings that the tables lack."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pulseframe.config import WorkloadConfig
from pulseframe.operators import copies, early_warning
from pulseframe.operators.clean import valid_samples

START = dt.datetime(2026, 3, 9, 7, 50)
SCHEMA = "sample_id long, recording_id long, ts timestamp_ntz, spo2 double, pulse_rate double"
CFG = WorkloadConfig(time_block_s=600)


def table(spark, signals: dict[int, list[tuple[float, float]]]):
    """Samples from (second, spo2) lists per recording."""
    rows, n = [], 0
    for recording, points in signals.items():
        for second, spo2 in points:
            n += 1
            rows.append((n, recording, START + dt.timedelta(seconds=second), float(spo2), 80.0))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def falling():
    """Made-up recordings in which SpO2 drifts down for six minutes before each hypoxemia."""
    rng, signals = random.Random(5), {}
    for recording in range(1, 9):
        points = []
        for minute in range(90):
            phase = (minute + 7 * recording) % 30
            level = 97.0 if phase < 20 else 97.0 - 0.8 * (phase - 19) if phase < 26 else 89.0
            if rng.random() > 0.1:
                points += [(60 * minute + s, round(level + rng.uniform(-0.4, 0.4), 1)) for s in (5, 35)]
        signals[recording] = points
    return signals


# recordings 1 and 2 share a subject; 7 has none and 8 isn't listed
SUBJECTS = {1: "a", 2: "a", 3: "b", 4: "c", 5: "d", 6: "e", 7: None}


def scored(spark, signals, subjects=SUBJECTS):
    recordings = spark.createDataFrame(list(subjects.items()), "recording_id long, subject_code string")
    minutes = early_warning.warning_minutes(valid_samples(table(spark, signals), CFG), CFG)
    labelled = minutes.filter(F.col("label").isNotNull())
    model = early_warning.fit_warning_model(labelled)
    return labelled, model, early_warning.risk_from_other_subjects(labelled, recordings, model)


def test_labels_and_risks_equal_a_plain_loop(spark, falling):
    labelled, _, result = scored(spark, falling)
    got = {(r.recording_id, r.minute): r for r in result.collect()}
    assert len(got) == labelled.count()

    want = {}
    for recording, points in falling.items():
        minutes = {}
        for second, spo2 in points:
            minutes.setdefault(second // 60, []).append(spo2)
        for m, values in minutes.items():
            ahead = [v for k in range(m + 1, m + 6) for v in minutes.get(k, [])]
            if min(values) >= 92 and ahead:
                want[recording, START + dt.timedelta(minutes=m)] = min(ahead) < 92
    assert {k: r.label for k, r in got.items()} == want

    subject = lambda r: SUBJECTS.get(r) or r
    rows = list(got.values())
    for row in rows[::17]:
        others = [r for r in rows if subject(r.recording_id) != subject(row.recording_id)]
        rate = sum(r.label for r in others) / len(others)
        for same in (lambda r: r.level == row.level, lambda r: (r.level, r.fall) == (row.level, row.fall)):
            alike = [r.label for r in others if same(r)]
            rate = (sum(alike) + early_warning.PRIOR_MINUTES * rate) / (len(alike) + early_warning.PRIOR_MINUTES)
        assert row.risk == pytest.approx(rate)


def test_slow_falls_warn_and_later_samples_change_nothing(spark, falling):
    _, model, result = scored(spark, falling)
    assert early_warning.separation(result).first().auc > 0.8
    before = {r.minute: r.risk for r in result.filter("recording_id = 3").collect()}
    cut = falling | {3: [p for p in falling[3] if p[0] < 2400]}
    after = {r.minute: r.risk for r in scored(spark, cut)[2].filter("recording_id = 3").collect()}
    assert after and all(before[m] == pytest.approx(risk) for m, risk in after.items())

    new = early_warning.warning_minutes(valid_samples(table(spark, {99: falling[4]}), CFG), CFG)
    risks = early_warning.score_minutes(new, model)
    assert risks.count() == new.count() and risks.filter("risk IS NULL OR risk NOT BETWEEN 0 AND 1").isEmpty()


def test_one_subject_alone_has_no_risk(spark, falling):
    result = scored(spark, {1: falling[1], 2: falling[2]})[2]
    assert result.count() and result.filter("risk IS NOT NULL").isEmpty()
    assert early_warning.separation(result).first().auc is None
    assert scored(spark, {1: [(0, 97.0)]})[2].isEmpty()


def test_copied_recordings_equal_a_plain_loop(spark):
    rng = random.Random(3)
    base = [(s, rng.choice([95, 96, 97])) for s in range(0, 3000, 20)]
    signals = {
        1: base[:100],
        2: base,
        3: base,  # stored three times in full
        9: base,
        4: base[40:] + [(9000, 95)],
        5: [(s + 1, v) for s, v in base],  # shares nothing
        6: base[:100] + [(8000, 90)],
        7: base + [(9000, 95)],  # holds all of another one
    }
    codes = {1: "a", 2: "a", 3: "b", 4: None, 5: "b", 7: "a", 9: "b"}
    recordings = spark.createDataFrame(list(codes.items()), "recording_id long, subject_code string")
    samples = table(spark, signals)
    found = copies.copied_recordings(valid_samples(samples.union(samples), CFG), recordings).collect()
    assert len(found) == len(signals)
    for row in found:
        mine = set(signals[row.recording_id])
        shared = {r: len(mine & set(points)) for r, points in signals.items() if r != row.recording_id}
        twin = min(shared, key=lambda r: (-shared[r], r))
        twin = twin if shared[twin] else None
        assert (row.points, row.twin_id, row.shared) == (len(mine), twin, shared.get(twin, 0)), row
        a, b = codes.get(row.recording_id), codes.get(twin)
        assert row.same_subject == (None if a is None or b is None else a == b)
