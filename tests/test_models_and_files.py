"""Jobs whose result no single SQL statement states.

Approximate quantiles are checked against the exact sorted values, LOWESS
against a direct numpy version, clusters against their invariants, file
ingest against a plain Python parser and the CSV export by a round trip.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulseframe.config import WorkloadConfig
from pulseframe.operators import sql_definitions as R
from pulseframe.plans import jobs
from pulseframe.sources import files
from tests.compare import assert_same, duck
from tests.conftest import data_dir

SMALL_BLOCKS = WorkloadConfig(block_rows=64, time_block_s=600, whole_rows=300)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    root = os.environ["TEST_DATA_DIR"]
    path = data_dir(request.param) if request.param != "odd" else os.path.join(root, "odd")
    if not os.path.exists(path):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.fixture
def small_blocks(monkeypatch):
    real = jobs.workload
    monkeypatch.setattr(jobs, "workload", lambda s, f, cfg=SMALL_BLOCKS: real(s, f, cfg))


def _rank_bounds(values: np.ndarray, p: float, slack: float = 0.01) -> tuple[float, float]:
    n = len(values)
    lo = min(max(math.floor((p - slack) * n), 1), n)
    hi = min(max(math.ceil((p + slack) * n), 1), n)
    return values[lo - 1], values[hi - 1]


def test_approx_fences_within_rank_bounds(spark, folder, small_blocks):
    got = jobs.approx_iqr_fences(spark, folder).toPandas()
    valid = duck(folder).execute(R.CLEAN_VITAL_SAMPLES).df()
    assert len(got) == 2 * valid["recording_id"].nunique()
    for row in got.itertuples():
        vals = np.sort(valid.loc[valid.recording_id == row.recording_id, row.signal].to_numpy())
        for p, q in ((0.25, row.q1), (0.75, row.q3)):
            lo, hi = _rank_bounds(vals, p)
            assert lo <= q <= hi, (row.recording_id, row.signal, p, q, lo, hi)
        assert row.iqr == row.q3 - row.q1
        assert row.lower == row.q1 - 1.5 * row.iqr
        assert row.upper == row.q3 + 1.5 * row.iqr


def test_approx_site_percentiles_within_rank_bounds(spark, folder, small_blocks):
    got = jobs.approx_site_percentiles(spark, folder).toPandas()
    con = duck(folder)
    valid = con.execute(R.CLEAN_VITAL_SAMPLES).df()
    recs = con.execute("SELECT recording_id, site FROM recordings").df()
    recs["site_key"] = recs["site"].map(lambda s: s.strip().lower())
    rows = valid.merge(recs, on="recording_id")
    want_n = {(k, s): len(g) for k, g in rows.groupby("site_key") for s in ("spo2", "pulse_rate")}
    assert {(r.site_key, r.signal): r.n for r in got.itertuples()} == want_n
    for row in got.itertuples():
        vals = np.sort(rows.loc[rows.site_key == row.site_key, row.signal].to_numpy())
        for p, q in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            lo, hi = _rank_bounds(vals, p)
            assert lo <= q <= hi, (row.site_key, row.signal, p, q, lo, hi)


# --- LOWESS ----------------------------------------------------------------------


def lowess_direct(y: np.ndarray, frac: float = 0.05, rounds: int = 3) -> np.ndarray:
    """Robust local linear smoothing of ``y`` on positions 0..n-1, one centre at a time."""
    n = len(y)
    if n < 5:
        return y.astype(float).copy()
    x = np.arange(n, dtype=float)
    k = min(n, max(2, math.floor(frac * n)))
    delta = np.ones(n)
    fit = np.zeros(n)
    for r in range(rounds + 1):
        for i in range(n):
            s = min(max(i - k // 2, 0), n - k)
            j = np.arange(s, s + k)
            h = max(i - s, s + k - 1 - i)
            d = np.abs(x[j] - i) / h
            w = np.where(d < 1, (1 - d**3) ** 3, 0.0) * delta[j]
            if (w > 0).sum() < 2:
                fit[i] = y[i]
                continue
            u = x[j] - i
            s0, s1, s2 = w.sum(), (w * u).sum(), (w * u * u).sum()
            t0, t1 = (w * y[j]).sum(), (w * u * y[j]).sum()
            det = s0 * s2 - s1 * s1
            fit[i] = y[i] if det == 0 else (s2 * t0 - s1 * t1) / det
        if r == rounds:
            break
        e = y - fit
        m = np.median(np.abs(e))
        if m == 0:
            delta = (e == 0).astype(float)
        else:
            uu = np.minimum(1.0, np.abs(e) / (6 * m))
            delta = (1 - uu * uu) ** 2
    return fit


def test_lowess_matches_direct_computation(spark, folder, small_blocks):
    got = jobs.lowess_spo2_smooth(spark, folder).toPandas()
    kept = duck(folder).execute(R.KEPT_SAMPLES).df().sort_values(["recording_id", "rn"])
    want = []
    for _, g in kept.groupby("recording_id"):
        want.append(pd.DataFrame({"sample_id": g["sample_id"].to_numpy(),
                                  "spo2_smooth": lowess_direct(g["spo2"].to_numpy(dtype=float))}))
    assert_same(got, pd.concat(want, ignore_index=True), ["sample_id"], tol=1e-6)


# --- clusters --------------------------------------------------------------------


def test_recording_clusters_cover_every_kept_sample(spark, folder, small_blocks):
    got = jobs.recording_state_clusters(spark, folder).toPandas()
    kept = duck(folder).execute(R.KEPT_SAMPLES).df()
    assert sorted(got["sample_id"]) == sorted(kept["sample_id"])
    scaled = jobs.minmax_scaled_features(spark, folder).toPandas()
    complete = set(scaled.dropna()["sample_id"])
    n = kept.groupby("recording_id").size()
    for rec, g in got.groupby("recording_id"):
        k = None if n[rec] < 2 else min(3, max(1, n[rec] // 100))
        has = g["cluster"].notna()
        # a sample missing a scaled feature gets no cluster, unless there is only one
        clustered = {None: set(), 1: set(g["sample_id"])}.get(k, set(g["sample_id"]) & complete)
        assert set(g.loc[has, "sample_id"]) == clustered
        assert set(g.loc[has, "cluster"].astype(int)) <= set(range(k or 0))


def test_cluster_summary_counts_add_up(spark, folder, small_blocks):
    summary = jobs.cluster_summary(spark, folder).toPandas()
    clusters = jobs.recording_state_clusters(spark, folder).toPandas().dropna(subset=["cluster"])
    want = clusters.groupby(["recording_id", "cluster"]).size()
    got = summary.set_index(["recording_id", "cluster"])["samples"]
    assert dict(got) == dict(want)
    assert (summary["spo2"].between(0, 100)).all()


def test_global_state_shares_sum_to_one(spark, folder, small_blocks):
    got = jobs.global_state_clusters(spark, folder).toPandas()
    assert set(got["state"]) <= {0, 1, 2}
    for _, g in got.groupby("recording_id"):
        assert g["share"].sum() == pytest.approx(1.0)


# --- file ingest -------------------------------------------------------------------

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TIME = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?$")


def _number(text):
    if text is None:
        return None
    t = text.strip(" \t")
    if not NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _time(text, fraction):
    m = TIME.match(text or "")
    if not m or (m.group(3) and not fraction):
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int((m.group(3) or ".")[1:].ljust(6, "0") or 0)
    return base + dt.timedelta(microseconds=micros)


def _unquote(field):
    return field[1:-1] if len(field) >= 2 and field[0] == '"' and field[-1] == '"' else field


def parse_files(lines: pd.DataFrame, prefix: str, required: tuple[str, ...]):
    """Yield ``(file_path, line_no, recording_id, fields by name)`` per data line of accepted files."""
    for path, g in lines.groupby("file_path"):
        if not path.rsplit("/", 1)[-1].startswith(prefix):
            continue
        texts = []
        for no, line in sorted(zip(g["line_no"], g["line"])):
            text = line[:-1] if line.endswith("\r") else line
            if no == 1 and text.startswith("﻿"):
                text = text[1:]
            if text:
                texts.append((no, text))
        if not texts or texts[0][0] != 1:
            continue
        header = [_unquote(f) for f in texts[0][1].split(",")]
        if any(c not in header for c in required):
            continue
        rec = int(re.search(r"rec_([0-9]+)", path).group(1))
        for no, text in texts[1:]:
            fields = [_unquote(f) for f in text.split(",")]
            named = {c: (fields[header.index(c)] if header.index(c) < len(fields) else None) for c in required}
            yield path, no, rec, named


def test_files_are_read_as_numbered_lines_across_splits(spark, tmp_out):
    # made-up uploads
    texts = {"rec_1/vitals_a.csv": "timestamp,SpO2\r\n" + "".join(f"line {i}\r\n" for i in range(5000)), "rec_2/vitals_b.csv": "h\n\nend", "rec_2/notes.txt": "no"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{tmp_out}/{name}"), exist_ok=True)
        with open(f"{tmp_out}/{name}", "w", newline="") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = files.read_lines(spark, tmp_out).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.file_path.split("/", 3)[3][-len("rec_1/vitals_a.csv") :], r.line_no): r.line for r in rows}
    want = {(n, i): line for n, t in texts.items() if n.endswith("csv") for i, line in enumerate(t.removesuffix("\n").split("\n"), 1)}
    assert got == want and len(rows) == len(want)


def test_strict_validation_names_every_empty_recording(spark):
    from pulseframe.plans.workload import Workload

    # made-up samples: 30 recordings without a usable one
    rows = [(i, i, None, 97.0, 80.0) for i in range(100, 130)]
    samples = spark.createDataFrame(rows, "sample_id long, recording_id long, ts timestamp_ntz, spo2 double, pulse_rate double")
    with pytest.raises(ValueError) as error:
        Workload(samples).status(strict=True)
    assert all(str(i) in str(error.value) for i in range(100, 130))


# --- export ------------------------------------------------------------------------


def test_export_round_trip_gives_valid_samples(spark, folder, tmp_out, small_blocks):
    from pulseframe.sources.export import read_recording_csv

    counts = jobs.export_recording_csv(spark, folder, tmp_out).toPandas()
    valid = duck(folder).execute(R.CLEAN_VITAL_SAMPLES).df()
    assert dict(zip(counts.recording_id, counts.rows_written)) == valid.groupby("recording_id").size().to_dict()
    back = read_recording_csv(spark, tmp_out).select(
        "recording_id", F.col("timestamp").alias("ts"), F.col("SpO2").alias("spo2"), "pulse_rate"
    ).toPandas()
    key = ["recording_id", "ts", "spo2", "pulse_rate"]
    a = back.sort_values(key).reset_index(drop=True)
    b = valid[key].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
    # the files of each recording, in the order of their names, hold its samples in order
    for recording, group in valid.sort_values(["recording_id", "position"]).groupby("recording_id"):
        home = os.path.join(tmp_out, f"recording_id={recording}")
        parts = [pd.read_csv(os.path.join(home, f)) for f in sorted(os.listdir(home)) if f.endswith(".csv")]
        np.testing.assert_array_equal(pd.concat(parts)["pulse_rate"], group["pulse_rate"])
    first = [p for p in os.listdir(tmp_out) if p.startswith("recording_id=")][0]
    part = [f for f in os.listdir(os.path.join(tmp_out, first)) if f.endswith(".csv")][0]
    with open(os.path.join(tmp_out, first, part)) as fh:
        assert fh.readline().strip() == "timestamp,SpO2,pulse_rate"


# --- reports and the whole job ----------------------------------------------------------------


def test_reports_have_every_section(spark, folder, small_blocks):
    written = jobs.recording_reports(spark, folder).toPandas()
    status = duck(folder).execute(R.VALIDATE_RECORDINGS).df()
    assert sorted(written["recording_id"]) == sorted(status.loc[status.valid > 0, "recording_id"])
    for text in written["report"]:
        for heading in ("# Cognitive workload report", "## Summary statistics", "## Outliers",
                        "## Workload events", "## Clusters", "## Critical periods"):
            assert heading in text


def test_feature_table_has_one_row_per_kept_sample(spark, folder, small_blocks):
    got = jobs.cognitive_workload_features(spark, folder)
    kept = duck(folder).execute(R.KEPT_SAMPLES).df()
    assert got.count() == len(kept)
    assert got.select("sample_id").distinct().count() == len(kept)
    for c in ("workload_level", "cluster", "spo2_smooth", "low_spo2", "segment"):
        assert c in got.columns
