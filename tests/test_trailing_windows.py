"""Trailing window statistics built from chunks, against a direct numpy computation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pulseframe.config import WorkloadConfig
from pulseframe.operators.features import sample_features

CFG = WorkloadConfig(block_rows=64)


def _rows():
    rng = np.random.default_rng(7)
    out = []
    t0 = dt.datetime(2024, 1, 1, 8, 0, 0)
    # recording 1: noisy, then a long constant stretch, then a jump; crosses several blocks
    pulse = np.concatenate([rng.normal(80, 7, 90).round(1), np.full(80, 72.0), rng.normal(110, 2, 50)])
    spo2 = np.concatenate([rng.normal(96, 1.5, 90).round(1), np.full(80, 93.0), rng.normal(90, 1, 50)])
    for i, (p, s) in enumerate(zip(pulse, spo2)):
        out.append((1, 1000 + i, t0 + dt.timedelta(seconds=10 * i), float(s), float(p), i + 1))
    # recording 2: shorter than the longest window
    for i in range(40):
        out.append((2, 5000 + i, t0 + dt.timedelta(seconds=i), 95.0 + (i % 3), 70.0 + i, i + 1))
    return out


def test_trailing_statistics_match_direct_windows(spark):
    rows = _rows()
    kept = spark.createDataFrame(
        rows, "recording_id long, sample_id long, ts timestamp_ntz, spo2 double, pulse_rate double, rn int"
    )
    got = {r.sample_id: r for r in sample_features(kept, CFG).collect()}
    for rec in (1, 2):
        mine = [r for r in rows if r[0] == rec]
        pulse = np.array([r[4] for r in mine])
        spo2 = np.array([r[3] for r in mine])
        n = len(mine)
        for w in CFG.windows:
            for i, r in enumerate(mine):
                g = got[r[1]]
                if i + 1 >= w:
                    seg_p, seg_s = pulse[i - w + 1 : i + 1], spo2[i - w + 1 : i + 1]
                    assert g[f"pulse_rate_mean_{w}"] == pytest.approx(seg_p.mean(), rel=1e-12)
                    assert g[f"pulse_rate_std_{w}"] == pytest.approx(seg_p.std(ddof=1), rel=1e-9, abs=1e-12)
                    if np.all(seg_p == seg_p[0]):
                        assert g[f"pulse_rate_std_{w}"] == 0.0
                    assert g[f"spo2_mean_{w}"] == pytest.approx(seg_s.mean(), rel=1e-12)
                    assert g[f"spo2_min_{w}"] == seg_s.min()
                elif n >= w:
                    # warm-up rows copy the value at rank w
                    assert g[f"pulse_rate_mean_{w}"] == pytest.approx(pulse[:w].mean(), rel=1e-12)
                    assert g[f"spo2_min_{w}"] == spo2[:w].min()
                    assert g[f"pulse_rate_std_{w}"] == 0.0
                else:
                    assert g[f"pulse_rate_mean_{w}"] is None
            for i, r in enumerate(mine):
                want = pulse[max(0, i - 9) : i + 1].std(ddof=1) if i + 1 >= 10 else 0.0
                assert got[r[1]]["hrv"] == pytest.approx(want, rel=1e-9, abs=1e-12)
