"""Per-sample features of kept samples: HRV proxy, dynamics, rolling statistics,
combinations, baseline-relative values and the cognitive load index.

Kept samples are regrouped into blocks of ``block_rows`` consecutive ranks
(``kblock``).  Each block also receives the last ``halo`` rows of the block
before it, so every trailing window and every lag is complete inside its
``(recording_id, kblock)`` group; halo rows are dropped afterwards.  Warm-up
values (ranks below a window) look ahead to the rank equal to the window,
which lies in block 0 because blocks are longer than any window.

Trailing statistics are built from chunks.  A sliding frame recomputes its
aggregate over every row of the frame at each row, so windows of 5, 10, 30
and 60 rows would cost over 400 updates per row.  Instead the mean, the sum
of squared deviations and the minimum are computed once over trailing
chunks of ``g`` rows (``g`` the greatest common divisor of the windows), and
each longer window of ``w`` rows combines the ``w / d`` windows of the
longest shorter size ``d`` dividing it, ending ``0, d, 2d, ...`` rows back
and read with ``lag`` (10 from two 5s, 30 from three 10s, 60 from two 30s).  Deviations are merged with the pairwise
update of Chan, Golub and LeVeque, which is as stable as the direct sum.
"""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.operators.blocks import deal, running_total, spread_to_blocks

KEY = "recording_id"


def kept_blocks(kept: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Kept samples keyed by ``kblock`` with halo copies, grouped by ``(recording_id, kblock)``."""
    b = cfg.block_rows
    base = kept.select(KEY, "sample_id", "ts", "spo2", "pulse_rate", "rn").withColumn(
        "kblock", F.floor((F.col("rn") - 1) / F.lit(b)).cast("long")
    )
    own = base.withColumn("halo", F.lit(False))
    tail = (
        base.filter(((F.col("rn") - 1) % F.lit(b)) >= F.lit(b - cfg.halo))
        .withColumn("kblock", F.col("kblock") + 1)
        .withColumn("halo", F.lit(True))
    )
    return deal(own.unionByName(tail), [KEY, "kblock"], kept.count())


def _trailing(w: int) -> Window:
    return (
        Window.partitionBy(KEY, "kblock").orderBy("rn").rowsBetween(-(w - 1), Window.currentRow)
    )


def _merge(size, d, k, ordered):
    """Statistics over ``size = k * d`` trailing rows from those of ``k`` chunks of ``d`` rows."""

    def back(c, i):
        return F.col(c) if i == 0 else F.lag(c, i * d).over(ordered)

    pm = [back(f"_pm{d}", i) for i in range(k)]
    mean_p = reduce(lambda a, b: a + b, pm) / F.lit(float(k))
    # total squared deviation = within chunks + d * squared offsets of chunk means
    within = reduce(lambda a, b: a + b, [back(f"_pd{d}", i) for i in range(k)])
    between = reduce(lambda a, b: a + b, [(m - mean_p) * (m - mean_p) for m in pm])
    return {
        f"_pm{size}": mean_p,
        f"_pd{size}": within + F.lit(float(d)) * between,
        f"_sm{size}": reduce(lambda a, b: a + b, [back(f"_sm{d}", i) for i in range(k)]) / F.lit(float(k)),
        f"_sn{size}": F.least(*[back(f"_sn{d}", i) for i in range(k)]),
    }


def sample_features(kept: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """All windowed and row-wise features of each kept sample (no recording-wide values)."""
    rows = kept_blocks(kept, cfg)
    ordered = Window.partitionBy(KEY, "kblock").orderBy("rn")
    whole = Window.partitionBy(KEY, "kblock")
    rn, pulse, spo2 = F.col("rn"), F.col("pulse_rate"), F.col("spo2")

    g = reduce(gcd, (*cfg.windows, cfg.hrv_window))
    chunk = _trailing(g)
    cols = {
        "hour": F.hour("ts"),
        "minute": F.minute("ts"),
        "second": F.second("ts"),
        "spo2_change": F.coalesce(spo2 - F.lag(spo2).over(ordered), F.lit(0.0)),
        "pulse_diff": pulse - F.lag(pulse).over(ordered),
        "low_spo2": spo2 < F.lit(cfg.low_spo2),
        # statistics of the chunk of g rows ending at this row
        f"_pm{g}": F.avg(pulse).over(chunk),
        f"_pd{g}": F.var_pop(pulse).over(chunk) * F.lit(float(g)),
        f"_sm{g}": F.avg(spo2).over(chunk),
        f"_sn{g}": F.min(spo2).over(chunk),
    }
    feats = rows.withColumns(cols)

    # each longer window from k chunks of the longest shorter size that divides it
    sizes = [g]
    for w in sorted({*cfg.windows, cfg.hrv_window} - {g}):
        d = max(x for x in sizes if w % x == 0)
        feats = feats.withColumns(_merge(w, d, w // d, ordered))
        sizes.append(w)

    second = {
        "spo2_accel": F.coalesce(
            F.col("spo2_change") - F.lag("spo2_change").over(ordered), F.lit(0.0)
        ),
        "low_change": F.coalesce(
            F.col("low_spo2") != F.lag("low_spo2").over(ordered), F.lit(True)
        ),
    }
    for w in sizes:
        std = F.sqrt(F.col(f"_pd{w}") / F.lit(float(w - 1)))
        full = rn >= w
        if w == cfg.hrv_window:
            second["hrv"] = F.when(full, std).otherwise(0.0)
        if w in cfg.windows:
            second[f"pulse_rate_mean_{w}_raw"] = F.when(full, F.col(f"_pm{w}"))
            second[f"pulse_rate_std_{w}"] = F.when(full, std).otherwise(0.0)
            second[f"spo2_mean_{w}_raw"] = F.when(full, F.col(f"_sm{w}"))
            second[f"spo2_min_{w}_raw"] = F.when(full, F.col(f"_sn{w}"))
    feats = feats.withColumns(second)

    # third pass: warm-up rows copy the value at the rank equal to the window
    third = {}
    for w in cfg.windows:
        for stem in (f"pulse_rate_mean_{w}", f"spo2_mean_{w}", f"spo2_min_{w}"):
            at_w = F.max(F.when(rn == w, F.col(f"{stem}_raw"))).over(whole)
            third[stem] = F.when(rn >= w, F.col(f"{stem}_raw")).otherwise(at_w)
    feats = feats.withColumns(third).filter(~F.col("halo"))
    feats = feats.drop("halo", *[c for c in feats.columns if c.endswith("_raw") or c[:3] in ("_pm", "_pd", "_sm", "_sn")])

    base = F.col(f"pulse_rate_mean_{cfg.baseline_window}")
    hrv_c = F.col("hrv")
    hrv_norm = F.try_divide(hrv_c, pulse)
    w_p, w_h, w_s = cfg.load_weights
    derived = {
        "time_of_day": F.col("hour") * 3600 + F.col("minute") * 60 + F.col("second"),
        "hrv_normalized": hrv_norm,
        "pulse_hrv_sum": pulse + hrv_c,
        "pulse_hrv_prod": pulse * hrv_c,
        "pulse_hrv_max": F.greatest(pulse, hrv_c),
        "pulse_hrv_min": F.least(pulse, hrv_c),
        "cognitive_load_index": F.lit(w_p) * F.try_divide(pulse, base)
        + F.lit(w_h) * hrv_norm
        + F.lit(w_s) * F.abs(F.col("spo2_change")),
    }
    for name in ("pulse_rate", "hrv", "spo2_change"):
        x = F.col(name)
        derived[f"{name}_sub_base"] = x - base
        derived[f"{name}_div_base"] = F.try_divide(x, base)
    feats = feats.withColumns(derived)
    seg = running_total(feats, [KEY], "kblock", ["rn"], F.col("low_change"), "segment")
    return seg.withColumn("segment", F.col("segment").cast("int")).drop("low_change")


ZSCORE_COLUMNS = {
    "pulse_rate": "pulse_zscore",
    "spo2": "spo2_zscore",
    "cognitive_load_index": "cognitive_load_zscore",
}
SCALED_COLUMNS = ("pulse_rate", "spo2", "hrv", "cognitive_load_index")


def recording_aggregates(feats: DataFrame) -> DataFrame:
    """Recording-wide values over kept samples: count, RMSSD, moments and ranges."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("pulse_diff") * F.col("pulse_diff"))).alias("rmssd"),
    ]
    for c in ZSCORE_COLUMNS:
        aggs.append(F.avg(c).alias(f"{c}__mean"))
        aggs.append(F.stddev_pop(c).alias(f"{c}__sd"))
    for c in SCALED_COLUMNS:
        aggs.append(F.min(c).alias(f"{c}__lo"))
        aggs.append(F.max(c).alias(f"{c}__hi"))
    return feats.groupBy(KEY).agg(*aggs)


def workload_level(z, cfg: WorkloadConfig = DEFAULT):
    """Label by absolute z-score; strict cuts, highest first; null z is Normal."""
    e, h, c = cfg.level_cuts
    return (
        F.when(z > c, "Critical").when(z > h, "High").when(z > e, "Elevated").otherwise("Normal")
    )


def feature_table(kept: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Kept samples widened with every feature, z-scores, levels and scaled values."""
    return finish_features(sample_features(kept, cfg), cfg)


def finish_features(feats: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Add the recording-wide values (z-scores, scaled values, levels) to sample features."""
    agg = recording_aggregates(feats)
    wide = spread_to_blocks(feats, [KEY], "kblock", agg, feats.count())
    out = {}
    for c, z in ZSCORE_COLUMNS.items():
        # the deviation of a constant signal may come out as a rounding error instead of zero
        varies = F.col(f"{c}__lo") != F.col(f"{c}__hi")
        out[z] = F.when(varies, F.abs(F.try_divide(F.col(c) - F.col(f"{c}__mean"), F.col(f"{c}__sd"))))
    for c in SCALED_COLUMNS:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        out[f"{c}_scaled"] = F.when(F.col(c).isNull(), None).when(hi == lo, 0.0).otherwise(
            (F.col(c) - lo) / (hi - lo)
        )
    wide = wide.withColumns(out)
    wide = wide.withColumn("workload_level", workload_level(F.col("cognitive_load_zscore"), cfg))
    return wide.drop(*[c for c in wide.columns if "__" in c])
