"""Recordings whose data is also stored under another id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.blocks import spread_to_blocks

KEY = "recording_id"
POINT = ("ts", "spo2", "pulse_rate")


def _set_digest(*member: str) -> list[Column]:
    """128 bits that tell sets of distinct members apart, summed up in any order."""
    return [F.bit_xor(F.xxhash64(F.lit(n), *member)).alias(f"set{n}") for n in (1, 2)]


def copied_recordings(valid: DataFrame, recordings: DataFrame) -> DataFrame:
    """For each recording, the other one that shares the most points (time and both signals) with it.

    Recordings with the same points form a class, and only its first takes
    part in the search.  Points held by the same recordings are counted before
    these are paired, so a copied stretch costs one pair of recordings, not
    one per sample.
    """
    points = valid.select(KEY, "tblock", *POINT).distinct()
    same = ["points", "set1", "set2"]
    each = points.groupBy(KEY).agg(F.count(F.lit(1)).alias("points"), *_set_digest(*POINT))
    each = each.join(each.groupBy(*same).agg(F.min(KEY).alias("first")), same).select(KEY, "points", "first")
    second = each.filter(F.col(KEY) != F.col("first")).groupBy("first").agg(F.min(KEY).alias("second"))

    firsts = spread_to_blocks(points, [KEY], "tblock", each.filter(F.col(KEY) == F.col("first")).select(KEY))
    holders = ["holders", "set1", "set2"]
    held = firsts.groupBy(*POINT).agg(F.count(F.lit(1)).alias("holders"), *_set_digest(KEY)).filter("holders > 1")
    groups = held.groupBy(*holders).agg(F.count(F.lit(1)).alias("shared"), F.min(F.struct(*POINT)).alias("point"))
    members = groups.select(*holders, "shared", "point.*").join(firsts, list(POINT)).select(*holders, "shared", KEY)
    others = members.select(*holders, F.col(KEY).alias("other"))
    pairs = members.join(others, holders).filter(F.col(KEY) < F.col("other")).groupBy(KEY, "other").agg(F.sum("shared").alias("shared"))
    both = pairs.unionByName(pairs.select(F.col("other").alias(KEY), F.col(KEY).alias("other"), "shared"))

    # the most points first, then the smallest id
    rank = lambda shared, other: F.struct(F.col(shared).alias("shared"), (-other).alias("minus_id"))
    outside = both.groupBy(F.col(KEY).alias("first")).agg(F.max(rank("shared", F.col("other"))).alias("outside"))
    inside = F.when(F.col(KEY) == F.col("first"), F.col("second")).otherwise(F.col("first"))
    best = F.greatest("outside", F.when(inside.isNotNull(), rank("points", inside)))
    found = each.join(second, "first", "left").join(outside, "first", "left").withColumn("best", best)
    found = found.select(KEY, "points", (-F.col("best.minus_id")).alias("twin_id"), F.coalesce("best.shared", F.lit(0)).alias("shared"))

    subjects = recordings.select(KEY, "subject_code")
    twins = recordings.select(F.col(KEY).alias("twin_id"), F.col("subject_code").alias("twin_code"))
    return found.join(subjects, KEY, "left").join(twins, "twin_id", "left").select(
        KEY,
        "points",
        "twin_id",
        "shared",
        (F.col("shared") / F.col("points")).alias("shared_share"),
        (F.col("subject_code") == F.col("twin_code")).alias("same_subject"),
    )
