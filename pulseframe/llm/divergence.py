"""How far the sources of a language differ in the terms they use.

Terms are counted inside the scan with Arrow's own kernels: lower-casing,
splitting, dictionary coding and a hash group-by turn a batch of texts into
partial counts.  Those are merged per term and dealt into shards, each a small
matrix of terms by sources, from which the divergences add up.

A term's share in a group is held in billionths, smoothed by one occurrence,
and all arithmetic is on whole numbers, so results never depend on the order
of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.plans.materialize import materialize

# everything but ASCII letters and characters beyond ASCII separates terms
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
TERMS_PER_SHARD = 8192
# partial counts are merged within a task until this many have gathered
GATHERED_ROWS = 500_000
SLICE_BYTES = 8 << 20

PARTIAL = ["lang", "source", "term"]


def _batch_counts(batch: pa.RecordBatch) -> pa.Table:
    """Per language, source and term: occurrences and documents in one batch of texts."""
    # plain strings only: ascii_lower reads wrong bytes from a slice of large_string
    words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), SEPARATORS)
    doc, term = pc.list_parent_indices(words), pc.list_flatten(words)
    found = pc.not_equal(term, "")
    coded = term.filter(found).dictionary_encode()
    per_doc = pa.table({"doc": doc.filter(found), "code": coded.indices}).group_by(["doc", "code"]).aggregate([([], "count_all")])
    rows = pa.table(
        {
            "lang": batch["lang"].take(per_doc["doc"]),
            "source": batch["source"].take(per_doc["doc"]),
            "code": per_doc["code"],
            "count": per_doc["count_all"],
        }
    )
    sums = rows.group_by(["lang", "source", "code"]).aggregate([("count", "sum"), ([], "count_all")])
    terms = coded.dictionary.take(sums["code"])
    return pa.table([sums["lang"], sums["source"], terms, sums["count_sum"], sums["count_all"]], [*PARTIAL, "count", "docs"])


def _merged(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(PARTIAL).aggregate([("count", "sum"), ("docs", "sum")])
    return sums.rename_columns([*PARTIAL, "count", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch], gathered: int = GATHERED_ROWS) -> Iterator[pa.RecordBatch]:
    """Counts of a whole task, given out whenever many different terms have gathered."""
    held: list[pa.Table] = []
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            held.append(_batch_counts(batch.slice(start, rows)))
            if sum(t.num_rows for t in held) > gathered:
                held = [_merged(held)]
                if held[0].num_rows > gathered // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / (total + terms)), three digits at a time so that nothing overflows."""
    rest, share, whole = counts + 1, np.zeros_like(counts), np.int64(max(total + terms, 1))
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _shard(terms: pd.DataFrame, groups: pd.DataFrame, top: int) -> pd.DataFrame:
    """What one shard of terms adds: sums for each pair of sources, and its top terms of each source.

    ``groups`` lists every source of the language with its total; ``terms``
    holds the counts above zero.
    """
    groups = groups.sort_values("source", ignore_index=True)
    lang, size, sources = groups["lang"][0], int(groups["terms"][0]), groups["source"].tolist()
    code, names = pd.factorize(terms["term"])
    counts = np.zeros((len(sources), len(names)), np.int64)
    counts[groups["source"].searchsorted(terms["source"]), code] = terms["count"]
    p = np.array([shares(c, t, size) for c, t in zip(counts, groups["total"].tolist())]).reshape(counts.shape)
    overall = shares(counts.sum(0), int(groups["total"].sum()), size)
    out = []
    for i, source in enumerate(sources):
        pairs = _divergence(p[i], p).sum(1)
        out += [(lang, source, "pair", other, int(v)) for j, (other, v) in enumerate(zip(sources, pairs)) if j != i]
        over = np.flatnonzero((counts[i] > 0) & (p[i] > overall))
        value = _divergence(p[i][over], overall[over])
        # code points sort as their UTF-8 bytes do
        best = sorted(zip((-value).tolist(), names[over].tolist()))[:top]
        out += [(lang, source, "term", term, -v) for v, term in best]
    return pd.DataFrame(out, columns=["lang", "source", "part", "item", "value"])


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, source, term, count) for terms in ``least`` documents or more of their language."""
    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = text.mapInArrow(_partial_counts, "lang string, source string, term string, count bigint, docs bigint")
    # one shuffle on (lang, term) serves both the sums and the document counts
    counts = partial.repartition("lang", "term").groupBy(*PARTIAL).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy("lang", "term")
    return counts.withColumn("docs", F.sum("docs").over(in_lang)).filter(F.col("docs") >= least).select(*PARTIAL, "count")


def source_divergence(docs: DataFrame, top: int = TOP_TERMS, shard_terms: int = TERMS_PER_SHARD) -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    Columns: lang, source, part, item, value, rank.  Part ``pair`` lists every
    other source of the language with the divergence summed over all kept
    terms; part ``term`` the ``top`` terms that the source uses more than
    its language does.  ``docs`` needs ``lang``, ``source`` and ``text``; null
    counts as an empty string in each.  Each row is a document, repeated rows
    too.  A source without terms has only pairs, and one alone in its language has none.
    """
    kept = materialize(kept_terms(docs))
    sums = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sizes = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(sums, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "terms"])
    groups = materialize(groups.withColumn("shards", F.ceil(F.col("terms") / shard_terms) + 1))

    shards = groups.select("lang", "shards").distinct()
    dealt = kept.join(F.broadcast(shards) if shards.count() <= 10_000 else shards, "lang").select(
        *PARTIAL, "count", F.pmod(F.xxhash64("term"), F.col("shards")).alias("shard")
    )
    everywhere = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    parts = dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard"))
    found = parts.applyInPandas(lambda terms, groups: _shard(terms, groups, top), "lang string, source string, part string, item string, value bigint")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    found = found.withColumn("rank", F.row_number().over(ranked))
    return found.filter((F.col("part") == "pair") | (F.col("rank") <= top))
