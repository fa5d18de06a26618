"""Removing passages of lines that an earlier document already has.

Every three consecutive lines form a window.  Windows found more than once in
the corpus keep their first occurrence; the lines under all later ones are
removed, overlapping windows merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.text import HAS_WORD, unnamed, whole_text

WINDOW_LINES = 3


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """(hash, doc_id, unnamed, line) for each window with at least one word in it."""
    lines = F.split(whole_text(), "\n")
    # two seeds make a 128-bit key: 64 bits would meet by chance in a corpus of 10^10 lines
    key = lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"))
    window = lambda i: F.when(
        F.array_join(F.slice("lines", i, width), "").rlike(HAS_WORD), key(F.slice("lines", i, width))
    )
    starts = F.when(F.size("lines") >= width, F.sequence(F.lit(1), F.greatest(F.size("lines") - width + 1, F.lit(1))))
    return (
        docs.select("doc_id", "unnamed", lines.alias("lines"))
        .select("doc_id", "unnamed", F.posexplode(F.transform(starts, window)).alias("line", "window"))
        .filter(F.col("window").isNotNull())
        .select(F.col("window.a").alias("a"), F.col("window.b").alias("b"), "doc_id", "unnamed", "line")
    )


def _uncovered(lines: Column, starts: Column, width: int) -> Column:
    """The lines that no window beginning at ``starts`` (sorted) covers."""
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + (width - 1)))))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    return F.transform(kept, lambda i: lines[i])


def drop_repeated_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed and the text that is left.

    ``docs`` needs ``doc_id`` and ``text``.  "Earlier" means a smaller doc_id,
    or the same document and an earlier line.  Null texts are empty, texts
    shorter than a window stay whole, windows of blank lines never match, and
    a text that goes entirely becomes empty.  Rows that repeat a doc_id are
    read as one document delivered twice and lose the same lines; rows
    without a doc_id count as last, and are told apart by their text.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("unnamed", unnamed())
    windows = _windows(texts, width)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "unnamed", "line")
    repeated = (
        windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )
    later = (
        windows.join(repeated, ["a", "b"])
        .filter(place != F.col("first"))
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("unnamed").alias("of_unnamed"))
        .agg(F.array_sort(F.collect_set("line")).alias("starts"))
    )
    lines = F.split("text", "\n")
    cleaned = F.when(F.col("starts").isNull(), F.col("text")).otherwise(
        F.array_join(_uncovered(F.col("lines"), F.col("starts"), width), "\n")
    )
    gone = F.when(F.col("starts").isNull(), F.lit(0)).otherwise(F.size("lines") - F.size(_uncovered(F.col("lines"), F.col("starts"), width)))
    return (
        texts.join(later, F.col("doc_id").eqNullSafe(F.col("of_doc")) & F.col("unnamed").eqNullSafe(F.col("of_unnamed")), "left")
        .withColumn("lines", lines)
        .select("doc_id", F.size("lines").cast("long").alias("n_lines"), gone.cast("long").alias("n_removed"), cleaned.alias("text"))
    )
