"""Mixing sources to target weights by repeating and thinning documents.

Word counts are summed per source and the targets are filled like connected
vessels: every source gets its weight's share of all words, but at most
``MAX_REPEATS`` times what it has, and the rest is shared out again.  A
document is then emitted floor(rate) times plus, with the probability of the
fraction, once more; that draw hashes the document's id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.llm.text import packed, unpacked, whole_text, words

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)


def text_size(text: Column | str = "text") -> Column:
    return F.size(words(text)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its words, and the words the mix should take from it.

    ``sizes`` has ``source`` and ``size``.  Sources rank by name in code-point
    order, null last, and weigh 1, 2, 3, repeating.  The windows below run
    over one row per source, not over documents.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(named) - 1) % len(WEIGHTS) + 1)
    # sources reach their ceiling in the order of ceiling per weight
    filling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        per_source.withColumn("weight", weight)
        .withColumn("ceiling", F.col("source_size") * MAX_REPEATS)
        # the share per unit of weight if every source before this one is at its ceiling
        .withColumn("level", left / weights_left)
        .withColumn("open", F.col("ceiling") > F.col("level") * F.col("weight"))
        # the first source that stays under its ceiling sets the level for itself and those after it
        .withColumn("order", F.row_number().over(filling))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct("order", "level"))).over(everything)["level"])
        .select(
            "source",
            "source_size",
            F.least(F.col("ceiling").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("ceiling").cast("double"))).alias("target"),
        )
    )


def _nameless(doc_id: str, text: str) -> Column:
    """What a document without an id draws by: a hash of its text."""
    return F.when(F.col(doc_id).isNull(), F.xxhash64(whole_text(text)))


def copies(rate: Column, doc_id: Column, nameless: Column, seed: int) -> Column:
    """floor(rate), plus one if the document's hash falls below the fraction."""
    # a null leaves the hash as it is, so only one of the two counts
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id, nameless), F.lit(1 << 53)) / F.lit(float(1 << 53))
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("int")


def _with_copies(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` (doc_id, nameless, source, size, ...) with source_size, target and copies."""
    targets = source_targets(rows.select("source", "size")).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    return (
        rows.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", copies(rate, F.col("doc_id"), F.col("nameless"), seed))
        .drop("of_source")
    )


def mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken.

    Null texts have size 0; a null source is a source of its own; a source
    without words keeps its documents once.  Repeated rows of a document
    count each and share its draw; without a doc_id, the text decides the draw.
    """
    sizes = docs.select("doc_id", _nameless("doc_id", "text").alias("nameless"), "source", text_size().alias("size"))
    return _with_copies(sizes, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    rows = packed(docs).select(
        "row",
        F.col("row.doc_id").alias("doc_id"),
        _nameless("row.doc_id", "row.text").alias("nameless"),
        F.col("row.source").alias("source"),
        text_size("row.text").alias("size"),
    )
    return unpacked(_with_copies(rows, seed).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))))
