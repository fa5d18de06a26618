"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits, the majority vote of its shingles' hashes.
Fingerprints that differ in at most two bits agree in at least six of their
eight bytes.  An inverted index over byte positions finds them: pairs that
meet in a posting list are kept if they share six positional bytes, then
verified bit by bit.

One byte has 256 values, so lists of single bytes would hold a fixed part of
the corpus each, and their pairs would grow with its square.  The index is
therefore keyed by four positional bytes at once.  Of the four byte pairs of a
fingerprint, two differing bits leave two or more untouched, so the six
choices of two byte pairs miss nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseframe.llm.components import components
from pulseframe.llm.exact_dedup import one_row_each, text_digest
from pulseframe.llm.text import whole_text
from pulseframe.plans.materialize import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# lists up to this length are paired; longer ones are linked through shared neighbours
PAIRED_LIST = 32

# bit numbers of the two byte pairs in each key
KEY_BITS = [[*range(16 * i, 16 * i + 16), *range(16 * j, 16 * j + 16)] for i, j in combinations(range(4), 2)]


def _signed(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text; zero if it has no word."""
    words = text.lower().split()  # on bytes both know ASCII alone
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle_words + 1)]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)), "<u8", len(starts))
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):  # bounds the memory of very long texts
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py()) for t in batch["text"]], np.uint64)
        others = [c for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*[batch[c] for c in others], pa.array(prints.view(np.int64))], [*others, "print"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with ``print`` in place of ``text``: the 64 bits as a signed integer."""
    schema = StructType([f for f in docs.schema if f.name != "text"]).add("print", "long")
    return docs.withColumn("text", whole_text().cast("binary")).mapInArrow(_fingerprints, schema)


def _shared_bytes(a: str, b: str) -> Column:
    """How many of the eight byte positions hold the same byte in both."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    same = [(F.shiftright(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8)]
    return reduce(add, same)


def close_links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``MAX_BITS`` of each other.

    ``prints`` holds distinct fingerprints.  Lists of up to ``PAIRED_LIST`` entries give
    every verified pair.  A longer list comes from a large group of near
    copies, whose pairs would grow with its square.  There, two fingerprints
    are within two bits exactly if flipping at most one bit of each makes them
    equal, so each entry meets the others at its flipped forms and links to
    the smallest one there: the same groups, in a linear number of rows.
    """
    keys = [
        F.struct(F.lit(k).alias("k"), F.col("print").bitwiseAND(F.lit(_signed(bits))).alias("bytes"))
        for k, bits in enumerate(KEY_BITS)
    ]
    posts = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    lengths = posts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    posts = materialize(posts.join(lengths, "key"))
    short = posts.filter(F.col("n") <= PAIRED_LIST)
    pairs = (
        short.select("key", F.col("print").alias("a"))
        .join(short.select("key", F.col("print").alias("b")), "key")
        .filter("a < b")
        .filter(_shared_bytes("a", "b") >= 8 - MAX_BITS)
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
        .select("a", "b")
    )
    # only bits outside the key can differ inside its list
    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed([b])) for b in range(64) if b not in bits]) for bits in KEY_BITS])
    flipped = F.transform(flips[F.col("key.k")], lambda bit: F.col("print").bitwiseXOR(bit))
    forms = posts.filter(F.col("n") > PAIRED_LIST).select("print", F.col("key.k").alias("k"), F.explode(flipped).alias("form"))
    least = forms.groupBy("k", "form").agg(F.min("print").alias("a"), F.max("print").alias("most")).filter("a < most").drop("most")
    stars = forms.join(least, ["k", "form"]).filter("a < print").select("a", F.col("print").alias("b"))
    return pairs.union(stars).distinct()


def _placed(docs: DataFrame) -> DataFrame:
    """Fingerprints with ``component``, the smallest one that can be reached over links."""
    prints = materialize(fingerprints(docs))
    linked = components(close_links(prints.select("print").distinct()))
    component = F.coalesce("component", "print").alias("component")
    return prints.join(linked, prints["print"] == linked["node"], "left").select(*prints.columns, component)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links.
    ``docs`` needs ``doc_id`` and ``text``.  Texts without words, null ones
    included, have fingerprint zero and link like any other; null doc_ids are
    grouped but never name a group, unless it has no other.
    """
    placed = _placed(docs.select(F.col("doc_id").cast("long"), "text"))
    # staged, as Spark splits a large group only in a join with a plain table
    first = materialize(placed.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return placed.join(first, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest doc_id, null coming last."""
    placed = _placed(docs.select(F.col("doc_id").cast("long"), "text", text_digest().alias("text_sha256")))
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_sha256")
    return one_row_each(docs, placed.groupBy("component").agg(F.min(order).alias("first")).select("first.*"))
