"""A hash-tree manifest: one root for a corpus, and for each document the proof that it belongs to it.

Documents are the leaves of one tree per source, in the order of their ids;
the roots of the sources are the leaves of a last tree.  Sixteen neighbours
share a parent.

A tree grows by appending.  A subtree that still takes children is open, and
holds the partial witnesses of the leaves below it: the siblings met so far.
Once its last child arrives, every witness below grows by the siblings on
that level.  Tasks append aligned blocks of leaves at the same time; a block's
root is then appended to the level above like any other node, and whatever
witness it gets there extends those of all leaves in the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.operators.blocks import spread_to_blocks
from pulseframe.plans.materialize import materialize

CHILDREN = 16
# levels that a task grows before it starts afresh: blocks of 4,096 leaves
BLOCK_LEVELS = 3

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:binary,after:binary>>"


def leaf_digest(**instead: Column) -> Column:
    """SHA-256 over the fields of a document, each with its length; ``instead`` replaces fields."""
    fields = [instead.get(name, F.col(name)).cast("string") for name in FIELDS]
    sized = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*sized), 256)


def parent(digests: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


class OpenSubtrees:
    """The right edge of a growing tree: by level, the children of the subtree that is still open."""

    def __init__(self) -> None:
        self.levels: list[list[tuple[bytes, list[list]]]] = [[]]

    def append(self, digest: bytes, witnesses: list[list], level: int = 0) -> None:
        """Add a node with the partial witnesses of all leaves below it."""
        self.levels[level].append((digest, witnesses))
        if len(self.levels[level]) == CHILDREN:
            self.close(level)

    def close(self, level: int) -> None:
        """Finish the open subtree of a level: its leaves learn their siblings there."""
        children, self.levels[level] = self.levels[level], []
        digests = [digest for digest, _ in children]
        for i, (_, witnesses) in enumerate(children):
            siblings = {"before": b"".join(digests[:i]), "after": b"".join(digests[i + 1 :])}
            for witness in witnesses:
                witness.append(siblings)
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.append(parent(digests), [w for _, below in children for w in below], level + 1)

    def root(self, levels: int) -> bytes:
        """Close what is still open below ``levels``; the one node left there is the root."""
        for level in range(levels):
            if self.levels[level]:
                self.close(level)
        return self.levels[levels][0][0]


def _levels_grown(size: int, most: int) -> int:
    """Levels that a block grows in a tree of ``size`` nodes: until one node is left, or the block ends."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // CHILDREN), levels + 1
    return levels


def _append_blocks(levels: int):
    """A function that appends sorted nodes, in blocks of ``levels`` levels.

    Each node comes out with its witness and the root of its block.
    """
    block = CHILDREN**levels
    columns = ["tree", "place", "size", "path", "digest"]

    def appended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, rows, key = OpenSubtrees(), [], None

        def finished() -> pd.DataFrame:
            root = tree.root(_levels_grown(key[2], levels))
            return pd.DataFrame([(*row, root) for row in rows], columns=columns)

        for batch in batches:
            for name, place, size, digest in batch.itertuples(index=False, name=None):
                if key != (name, place // block, size):
                    if rows:
                        yield finished()
                    tree, rows, key = OpenSubtrees(), [], (name, place // block, size)
                witness: list = []
                rows.append((name, place, size, witness))
                tree.append(bytes(digest), [witness])
        if rows:
            yield finished()

    return appended


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0 within the tree, in ``order``) and ``size`` (leaves of the tree).

    The leaves are range-partitioned and sorted, so a partition's row numbers
    and the number of rows before it give the places; no tree lies in one task.
    """
    row_bits = 33  # monotonically_increasing_id: partition above, row number below
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", row_bits)
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    placed = ordered.withColumn("part", part).join(runs, ["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _witnessed(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, place, path, root) for nodes with ``tree``, ``place``, ``size`` and ``digest``."""
    block = CHILDREN**levels
    above = (F.col("place") / block).cast("long")
    rounds, size = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        blocks = nodes.select("tree", "place", "size", "digest").repartition("tree", above).sortWithinPartitions("tree", "place")
        rounds.append(materialize(blocks.mapInPandas(_append_blocks(levels), f"tree string, place long, size long, path {PATH}, digest binary")))
        if size <= block:
            break
        # one node per block goes up
        tops = rounds[-1].filter(F.col("place") % block == 0)
        nodes = tops.select("tree", above.alias("place"), F.ceil(F.col("size") / block).alias("size"), "digest")
        size = -(-size // block)
    found = rounds.pop().select("tree", "place", "path", F.col("digest").alias("root"))
    while rounds:
        upper = found.select("tree", F.col("place").alias("above"), F.col("path").alias("rest"), "root")
        lower = rounds.pop().select("tree", "place", "path", above.alias("above"))
        found = lower.join(upper, ["tree", "above"]).select("tree", "place", F.concat("path", "rest").alias("path"), "root")
    return found


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along its witness."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(_hex(s["before"]), node, _hex(s["after"])), 256))


def manifest(docs: DataFrame, received: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per document: doc_id, leaf, subroot (of its source), root, its witness ``path``.

    ``received`` is a leaf digest (see :func:`leaf_digest`) of the document as
    someone else holds it; it comes out as column ``received``, by default the
    leaf itself.  ``docs`` needs the columns in ``FIELDS``.  A null source is a source of its own
    and comes first; rows without a doc_id come first in their source; rows that
    share a doc_id are leaves of their own, ordered by digest.  An empty table gives no rows.
    """
    leaf = leaf_digest()
    # '' for no source, so that trees sort by source, bytewise, with null first
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf.alias("leaf"), (leaf if received is None else received).alias("received"))
    leaves = materialize(_placed(leaves, ["doc_id", "leaf"]).withColumn("digest", F.unhex("leaf")))
    in_source = materialize(_witnessed(leaves, block_levels))

    # the sources' roots are the leaves of the last tree
    tops = in_source.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    tops = materialize(_placed(tops, ["source"]))
    last = tops.select("source", "place", F.col("digest").alias("subroot")).join(_witnessed(tops, block_levels).drop("tree"), "place")
    last = last.select(F.col("source").alias("tree"), "subroot", F.col("path").alias("rest"), F.col("root"))

    # block by block, so that a large source is spread over many tasks
    places = leaves.select("tree", (F.col("place") / CHILDREN**block_levels).cast("long").alias("block"), "place", "doc_id", "leaf", "received")
    found = spread_to_blocks(places, ["tree"], "block", last).join(in_source.drop("root"), ["tree", "place"])
    return found.select(
        "doc_id", "leaf", _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"), "received", F.concat("path", "rest").alias("path")
    )


def audit(docs: DataFrame, received: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check each document as received against the manifest of the originals.

    One row per document: doc_id, leaf, subroot, root, proof_sha256 (checksum of
    the witness), folded_root (what the received document leads to along the
    original's witness) and verified (whether that is the root).
    """
    siblings = F.transform("path", lambda s: _hex(F.concat(s["before"], s["after"])))
    return (
        manifest(docs, received, block_levels)
        .withColumn("proof_sha256", F.sha2(F.array_join(siblings, ""), 256))
        .withColumn("folded_root", fold(F.col("received"), F.col("path")))
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )
