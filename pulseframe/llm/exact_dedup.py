"""Exact deduplication with an index of cuckoo filters.

The index is split into shards by text digest.  A shard holds a cuckoo filter
and, behind it, its live digests in buckets.  A digest that the filter doesn't
know is new; one that it may know is compared with its bucket.  Digests can
be withdrawn again, and a filter that overflows is rebuilt at twice the size
from the digests in its buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.llm.text import packed, whole_text
from pulseframe.plans.materialize import materialize

SHARD_DIGESTS = 100_000
INDEX_SCHEMA = "shard int, cells binary, digests array<binary>, keep_ids array<bigint>, copies array<bigint>"


class CuckooFilter:
    """Two buckets of four 16-bit fingerprints for each digest."""

    SLOTS = 4
    MAX_MOVES = 200

    def __init__(self, buckets: int = 16, cells: bytes | None = None) -> None:
        if cells is not None:
            self.cells = np.frombuffer(cells, np.uint16).reshape(-1, self.SLOTS).tolist()
        else:
            self.cells = [[0] * self.SLOTS for _ in range(buckets)]
        self.mask = len(self.cells) - 1  # the number of buckets is a power of two

    def home(self, digest: bytes) -> int:
        return int.from_bytes(digest[:6], "little") & self.mask

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[6:8], "little") or 1  # zero is an empty slot
        home = self.home(digest)
        return mark, home, self._other(home, mark)

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.cells[a] or mark in self.cells[b]

    def insert(self, digest: bytes) -> bool:
        """False if there is no room; the filter must then be rebuilt from its digests."""
        mark, a, b = self._places(digest)
        for bucket in (a, b):
            if 0 in self.cells[bucket]:
                self.cells[bucket][self.cells[bucket].index(0)] = mark
                return True
        bucket = b
        for move in range(self.MAX_MOVES):
            cell = self.cells[bucket]
            cell[move % self.SLOTS], mark = mark, cell[move % self.SLOTS]
            bucket = self._other(bucket, mark)
            if 0 in self.cells[bucket]:
                self.cells[bucket][self.cells[bucket].index(0)] = mark
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Only for digests that were inserted; others could share the fingerprint."""
        mark, a, b = self._places(digest)
        cell = self.cells[a] if mark in self.cells[a] else self.cells[b]
        cell[cell.index(mark)] = 0

    def to_bytes(self) -> bytes:
        return np.array(self.cells, np.uint16).tobytes()


class Shard:
    """A filter and the content that its hits are verified against."""

    def __init__(self, cells: bytes | None = None, entries: list[list] = ()) -> None:
        self.filter = CuckooFilter(cells=cells)
        self.buckets: dict[int, list[list]] = {}
        for entry in entries:
            self.buckets.setdefault(self.filter.home(entry[0]), []).append(entry)

    def entries(self) -> list[list]:
        return [e for bucket in self.buckets.values() for e in bucket]

    def find(self, digest: bytes) -> list | None:
        if digest not in self.filter:
            return None
        return next((e for e in self.buckets.get(self.filter.home(digest), ()) if e[0] == digest), None)

    def add(self, digest: bytes, doc_id: int | None, copies: int) -> None:
        entry = self.find(digest)
        if entry is not None:
            entry[1] = min((x for x in (entry[1], doc_id) if x is not None), default=None)
            entry[2] += copies
            return
        self.buckets.setdefault(self.filter.home(digest), []).append([digest, doc_id, copies])
        if not self.filter.insert(digest):
            self._resize()

    def withdraw(self, digest: bytes) -> None:
        entry = self.find(digest)
        if entry is not None:
            self.buckets[self.filter.home(digest)].remove(entry)
            self.filter.delete(digest)

    def _resize(self) -> None:
        entries, size = self.entries(), len(self.filter.cells)
        placed = False
        while not placed:
            size *= 2
            self.filter = CuckooFilter(size)
            placed = all(self.filter.insert(e[0]) for e in entries)
        self.buckets = {}
        for e in entries:
            self.buckets.setdefault(self.filter.home(e[0]), []).append(e)


def text_digest(text: Column | str = "text") -> Column:
    """SHA-256 (hex) of the text with each run of white space as one space."""
    # single spaces, nearly all of the white space, need no replacing
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.sha2(F.regexp_replace(whole_text(text), runs, " "), 256)


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest and batch, so that a text with many copies is not one task's work."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by(["shard", "digest"])
        out = table.aggregate([("doc_id", "min"), ("copies", "sum")])
        yield from out.rename_columns(["shard", "digest", "doc_id", "copies"]).to_batches()


def _apply(state: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """One shard after its changes; a change of zero copies withdraws the digest."""
    shard = Shard()
    for row in state.itertuples():
        shard = Shard(row.cells, [list(e) for e in zip(row.digests, row.keep_ids, row.copies)])
    if len(changes):
        ids = changes["doc_id"].astype("Int64").astype(object)
        for digest, doc_id, copies in zip(changes["digest"], ids, changes["copies"]):
            if copies:
                shard.add(digest, None if doc_id is pd.NA else int(doc_id), int(copies))
            else:
                shard.withdraw(digest)
    entries = shard.entries()
    number = int((state if len(state) else changes)["shard"].iloc[0])
    columns = [list(c) for c in zip(*entries)] or [[], [], []]
    return pd.DataFrame([[number, shard.filter.to_bytes(), *columns]], columns=["shard", "cells", "digests", "keep_ids", "copies"])


def _shard(digest: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(shards)).cast("int")


def update_index(index: DataFrame | None, added: DataFrame, shards: int, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after adding and withdrawing texts.

    ``added`` has (doc_id, digest), ``withdrawn`` has digest, both as binary
    SHA-256; texts are withdrawn before others are added in a later call, so
    don't name a digest in both.  ``shards`` must stay the same for the life
    of an index.  Returns one row per shard (``INDEX_SCHEMA``).
    """
    spark = added.sparkSession
    schema = "shard int, digest binary, doc_id bigint, copies bigint"
    changes = added.select(
        _shard(F.col("digest"), shards).alias("shard"), "digest", F.col("doc_id").cast("long"), F.lit(1).cast("long").alias("copies")
    ).mapInArrow(_combined, schema)
    if withdrawn is not None:
        gone = withdrawn.select("digest").distinct()
        changes = changes.union(
            gone.select(_shard(F.col("digest"), shards), "digest", F.lit(None).cast("long"), F.lit(0).cast("long"))
        )
    state = index if index is not None else spark.createDataFrame([], INDEX_SCHEMA)
    return state.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_apply, INDEX_SCHEMA)


def index_entries(index: DataFrame) -> DataFrame:
    """The live digests: (digest, keep_id, group_size)."""
    entry = F.explode(F.arrays_zip("digests", "keep_ids", "copies")).alias("e")
    return index.select(entry).select(
        F.col("e.digests").alias("digest"), F.col("e.keep_ids").alias("keep_id"), F.col("e.copies").alias("group_size")
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs ``doc_id`` and ``text``.  Of equal texts the smallest
    doc_id stays; null texts are empty, and a null doc_id comes after all
    others.  Of rows that repeat both text and doc_id, one is kept.
    """
    spark = docs.sparkSession
    texts = materialize(docs.select("doc_id", F.unhex(text_digest()).alias("digest")))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-texts.count() // SHARD_DIGESTS))
    groups = index_entries(update_index(None, texts, shards))
    repeats = Window.partitionBy("doc_id", "digest").orderBy("doc_id")
    return texts.withColumn("repeat", F.row_number().over(repeats)).join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def one_row_each(docs: DataFrame, stays: DataFrame) -> DataFrame:
    """One row of ``docs`` for each (doc_id, text_sha256) of ``stays``, with all its columns.

    Both name a row, as ids can be missing or repeated.  Rows that agree in both become one
    before they are dealt out, so that a row delivered very often is not one task's work.
    """
    name = lambda doc_id, digest: F.struct(doc_id.cast("long").alias("doc_id"), digest.alias("text_sha256")).alias("name")
    rows = packed(docs).select(name(F.col("row.doc_id"), text_digest(F.col("row.text"))), "row")
    single = rows.groupBy("name").agg(F.first("row").alias("row"))
    return single.join(stays.select(name(F.col("doc_id"), F.col("text_sha256"))), "name", "left_semi").select("row.*")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return one_row_each(docs, duplicate_groups(docs).filter("kept"))
