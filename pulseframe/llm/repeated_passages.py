"""Removing passages that occurred earlier in the corpus, to the byte.

A byte goes if some 100-byte string over it also starts earlier.  Comparing all
such strings would sort every suffix of the corpus, so it is parsed first.  A
rolling hash over 48 bytes picks a trigger in every 100-byte string, and the
strings that share a trigger form a phrase: equal strings always pick the
same trigger, so they can only lie in phrases with equal trigger bytes.

* The parse lists each phrase with its place; the dictionary holds each distinct
  phrase once, with its first place.
* All later places of a phrase repeat it whole.
* Different phrases with the same trigger may still share strings, at the edges of a
  repeated passage.  Only their 100-byte strings are compared one by one, each
  distinct phrase once: equal ones have the same trigger hash and the same hash of
  the whole string, 128 bits together.  Those are the neighbours that a suffix array would show.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.text import whole_text
from pulseframe.plans.materialize import discard, materialize

LENGTH = 100
# long enough that texts rarely share a trigger by chance
TRIGGER_BYTES = 48
SLICE_BYTES = 128 << 10  # the arrays made from a slice fit in a processor's cache
STRINGS_AT_ONCE = 1 << 17  # of the strings compared one by one, those hashed together

_BYTE_HASH = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


def _trigger_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for the ``TRIGGER_BYTES`` bytes from each position on, from those of ever longer parts."""
    h, have = _BYTE_HASH[data], 1
    for factor in _FACTORS:
        step = min(have, TRIGGER_BYTES - have)
        h = h[:-step] * np.uint64(factor) + h[step:]
        h ^= h >> np.uint64(29)
        have += step
    return h


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest of ``width`` hashes from each position on, the first of equals."""
    # the upper half of a hash with its position below it: one minimum finds both
    low = np.uint64(0xFFFFFFFF)
    least, have = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return (least & low).astype(np.int64)


def phrases(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The phrases of texts that lie one after another in ``data``.

    Returns text number, first and last start of its 100-byte strings, and the
    hashes of trigger and phrase, as arrays.
    """
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = _trigger_hashes(data)
    trigger = _least(hashes, LENGTH - TRIGGER_BYTES + 1)
    edge = np.zeros(len(trigger) + 1, np.int32)  # strings must lie within one text
    whole = np.flatnonzero(np.diff(bounds) >= LENGTH)
    edge[bounds[whole]] += 1
    edge[bounds[whole + 1] - LENGTH + 1] -= 1
    inside = np.cumsum(edge[:-1]) > 0
    new = np.concatenate([[True], trigger[1:] != trigger[:-1]])
    new[bounds[whole]] = True
    first = np.flatnonzero(inside & new)
    ends = new | ~inside
    last = np.append(np.flatnonzero(ends), len(inside))
    last = last[np.searchsorted(last, first, "right")] - 1
    text = np.searchsorted(bounds, first, "right") - 1
    view, digest = memoryview(data), xxhash.xxh64_intdigest
    phrase = np.fromiter((digest(view[a : b + LENGTH]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
    return text, first - bounds[text], last - bounds[text], hashes[trigger[first]].view(np.int64), phrase.view(np.int64)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        begin, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= SLICE_BYTES or i == len(texts) - 1:
                part = texts[begin : i + 1]
                bounds = np.concatenate([[0], np.cumsum([len(t) for t in part])]).astype(np.int64)
                text_no, first, last, trigger, phrase = phrases(np.frombuffer(b"".join(part), np.uint8), bounds)
                rows = pa.array(text_no + begin)
                columns = [batch["nameless"].take(rows), batch["doc"].take(rows), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(trigger, pa.int64()), pa.array(phrase, pa.int64())]
                yield pa.record_batch(columns, ["nameless", "doc", "first", "last", "trigger", "phrase"])
                begin, size = i + 1, 0


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 100-byte string of the wanted phrases: its hash and place."""
    digest = xxhash.xxh64_intdigest
    for batch in batches:
        text, wanted = batch["text"], batch["wanted"]
        begins = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text)]
        view = memoryview(text.buffers()[2])
        first, last, trigger = (f.to_numpy() for f in wanted.flatten().flatten())
        row = np.repeat(np.arange(len(text)), wanted.value_lengths().to_numpy())
        ends = np.cumsum(last - first + 1, dtype=np.int64)
        cuts = np.searchsorted(ends, np.arange(0, ends[-1], STRINGS_AT_ONCE), "right")
        for a, b in itertools.pairwise([*np.unique(cuts), len(ends)]):
            sizes = last[a:b] - first[a:b] + 1
            starts = np.repeat(first[a:b] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            rows = np.repeat(row[a:b], sizes)
            places = (begins[rows] + starts).tolist()
            hashes = np.fromiter((digest(view[p : p + LENGTH]) for p in places), np.uint64, len(places))
            columns = [batch["nameless"].take(pa.array(rows)), batch["doc"].take(pa.array(rows)), pa.array(starts, pa.int32())]
            columns += [pa.array(np.repeat(trigger[a:b], sizes)), pa.array(hashes.view(np.int64))]
            yield pa.record_batch(columns, ["nameless", "doc", "first", "trigger", "string"])


def _without(text: bytes, repeats: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the repeated strings, and the number of runs removed.

    A repeat is a range of starts: the first in the upper half of a number, the last in the lower.
    """
    if not len(repeats):
        return text, 0
    repeats = np.sort(repeats)
    first, end = repeats >> 32, np.maximum.accumulate((repeats & 0xFFFFFFFF) + LENGTH)
    new = np.flatnonzero(first[1:] > end[:-1]) + 1
    removed_from = [*first[np.append(0, new)].tolist(), len(text)]
    kept_from = [0, *end[np.append(new - 1, len(end) - 1)].tolist()]
    return b"".join([text[a:b] for a, b in zip(kept_from, removed_from)]), len(new) + 1


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, repeats = batch["repeats"].value_lengths().fill_null(0).to_numpy(), batch["repeats"].flatten().to_numpy()
        texts, ends = batch["text"].to_pylist(), np.cumsum(sizes)
        kept, spans = zip(*[_without(t, repeats[e - n : e]) for t, n, e in zip(texts, sizes, ends)]) if texts else ((), ())
        removed = [len(t) - len(k) for t, k in zip(texts, kept)]
        columns = [batch["doc_id"], *[pa.array(x, pa.int64()) for x in (map(len, texts), removed, spans)], pa.array(kept, pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and the bytes kept.

    Texts are compared as UTF-8, never across documents.  "Earlier" means a
    smaller doc_id, or the same document and an earlier start; overlaps count.
    ``docs`` needs ``doc_id`` and ``text``.  Null texts are empty.  Rows that
    repeat a doc_id are one document delivered twice and lose the same bytes.
    Those without one come after all others and are told apart by their text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"))
    # a document is known by its id or, without one, by a hash of its text
    nameless = F.col("doc_id").isNull()
    texts = texts.select("doc_id", "text", nameless.alias("nameless"), F.coalesce("doc_id", F.xxhash64("text")).alias("doc"))
    parsed = materialize(texts.mapInArrow(_parsed, "nameless boolean, doc bigint, first int, last int, trigger bigint, phrase bigint"))
    # staged, as Spark splits a frequent trigger only in a join of plain tables
    met_again = materialize(parsed.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("trigger"))
    parse = materialize(parsed.join(met_again, "trigger"))
    discard(parsed, met_again)

    place = F.struct("nameless", "doc", "first")
    dictionary = materialize(parse.groupBy("trigger", "phrase").agg(F.min(F.struct(place.alias("place"), "last")).alias("at"), F.count(F.lit(1)).alias("n")))
    # every later place of a phrase repeats all its strings
    repeated = dictionary.filter("n > 1").select("trigger", "phrase", F.col("at.place").alias("earliest"))
    whole = materialize(parse.join(repeated, ["trigger", "phrase"]).filter(place != F.col("earliest")).select("nameless", "doc", "first", "last"))
    discard(parse)

    # strings of phrases that share a trigger with another phrase
    shared = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("phrases")).filter("phrases > 1").select("trigger")
    wanted = dictionary.join(shared, "trigger").select("at.place.nameless", "at.place.doc", F.col("at.place.first").alias("first"), F.col("at.last").alias("last"), "trigger")
    document = ["nameless", "doc"]
    wanted = wanted.groupBy(*document).agg(F.collect_set(F.struct("first", "last", "trigger")).alias("wanted"))
    strings = materialize(
        texts.join(wanted, document).select(*document, "text", "wanted").mapInArrow(_strings, "nameless boolean, doc bigint, first int, trigger bigint, string bigint")
    )
    discard(dictionary)
    earliest = materialize(strings.groupBy("string").agg(F.min(F.struct("nameless", "doc", "first", "trigger")).alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    # two independent hashes must agree, that of the string and that of its trigger
    same_place = reduce(and_, [F.col(c) == F.col(f"earliest.{c}") for c in ("nameless", "doc", "first")])
    later = ~same_place & (F.col("trigger") == F.col("earliest.trigger"))
    single = materialize(strings.join(earliest, "string").filter(later).select("nameless", "doc", "first", F.col("first").alias("last")))
    discard(strings, earliest)

    starts = F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")
    repeats = whole.union(single).groupBy(*document).agg(F.collect_list(starts).alias("repeats"))
    return (
        texts.join(repeats, document, "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(_cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )
