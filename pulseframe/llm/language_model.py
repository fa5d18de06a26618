"""Scoring texts with a word n-gram model in a log-frequency Bloom filter.

The filter holds the count of each run of two or three words (a gram) on a
logarithmic scale: a gram of level q is entered q times, as (gram, 1) to
(gram, q).  A reader probes level after level until one is missing, and knows
the count up to a factor of two without any gram being stored.  The filter
lies in parts, whose number grows with the corpus.  It is never gathered in
one place: each block of documents sends its distinct grams to the parts that
may hold them, and gets their levels back.  So every gram is kept at every
size, those seen once included, and the work grows in line with the corpus.

A token's probability is its share of what followed the two words before it,
drawn towards its share after one word, and that towards its plain frequency.
The rarer a context, the less it counts, so unseen grams are never impossible
and a text seen twice is likelier than one seen once.  Plain frequencies are
exact: each block of documents gets the counts of its own words by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.text import whole_text
from pulseframe.plans.materialize import discard, materialize

END = "\n"  # no word holds white space
HELD_OUT_MODULUS, HELD_OUT_REMAINDER = 7, 2
# a context seen this often counts as much as the shorter one, after one word and after two
PAIR_PRIOR, TRIPLE_PRIOR = 400, 20
BITS_PER_ENTRY, PROBES = 10, 4
# text of a block of documents, and text whose grams a part of the filter may hold
BLOCK_BYTES, PART_BYTES = 4 << 20, 16 << 20


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """64-bit finalizer: spreads the bits of ``x``."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Tokens:
    """The tokens of some texts as codes of their distinct words; each text ends with END."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.ascii_trim(pc.ascii_lower(texts), " \t\n\r\v\f")
        parts = pc.split_pattern_regex(texts, r"[\x20\x09-\x0D]+")
        sizes = np.where(pc.equal(texts, "").to_numpy(False), 0, pc.list_value_length(parts).to_numpy(False))
        flat = parts.flatten()
        coded = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
        ends = np.cumsum(sizes)
        self.words = [*coded.dictionary.to_pylist(), END]
        self.codes = np.insert(coded.indices.to_numpy(), ends, len(self.words) - 1).astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(sizes + 1)])

    def grams(self) -> Iterator[np.ndarray]:
        """A hash for each token with the one before it, then one for each with the two before it.

        A text begins after END, so no gram reaches into the text before.
        """
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.words), np.uint64, len(self.words))
        before = np.concatenate([[len(self.words) - 1], self.codes[:-1]])
        pairs = _mix(_mix(hashes, 1)[before] + hashes[self.codes], 2)
        yield pairs
        context = np.concatenate([pairs[:1], pairs[:-1]])
        context[self.bounds[:-1]] = 0
        yield _mix(_mix(context, 1) + hashes[self.codes], 2)


def _places(grams: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """Bit numbers to set or probe in a part of ``size`` bits."""
    for probe in range(PROBES):
        yield _mix(grams, 100 * level + probe + 3) % np.uint64(size)


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values`` as one binary cell for each stretch between two bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _steps(places: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Sorted 32-bit numbers as cells of steps from one to the next: lower halves, upper halves.

    Steps are small, so the upper halves are nearly all zero and take little room once compressed.
    """
    steps = np.diff(places, prepend=places[:1])
    steps[bounds[:-1]] = places[bounds[:-1]]
    return [_cut(steps.astype(np.uint16), bounds), _cut((steps >> np.uint32(16)).astype(np.uint16), bounds)]


def _grams(table: pa.Table) -> list[np.ndarray]:
    """The places of each row's grams in their part."""
    halves = zip(table["low"].to_pylist(), table["high"].to_pylist())
    steps = (np.frombuffer(low, np.uint16) + (np.frombuffer(high, np.uint16).astype(np.uint32) << np.uint32(16)) for low, high in halves)
    return [np.cumsum(s, dtype=np.uint32) for s in steps]


def _block_terms(parts: int):
    """The distinct words and grams of a block with their counts in its training texts.

    Words have a row each; grams have one for each part of the filter, which
    has ``parts`` parts for pairs and then as many for triples.
    """

    def counted(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tokens = _Tokens(table["text"].combine_chunks())
        training = np.repeat(~table["held_out"].to_numpy(), np.diff(tokens.bounds))
        block = lambda n: pa.array(np.full(n, table["block"][0].as_py(), np.int32))
        n_words = np.bincount(tokens.codes[training], minlength=len(tokens.words))
        words = [block(len(n_words)), pa.array(tokens.words, pa.string()), pa.array(n_words, pa.int64())]

        tables = [pa.table(words, ["block", "word", "n"])]
        for order, hashes in enumerate(tokens.grams()):  # one after the other, to halve the memory
            grams, which = np.unique(hashes, return_inverse=True)
            n_grams = np.bincount(which[training], minlength=len(grams)).astype(np.int32)
            # a hash times the number of parts is the part and 32 bits of a place in it, so sorted grams lie part by
            # part; those bits tell grams apart far better than the filter does
            halves = grams >> np.uint64(32), grams & np.uint64(0xFFFFFFFF)
            places = halves[0] * np.uint64(parts) + (halves[1] * np.uint64(parts) >> np.uint64(32))
            part, starts = np.unique(places >> np.uint64(32), return_index=True)
            bounds = np.append(starts, len(grams))
            cells = [*_steps(places.astype(np.uint32), bounds), _cut(n_grams, bounds)]
            part = pa.array(part.astype(np.int32) + order * parts)
            tables.append(pa.table([block(len(part)), part, *cells], ["block", "part", "low", "high", "counts"]))
        return pa.concat_tables(tables, promote_options="default")

    return counted


def _filter_part(bits_per_entry: int):
    """One part of the filter, from its grams in all blocks."""

    def built(table: pa.Table) -> pa.Table:
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32)
        distinct, which = np.unique(np.concatenate(_grams(table)), return_inverse=True)
        distinct = distinct.astype(np.uint64)
        levels = np.frexp(np.bincount(which, counts))[1]  # 1, 2-3, 4-7, ...; 0 for held-out texts alone
        bits = np.zeros(max(64, int(levels.sum()) * bits_per_entry // 8 * 8), bool)
        for level in range(1, int(levels.max()) + 1):
            for place in _places(distinct[levels >= level], level, len(bits)):
                bits[place] = True
        return pa.table([table["part"][:1], pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["part", "bits"])

    return built


def _probe(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The level of each gram in one part of the filter; 0 if it isn't held."""
    levels, left, level = np.zeros(len(grams), np.int8), np.arange(len(grams)), 0
    while len(left):
        level += 1
        for probe in range(PROBES):
            place = _mix(grams[left], 100 * level + probe + 3) % np.uint64(8 * len(bits))
            left = left[bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1]
        levels[left] = level
    return levels


def _gram_levels(asked: pa.Table, part: pa.Table) -> pa.Table:
    """The levels of the grams that each block asks one part for, in the same order."""
    cells = _grams(asked)
    levels = _probe(np.frombuffer(part["bits"][0].as_py(), np.uint8), np.concatenate(cells).astype(np.uint64))
    bounds = np.cumsum([0, *map(len, cells)])
    return pa.table([asked["block"], asked["part"], _cut(levels, bounds)], ["block", "part", "levels"])


def held_out(doc_id: Column) -> Column:
    """Documents that the model doesn't learn from; a null id counts as the text of nothing."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_MODULUS == HELD_OUT_REMAINDER


def score_documents(docs: DataFrame, bits_per_entry: int = BITS_PER_ENTRY) -> DataFrame:
    """One row per document with its log10 probability under two models.

    Columns: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one word frequencies) and score (the n-gram
    model).  With 10 bits per entry of the filter, about one unseen gram in a
    hundred counts as seen once.  Words are lower-cased in A-Z; the end of a text is a token too,
    so a null or empty one has one.  ``docs`` needs ``doc_id`` and ``text``;
    repeated rows are learned from and scored each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, parts = (max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // n)) for n in (BLOCK_BYTES, PART_BYTES))
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    schema = "block int, word string, n bigint, part int, low binary, high binary, counts binary"
    terms = materialize(blocked.groupBy("block").applyInArrow(_block_terms(parts), schema))
    grams = terms.filter("part is not null").select("block", "part", "low", "high", "counts")
    levels = []
    for triples in (False, True):  # one after the other, to halve the room that their shuffles take
        some = grams.filter((F.col("part") >= parts) == triples)
        gram_filter = materialize(some.drop("block").groupBy("part").applyInArrow(_filter_part(bits_per_entry), "part int, bits binary"))
        asked = some.drop("counts").groupBy("part").cogroup(gram_filter.groupBy("part"))
        levels.append(materialize(asked.applyInArrow(_gram_levels, "block int, part int, levels binary")))
        discard(gram_filter)

    words = terms.filter("word is not null").select("block", "word", "n")
    totals = materialize(words.groupBy("word").agg(F.sum("n").alias("total")))
    # N and V, from the words' totals
    n_all, n_distinct = totals.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.when(F.col("total") > 0, 1))).first()
    known = materialize(words.join(totals, "word").select("block", "word", "total"))
    discard(terms, totals)
    learned = known.unionByName(levels[0].union(levels[1]), allowMissingColumns=True)

    def scored(table: pa.Table, model: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vocabulary = model.filter(pc.is_valid(model["word"]))
        answers = model.filter(pc.is_valid(model["part"])).select(["part", "levels"]).sort_by("part")
        tokens = _Tokens(table["text"].combine_chunks())
        row = pc.index_in(pa.array(tokens.words, pa.string()), vocabulary["word"].combine_chunks()).to_numpy(False)
        counts = vocabulary["total"].to_numpy()[row][tokens.codes]
        base = (counts + 1) / (n_all + n_distinct + 1)
        before = np.concatenate([counts[-1:], counts[:-1]])
        before[tokens.bounds[:-1]] = counts[tokens.bounds[1] - 1]  # a text begins after an end
        held = np.frombuffer(b"".join(answers["levels"].to_pylist()), np.int8)  # in the order of the sorted grams
        held = np.where(held > 0, 1.5 * 2.0 ** (held - 1.0) - 0.5, 0.0)  # the middle of the range that the count lies in
        found, start = [], 0
        for hashes in tokens.grams():
            grams, which = np.unique(hashes, return_inverse=True)
            found.append(held[start:][which])
            start += len(grams)
        pairs, triples = found
        pairs = np.minimum(pairs, np.minimum(counts, before))
        context = np.concatenate([pairs[-1:], pairs[:-1]])
        context[tokens.bounds[:-1]] = before[tokens.bounds[:-1]]
        triples = np.minimum(triples, np.minimum(pairs, context))
        mixed = (pairs + PAIR_PRIOR * base) / (before + PAIR_PRIOR)
        mixed = np.log10((triples + TRIPLE_PRIOR * mixed) / (context + TRIPLE_PRIOR))
        sums = lambda x: np.add.reduceat(x, tokens.bounds[:-1])
        columns = [table["doc_id"], table["held_out"], np.diff(tokens.bounds), sums((counts > 0).astype(np.int64)), np.full(len(table), n_all), sums(np.log10(base)), sums(mixed)]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], names)

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return blocked.groupBy("block").cogroup(learned.groupBy("block")).applyInArrow(scored, schema)
