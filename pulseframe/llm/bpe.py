"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a byte string ends in exactly one token for each of its
prefixes.  Storing that token per prefix gives the encoding of every prefix by
walking back, so text can be appended without starting over, and an edit
re-encodes only from the place where it begins.

A token may follow another if merging would leave the two side by side.  That
is decided by undoing their merges along the seam, latest first: if a merge
across the seam was due earlier, the two can't be neighbours.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.pieces import encode_texts, sliced
from pulseframe.llm.text import whole_text

# the split pattern that belongs to the rank files
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# encoded pieces and pairs of tokens that a worker keeps for reuse; they only save time, and
# idle workers hold on to them while other steps need the memory
KEPT_PIECES = 200_000
KEPT_ANSWERS = 200_000


class Vocabulary:
    """Tokens by rank, with the two tokens that each one is merged from."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.joins: dict[tuple[int, int], int] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        #: tokens that merging reaches; any other is only used for a piece equal to it
        self.reached = {rank for token, rank in ranks.items() if len(token) == 1}
        for rank, token in sorted(self.tokens.items()):
            if len(token) > 1:
                self._add(token, rank)
        self.finder = ahocorasick.Automaton()
        for rank in self.reached:
            self.finder.add_word(self.tokens[rank].decode("latin-1"), (rank, len(self.tokens[rank])))
        self.finder.make_automaton()

    def _add(self, token: bytes, rank: int) -> None:
        splits = [(self.ranks.get(token[:i]), self.ranks.get(token[i:])) for i in range(1, len(token))]
        splits = [(a, b) for a, b in splits if a is not None and b is not None]
        for a, b in splits:
            if a in self.reached and b in self.reached and self._beside(a, b, rank):
                self.halves[rank] = a, b
                self.reached.add(rank)
                break
        self.joins.update(dict.fromkeys(splits, rank))

    def _beside(self, a: int, b: int, before: float) -> bool:
        """Whether merges ranked below ``before`` leave ``a`` and ``b`` side by side."""
        halves, joins = self.halves, self.joins
        while True:
            if joins.get((a, b), before) < before:
                return False
            of_a, of_b = halves.get(a), halves.get(b)
            if of_a and (not of_b or a > b):
                before, a = a, of_a[1]
            elif of_b:
                # of equal merges the left one comes first, so a merge of the same rank also cuts in
                before, b = b + 1, of_b[0]
            else:
                return True

    def may_follow(self, a: int, b: int) -> bool:
        if len(self.neighbours) >= KEPT_ANSWERS:
            self.neighbours.clear()
        answer = self.neighbours[a, b] = self._beside(a, b, float("inf"))
        return answer


class PrefixTokens:
    """The last token of every prefix of a growing or edited byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []  # last[i] ends the prefix of i + 1 bytes
        self.append(data)

    def append(self, more: bytes) -> None:
        neighbours, beside, last = self.vocabulary.neighbours, self.vocabulary.may_follow, self.last
        old = len(self.data)
        self.data += more
        last += [-1] * len(more)
        # every token wherever it occurs, in the order of its last byte
        found = self.vocabulary.finder.iter(self.data.decode("latin-1"), max(0, old - self.vocabulary.longest + 1))
        for end, (token, size) in found:
            if last[end] >= 0 or end < old:
                continue
            if end >= size:
                pair = last[end - size], token
                fits = neighbours.get(pair)
                if not (beside(*pair) if fits is None else fits):
                    continue
            last[end] = token

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Replace ``data[start:stop]``; the prefixes before ``start`` stay as they are."""
        rest = new + self.data[stop:]
        self.data = self.data[:start]
        del self.last[start:]
        self.append(rest)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Splits texts by the pattern and encodes each match on its own."""

    def __init__(self, rank_file: str, pattern: str = PATTERN) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.vocabulary = Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})
        self.split = regex.compile(pattern)
        self.known: dict[str, list[int]] = {}
        by_rank = [self.vocabulary.tokens.get(i, b"") for i in range(max(self.vocabulary.tokens) + 1)]
        self.bytes_of = pa.array(by_rank, pa.binary())

    def _match(self, match: str) -> list[int]:
        ids = self.known.get(match)
        if ids is None:
            data = match.encode()
            whole = self.vocabulary.ranks.get(data)
            ids = [whole] if whole is not None else PrefixTokens(self.vocabulary, data).ids()
            if len(data) < 64:
                if len(self.known) >= KEPT_PIECES:
                    self.known.clear()
                self.known[match] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for match in self.split.findall(text) for i in self._match(match)]

    def decode(self, ids: np.ndarray) -> pa.Array:
        """The bytes of each id; together they are the text."""
        return self.bytes_of.take(pa.array(ids))


@lru_cache(maxsize=1)
def _encoder(rank_file: str, pattern: str) -> Encoder:
    return Encoder(rank_file, pattern)


def read_rank_file(path: str) -> str:
    """A rank file has one line per token, so its size is that of the vocabulary, not of the data."""
    with open(path, encoding="ascii") as lines:
        return lines.read()


def _digests(data, bounds: np.ndarray) -> list[str]:
    view = memoryview(data)
    return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def encode_documents(docs: DataFrame, rank_path: str, pattern: str = PATTERN, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256 and, unless left out, ids.

    The first hash (both are hex) covers the ids as little-endian unsigned
    32-bit integers, the second the bytes that they decode to.  ``docs`` needs
    ``doc_id`` and ``text``; null texts are empty and have no ids, repeated
    rows are encoded each.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file.value, pattern)
        for batch in (part for whole in batches for part in sliced(whole)):
            ids, bounds = encode_texts(batch["text"], lambda pieces: [encoder.encode(p.decode()) for p in pieces])
            tokens = encoder.decode(ids)
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy(), dtype=np.int64)])[bounds]
            columns = [
                batch["doc_id"],
                pa.array(np.diff(bounds)),
                pa.array(_digests(ids.astype("<u4"), bounds), pa.string()),
                pa.array(_digests(tokens.buffers()[2] or b"", ends), pa.string()),
            ]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: len(columns)])
        # what Arrow has freed goes back to the machine, as the worker may stay idle
        pa.default_memory_pool().release_unused()

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(encoded, schema + ", ids array<int>" * with_ids)
