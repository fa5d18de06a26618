"""Token ids as files of compressed byte planes.

A token table is a folder of Parquet files, one per range of doc_ids and in
their order.  Each row is a chunk of whole documents.  Its ids are cut into
blocks of ``BLOCK_IDS``; a block is transposed, so that all first bytes stand
together, then all second bytes and so on, and each of these planes is
compressed with zstandard on its own.  The upper bytes of an id hardly vary,
so their planes nearly vanish.  The columns beside the planes are the chunk
index: the range that the chunk belongs to, its first id's number there, and the
documents with their lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseframe.llm.pieces import encode_texts, starts_apart
from pulseframe.llm.text import whole_text

BLOCK_IDS = 65_536
ID_BYTES = 4
KEPT_PIECES = 1_000_000
JOINED_PIECES = 1_000
CHUNK_SCHEMA = "part int, start bigint, n_ids bigint, doc_ids array<bigint>, sizes array<bigint>, planes array<binary>"


def shuffle_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of each block, one block after the other."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = (ids[i : i + BLOCK_IDS].astype("<u4") for i in range(0, len(ids), BLOCK_IDS))
    return [pack(plane.tobytes()) for b in blocks for plane in b.view(np.uint8).reshape(-1, ID_BYTES).T]


def restore_ids(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[i : i + ID_BYTES], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), ID_BYTES)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


class PieceEncoder:
    """A byte-level tokenizer that remembers the pieces it has encoded.

    Fresh pieces are joined to long texts, as a call for each would cost more
    than its encoding.  Tokens never reach over the start of a piece, so the
    lengths of the tokens tell which piece each belongs to.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)  # a character of a token's name stands for one byte
        self.known: dict[bytes, list[int]] = {}

    def _encode(self, text: bytes) -> list[int]:
        return self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids

    def __call__(self, pieces: list[bytes]) -> list[list[int]]:
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        known = self.known
        fresh = [p for p in pieces if p not in known]
        joined = [p for p in fresh if starts_apart(p)]
        known.update((p, self._encode(p)) for p in fresh if not starts_apart(p))
        for i in range(0, len(joined), JOINED_PIECES):
            part = joined[i : i + JOINED_PIECES]
            ids = self._encode(b"".join(part))
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(p) for p in part])) + 1
            known.update((p, ids[a:b]) for p, a, b in zip(part, [0, *ends.tolist()], ends.tolist()))
        return [known[p] for p in pieces]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode all documents and write them to ``path`` in ascending order of doc_id.

    ``docs`` needs ``doc_id`` and ``text``.  ``end_id`` is added to every
    document, so a null or empty text has one id.  A null doc_id comes last,
    repeated rows are written each.  The tokenizer must be byte-level, without
    a normalizer.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, bounds = encode_texts(batch["text"], encoder)
            ids = np.insert(ids, bounds[1:], end_id)
            sizes = np.diff(bounds) + 1
            row = [[part], [start], [len(ids)], [batch["doc_id"].to_pylist()], [sizes], [shuffle_planes(ids)]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            names = ["part", "start", "n_ids", "doc_ids", "sizes", "planes"]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(row, types)], names)
            start += len(ids)

    order = F.col("doc_id").asc_nulls_last()
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"))
    ordered = texts.repartitionByRange(order).sortWithinPartitions(order)
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_table(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 and, unless left out, ids.

    ``start`` counts the ids of all documents before it.
    """
    table = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # one row per file range, so it is as small as the list of files and can be sent to every task
    ranges = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    chunks = table.join(F.broadcast(ranges), "part").select(
        (F.col("base") + F.col("start")).alias("start"), "doc_ids", "sizes", "planes"
    )

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = restore_ids(batch["planes"][row].as_py())
                sizes = batch["sizes"][row].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                columns = [batch["doc_ids"][row].values, pa.array(bounds[:-1] + batch["start"][row].as_py()), pa.array(sizes), pa.array(checks, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return chunks.mapInArrow(decoded, schema + ", ids array<int>" * with_ids)
