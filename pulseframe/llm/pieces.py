"""Token ids for a whole batch of texts from its distinct pieces.

Byte-level tokenizers split a text before they merge bytes, always in front
of a space that a visible character follows.  Texts cut there can be encoded
piece by piece, and a piece that occurs often is encoded once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# bytes that may follow a space at a cut; the first bytes of non-ASCII white space are left out
_VISIBLE = np.ones(256, bool)
_VISIBLE[[*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3]] = False


SLICE_BYTES = 4 << 20


def sliced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``SLICE_BYTES``, as the arrays made from a text are several times its size."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def starts_apart(piece: bytes) -> bool:
    """Whether a text may be cut before this piece, whatever stands there."""
    return len(piece) > 1 and piece[0] == 32 and bool(_VISIBLE[piece[1]])


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pieces of a binary array, and the number of pieces before each text and in all."""
    texts = texts if texts.offset == 0 else texts.take(pa.array(np.arange(len(texts))))
    ends = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
    starts = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        starts[:-2] = (data[:-1] == 32) & _VISIBLE[data[1:]]
    starts[ends] = True  # the first piece of each text, and the end of the data
    # a space that ends a text must not be cut off for what the next text begins with
    last = ends[1:][np.diff(ends) > 1] - 1
    single = np.isin(last, ends)
    starts[last[~single]] = False
    starts[len(data)] = True
    offsets = np.flatnonzero(starts).astype(np.int32)
    if offsets[0] != 0:
        offsets = np.concatenate([[np.int32(0)], offsets]).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pieces, np.searchsorted(offsets, ends)


def encode_texts(texts: pa.Array, encode: Callable[[list[bytes]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and where each text starts and the last ends.

    ``texts`` is a binary array of UTF-8 without nulls; ``encode`` gets distinct pieces.
    """
    pieces, bounds = _cut(texts)
    if not len(pieces):
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    distinct = pieces.dictionary_encode()
    ids = pa.array(encode(distinct.dictionary.to_pylist()), pa.list_(pa.int32())).take(distinct.indices)
    return ids.flatten().to_numpy(), ids.offsets.to_numpy()[bounds].astype(np.int64)
