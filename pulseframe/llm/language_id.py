"""Which language a text is in, by character models of each known language.

Each language gets an interpolated Kneser-Ney model over letters, learned from
a bounded sample of labelled documents.  The model is two kinds of sorted hash
arrays: n-grams with their log probability, and contexts with the weight left
for shorter ones.  A text goes to the language whose model needs the fewest
bits per character.  Part of the sample is left out of the models and shows
how many bits true texts need; a text that needs more than nearly all of them
is not accepted as that language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.plans.materialize import materialize

HELD_OUT_MODULUS, HELD_OUT_REMAINDER = 4, 2
ORDER = 5
DISCOUNT = 0.75
# Bound on what all models together learn from, in characters, so also on their size:
# shared evenly by the languages, but at most SAMPLE_PER_LANGUAGE each.
SAMPLE_CHARS = 16_000_000
SAMPLE_PER_LANGUAGE = 1_000_000
# one sampled document in five calibrates
CALIBRATION_SHARE = 5
ACCEPTED_SHARE = 0.99
SHARPNESS = tuple(2.0**k for k in range(11))
SLICE_CHARS = 1_000_000
SMALL_TABLE = 10_000
UNDETERMINED = "und"

_SPACE = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case letter or mark, else a space; and whether it is a letter."""
    mapped, letter = np.full(0x110000, _SPACE, np.uint32), np.zeros(0x110000, bool)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LM":
            lower = chr(point).lower()
            mapped[point] = ord(lower) if len(lower) == 1 else point
            letter[point] = kind == "L"
    return mapped, letter


def letters_of(text: str | None) -> np.ndarray:
    """The words of a text as code points, one space before, between and after them; empty without letters."""
    mapped, letter = _letters()
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    if not letter[points].any():
        return points[:0]
    found = np.concatenate([[_SPACE], mapped[points], [_SPACE]]).astype(np.uint32)
    return found[np.concatenate([[True], (found[1:] != _SPACE) | (found[:-1] != _SPACE)])]


def _hashes(points: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` characters that end at each position from ``length`` - 1 on."""
    n = max(len(points) - length + 1, 0)
    h = np.full(n, length, np.uint64)
    for k in range(length):
        h = (h + points[k : k + n].astype(np.uint64) + np.uint64(1)) * _FACTOR
        h ^= h >> np.uint64(32)
    return h


def _find(sorted_hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash lies, and whether it does."""
    at = np.searchsorted(sorted_hashes, wanted)
    at[at == len(sorted_hashes)] = 0
    return at, (sorted_hashes[at] == wanted) if len(sorted_hashes) else np.zeros(len(wanted), bool)


class KneserNey:
    """An interpolated Kneser-Ney model in sorted hash arrays; ``levels`` holds those of each length."""

    def __init__(self, levels: list[tuple[np.ndarray, ...]]) -> None:
        self.levels = levels

    @classmethod
    def learn(cls, texts: list[np.ndarray]) -> KneserNey:
        pad = np.full(ORDER - 1, _SPACE, np.uint32)
        points = np.concatenate([x for t in texts for x in (pad, t)] or [pad])
        levels: list[tuple[np.ndarray, ...]] = []
        model = cls(levels)
        for length in range(1, ORDER + 1):
            # the longest n-grams count as often as they occur, shorter ones once for each character met before them
            longer = min(length + 1, ORDER)
            whole, at, counts = np.unique(_hashes(points, longer), return_index=True, return_counts=True)
            if length < ORDER:
                at = at + longer - length
                _, at_of, counts = np.unique(_hashes(points, length)[at], return_index=True, return_counts=True)
                at = at[at_of]
            grams = _hashes(points, length)[at]
            context = _hashes(points, length - 1)[at] if length > 1 else np.zeros(len(at), np.uint64)
            contexts, which, kinds = np.unique(context, return_inverse=True, return_counts=True)
            total = np.bincount(which, counts)
            left = DISCOUNT * kinds / total
            # all windows of ``length`` characters at these places, to ask the shorter model
            shorter = model.log2([points[at + k] for k in range(length)], range(1, length)) if len(at) else np.empty(0)
            p = (counts - DISCOUNT) / total[which] + left[which] * 2.0**shorter
            order = np.argsort(grams)
            levels.append((grams[order], np.log2(p[order]).astype(np.float32), contexts, np.log2(left).astype(np.float32)))
        return model

    def log2(self, columns: list[np.ndarray], lengths: range | None = None) -> np.ndarray:
        """log2 of each last character after the ones before it; ``columns`` holds the characters by position."""
        lengths = range(1, ORDER + 1) if lengths is None else lengths
        result = np.full(len(columns[0]), -np.log2(0x110000))  # any character at all
        for length in lengths:
            grams, p, contexts, left = self.levels[length - 1]
            window = columns[len(columns) - length :]
            at, known = _find(contexts, self._hash(window[:-1]) if length > 1 else np.zeros(len(result), np.uint64))
            if len(left):
                result = np.where(known, result + left[at], result)
            at, known = _find(grams, self._hash(window))
            if len(p):
                result = np.where(known, p[at], result)
        return result

    @staticmethod
    def _hash(columns: list[np.ndarray]) -> np.ndarray:
        h = np.full(len(columns[0]), len(columns), np.uint64)
        for c in columns:
            h = (h + c.astype(np.uint64) + np.uint64(1)) * _FACTOR
            h ^= h >> np.uint64(32)
        return h


def _slices(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Padded characters and the text each belongs to (-1 for padding), at most about ``SLICE_CHARS`` at a time."""
    pad = np.full(ORDER - 1, _SPACE, np.uint32)
    held, owner, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text), SLICE_CHARS):
            # a later piece of a long text follows the characters before it
            piece = text[start : start + SLICE_CHARS]
            held += [pad if start == 0 else text[start - ORDER + 1 : start], piece]
            owner += [np.full(ORDER - 1, -1), np.full(len(piece), i)]
            size += len(piece)
            if size >= SLICE_CHARS:
                yield np.concatenate(held), np.concatenate(owner)
                held, owner, size = [], [], 0
    if held:
        yield np.concatenate(held), np.concatenate(owner)


def bits_per_character(models: list[KneserNey], texts: list[np.ndarray]) -> np.ndarray:
    """Cross-entropy of each text under each model; each distinct n-gram of a slice is looked up once."""
    bits = np.zeros((len(texts), len(models)))
    for points, owner in _slices(texts):
        _, first, which = np.unique(_hashes(points, ORDER), return_index=True, return_inverse=True)
        columns = [points[first + k] for k in range(ORDER)]
        owner = owner[ORDER - 1 :]
        inside = owner >= 0
        which, owner = which[inside], owner[inside]
        for m, model in enumerate(models):
            bits[:, m] -= np.bincount(owner, model.log2(columns)[which], len(texts))
    return bits / np.maximum([[len(t)] for t in texts], 1) if len(texts) else bits


def _posterior(bits: np.ndarray, sharpness: float) -> np.ndarray:
    """How sure each language is, from the differences in bits per character."""
    weight = 2.0 ** (sharpness * (bits.min(1, keepdims=True) - bits))
    return weight / weight.sum(1, keepdims=True)


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_MODULUS == HELD_OUT_REMAINDER, F.lit(False))


class LanguageModels:
    """Models of all languages, with what their calibration texts showed."""

    def __init__(self, names: list[str], models: list[KneserNey]) -> None:
        self.names, self.models = names, models
        self.accepted_bits = np.full(len(names), np.inf)
        self.sharpness = 1.0


def _sample(docs: DataFrame) -> DataFrame:
    """Labelled documents drawn by their ids: about as many characters of each language as its share."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    sizes = materialize(labelled.groupBy("lang").agg(F.sum(F.char_length("text")).alias("chars")))
    langs = sizes.count()
    if langs <= SMALL_TABLE:  # so that texts are drawn where they are read, before any shuffle
        sizes = F.broadcast(sizes)
    share = min(SAMPLE_PER_LANGUAGE, SAMPLE_CHARS // max(langs, 1))
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # a little more than the share, as learning stops at it exactly
    drawn = labelled.join(sizes, "lang").withColumn("draw", draw).filter(F.col("draw") * F.col("chars") <= 1.2 * share)
    return materialize(drawn.select("lang", "text", "draw", F.lit(share).alias("share")))


def _parts(rows: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct texts to learn from and to calibrate with, in drawn order until the share is used."""
    rows = rows.sort_values(["draw", "text"]).drop_duplicates("text")
    sizes = rows["text"].str.len()
    rows = rows[(sizes.cumsum() <= rows["share"]) | (np.arange(len(rows)) == 0)]
    texts = [letters_of(t) for t in rows["text"]]
    calibrate = texts[CALIBRATION_SHARE - 1 :: CALIBRATION_SHARE]
    return [t for i, t in enumerate(texts) if i % CALIBRATION_SHARE != CALIBRATION_SHARE - 1], calibrate


def _learn(rows: pd.DataFrame) -> pd.DataFrame:
    levels = KneserNey.learn(_parts(rows)[0]).levels
    cells = [tuple(a.tobytes() for a in level) for level in levels]
    return pd.DataFrame([(rows["lang"].iloc[0], n, *c) for n, c in enumerate(cells)], columns=["lang", "length", "grams", "p", "contexts", "rest"])


def _calibration(found: LanguageModels):
    def losses(rows: pd.DataFrame) -> pd.DataFrame:
        """Bits of each left-out text under its own language, and the surprise at it for each sharpness."""
        lang, texts = rows["lang"].iloc[0], _parts(rows)[1]
        bits, own = bits_per_character(found.models, texts), found.names.index(lang)
        limit = float(np.quantile(bits[:, own], ACCEPTED_SHARE)) if len(texts) else None
        surprise = [float(-np.log2(np.maximum(_posterior(bits, s)[:, own], 1e-300)).sum()) if len(texts) else 0.0 for s in SHARPNESS]
        return pd.DataFrame([(lang, limit, surprise)], columns=["lang", "limit", "surprise"])

    return losses


def learn(docs: DataFrame) -> LanguageModels:
    """Models of every language that labels a document with letters, from a bounded sample."""
    sample = _sample(docs).groupBy("lang")
    schema = "lang string, length int, grams binary, p binary, contexts binary, rest binary"
    by_lang: dict[str, list] = {}
    # bounded by SAMPLE_CHARS, whatever the size of the corpus
    for r in sorted(sample.applyInPandas(_learn, schema).collect(), key=lambda r: (r.lang, r.length)):
        arrays = zip((r.grams, r.p, r.contexts, r.rest), (np.uint64, np.float32, np.uint64, np.float32))
        by_lang.setdefault(r.lang, []).append(tuple(np.frombuffer(cell, kind) for cell, kind in arrays))
    found = LanguageModels(list(by_lang), [KneserNey(levels) for levels in by_lang.values()])
    if found.names:
        shared = docs.sparkSession.sparkContext.broadcast(found)
        rows = sample.applyInPandas(lambda rows: _calibration(shared.value)(rows), "lang string, limit double, surprise array<double>").collect()
        for r in rows:
            if r.limit is not None:
                found.accepted_bits[found.names.index(r.lang)] = r.limit
        found.sharpness = SHARPNESS[int(np.argmin(np.sum([r.surprise for r in rows], axis=0)))]
    return found


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score, accepted and bits per character.

    ``docs`` needs ``doc_id`` and ``text``.  The prediction reads nothing but the whole
    text.  Null texts and those without a letter, and all if no language is known, are
    ``und`` with score 0 and not accepted.  ``score`` is the calibrated probability of
    the language; ties go to the first by name.  Repeated rows come out each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = shared.value
        for batch in batches:
            texts = [letters_of(t) for t in batch["text"]]
            out = pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": UNDETERMINED, "score": 0.0, "accepted": False, "bits": np.nan})
            sure = np.array([len(t) > 0 for t in texts], bool) & bool(found.names)
            if sure.any():
                bits = bits_per_character(found.models, [t for t, s in zip(texts, sure) if s])
                best = bits.argmin(1)
                least = bits.min(1)
                out.loc[sure, "lang_pred"] = np.array(found.names, object)[best]
                out.loc[sure, "score"] = _posterior(bits, found.sharpness).max(1)
                out.loc[sure, "accepted"] = least <= found.accepted_bits[best]
                out.loc[sure, "bits"] = least
            yield out

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double, accepted boolean, bits double"
    return rows.mapInPandas(scored, schema)


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, and identify all."""
    return identify(docs, learn(docs))
