"""The hash-tree manifest, language identification and source divergence against plain versions."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from pulseframe.llm import divergence, language_id, manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, path string, tree int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings before and after it, level by level."""
    paths, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 16])))
        at = [i // 16 for i in at]
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


# with one level a block, several rounds of block roots are appended
@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_matches_a_plain_tree(spark, levels):
    draw = random.Random(3)
    sources = [None] * 17 + ["b"] * 290 + ["ä"] * 16 + ["a"] + [f"s{i}" for i in range(40)]
    rows = [(i * 7, draw.choice(["Text é", "", None, "B" * i]), s, draw.choice(["en", None]), draw.choice([i, None]), "x", 1) for i, s in enumerate(sources)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in manifest.audit(docs, manifest.leaf_digest(text=changed), levels).collect()}
    assert len(got) == len(rows)

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha(*map(field, (r[0], r[2], r[3], r[4], text)))
    trees = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        trees[r[2]].append(r)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: plain_tree([leaf(r, r[1]) for r in trees[s]]) for s in order}
    root, above = plain_tree([below[s][0] for s in order])
    for s, rest in zip(order, above):
        for r, path in zip(trees[s], below[s][1]):
            g, path = got[r[0]], path + rest
            node = leaf(r, r[1].lower() if r[1] and r[0] % 2 == 0 else r[1])
            same = node == leaf(r, r[1])
            for left, right in path:
                node = sha(left, node, right)
            assert (g.leaf, g.subroot, g.root) == (leaf(r, r[1]), below[s][0], root)
            assert g.proof_sha256 == sha(*[a + b for a, b in path])
            assert (g.folded_root, g.verified) == (node, same)


def test_a_lone_document_is_its_own_root(spark):
    row = manifest.audit(spark.createDataFrame([(None,) * 7], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == sha("-----") and row.verified and row.proof_sha256 == sha("")


def test_rows_without_ids_and_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(None, f"t{i % 9}", "s", None, None, "x", 1) for i in range(40)]
    got = manifest.audit(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == 40 and all(r.verified for r in got) and len({r.root for r in got}) == 1


@pytest.fixture(scope="module")
def speech(spark):
    """Made-up prose: each language has syllables of its own, some shared."""
    draw = random.Random(11)
    syllables = {"en": "th er on an ing wh the", "de": "sch ein er ung ü ich an", "ru": "ост про ени ра во на", "fr": "eau ou on an é que le"}
    rows = []
    for i in range(400):
        lang = draw.choice(list(syllables))
        word = lambda: "".join(draw.choice(syllables[lang].split()) for _ in range(draw.randint(1, 3)))
        text = " ".join(word() for _ in range(draw.choice([5, 60, 200])))
        rows.append((i, text.title() if i % 7 else text.upper() + " 123!", f"s{i % 3}", lang, None, "x", 1))
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_languages_of_unseen_documents_are_found(spark, speech):
    truth = {r.doc_id: r.lang for r in speech.collect()}
    rows = language_id.predict_languages(speech).collect()
    unseen = [r for r in rows if r.held_out]
    assert len(rows) == 400 and {r.doc_id for r in unseen} == {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in rows) and sum(r.accepted for r in unseen) >= 0.8 * len(unseen)


def test_odd_texts_have_a_defined_language(spark, speech):
    models = language_id.learn(speech)
    texts = [None, "", "12 - 34\n", "the other thing", "日本語の文章です", "the ing " * 300_000]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), models).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"] and got[5].lang_pred == "en"
    assert not any(got[i].accepted for i in (0, 1, 2, 4)) and got[4].lang_pred != "und"


def test_no_labels_leave_all_undetermined(spark, speech):
    rows = language_id.predict_languages(speech.withColumn("lang", F.lit(None).cast("string")).limit(5)).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)] * 5


def test_models_are_distributions():
    texts = [language_id.letters_of(t) for t in ("abba abab", "baba b", "cab")]
    model = language_id.KneserNey.learn(texts)
    # after any context the known characters and the unknown ones add up to one
    for context in ("    ", "  ab", "zzzz", "a bb"):
        known = [ord(c) for c in " abc"]
        p = [2.0 ** model.log2([language_id.np.array([ord(x)], "u4") for x in context] + [language_id.np.array([c], "u4")])[0] for c in known]
        other = 2.0 ** model.log2([language_id.np.array([ord(x)], "u4") for x in context] + [language_id.np.array([ord("q")], "u4")])[0]
        assert sum(p) + other * (0x110000 - 4) == pytest.approx(1, abs=1e-4)


def plain_divergence(rows, top):
    term = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    docs = [(lang or "", source or "", term.findall(lower(text))) for text, source, lang in rows]
    out = []
    for lang in {d[0] for d in docs}:
        seen = collections.Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = [t for t, n in seen.items() if n >= 3]
        count = {s: collections.Counter() for s in {d[1] for d in docs if d[0] == lang}}
        for d in docs:
            if d[0] == lang:
                count[d[1]].update(t for t in d[2] if t in set(kept))
        whole = sum(count.values(), collections.Counter())
        p = lambda c, t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept))
        f = lambda a, b: (a - b) ** 2 // b
        for s, c in count.items():
            pairs = [(-sum(f(p(c, t), p(o, t)) for t in kept), other) for other, o in count.items() if other != s]
            terms = [(-f(p(c, t), p(whole, t)), t) for t in kept if c[t] and p(c, t) > p(whole, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -v, rank) for rank, (v, item) in enumerate(items, 1)]
    return sorted(out)


def test_divergence_matches_plain_arithmetic(spark):
    draw = random.Random(2)
    word = lambda: draw.choice(["Aa", "aA", "É", "é", "日本", "x", "y'z", "q-r", "\x7fDel", "w1"]) + draw.choice(["", "b", "ß", "c"])
    rows = [(" ".join(word() for _ in range(draw.randint(0, 40))), draw.choice(["s", "t", "ü", None]), draw.choice(["en", "de", None])) for _ in range(120)]
    rows += [(None, "empty", "en"), ("once only", "alone", "fr"), ("", None, "es"), ("", "s", "es")] + rows[:5]
    docs = spark.createDataFrame([(i, t, s, g, None, "x", 1) for i, (t, s, g) in enumerate(rows)], SCHEMA).repartition(6)
    got = divergence.source_divergence(docs, 7, 10).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 7)


def test_shares_stay_exact_for_large_counts():
    counts = divergence.np.array([0, 5, 10**14], "i8")
    total, terms = 3 * 10**14 + 7, 12345
    assert divergence.shares(counts, total, terms).tolist() == [1 + 10**9 * (c + 1) // (total + terms) for c in counts.tolist()]


@pytest.mark.parametrize("job", [manifest.audit, language_id.predict_languages, divergence.source_divergence])
def test_an_empty_table_gives_an_empty_result(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_gathered_in_parts_add_up(monkeypatch):
    batch = divergence.pa.record_batch({"lang": ["en"] * 50, "source": ["s"] * 50, "text": [f"w{'x' * (i % 9)} the The" for i in range(50)]})
    for gathered, sliced in ((2, 1 << 20), (10**6, 1 << 20), (10**6, 100)):
        monkeypatch.setattr(divergence, "SLICE_BYTES", sliced)
        counts = collections.Counter()
        for part in divergence._partial_counts(iter([batch] * 4), gathered):
            for r in part.to_pylist():
                counts[r["term"]] += r["count"]
        assert counts["the"] == 400 and sum(counts.values()) == 600
