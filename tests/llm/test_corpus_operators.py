"""Corpus operators against brute-force versions, and on empty tables and odd rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark import SparkContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseframe.llm import (
    bpe,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality,
    repeated_passages,
    token_files,
)
from tests.llm.conftest import tokenizer_file

RANKS, JSON = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "job",
    [
        line_dedup.drop_repeated_lines,
        personal_data.personal_data,
        language_model.score_documents,
        near_dedup.near_duplicate_groups,
        near_dedup.drop_near_duplicates,
        exact_dedup.duplicate_groups,
        exact_dedup.drop_duplicates,
        mixing.mix_plan,
        mixing.mixed,
        quality.assess,
        quality.keep_good,
        repeated_passages.drop_repeated_passages,
        lambda d: bpe.encode_documents(d, tokenizer_file(RANKS)),
    ],
)
def test_an_empty_table_gives_an_empty_result(job, no_docs):
    assert job(no_docs).count() == 0


def test_exact_groups_ignore_kinds_of_white_space(docs, made):
    text = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in made}
    for i, r in by_id(exact_dedup.duplicate_groups(docs)).items():
        group = [j for j in text if text[j] == text[i]]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(group), len(group), i == min(group), sha(text[i].encode()))
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(text.values()))


def test_of_rows_repeated_whole_one_is_kept(docs):
    groups = exact_dedup.duplicate_groups(docs.union(docs)).collect()
    assert sum(r.kept for r in groups) == sum(r.kept for r in exact_dedup.duplicate_groups(docs).collect())


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates])
def test_copies_go_where_ids_repeat_or_are_missing(docs, drop):
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    stay = sorted(r.doc_id for r in drop(docs).collect())
    assert sorted(r.doc_id for r in drop(docs.union(docs).union(nameless)).collect()) == stay
    assert drop(nameless.union(nameless)).count() == len(stay)


def test_cuckoo_shard_grows_and_forgets():
    shard, digests = exact_dedup.Shard(), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for i, d in enumerate(digests):
        shard.add(d, i, 1)
    assert len(shard.filter.cells) > 16 and all(shard.find(d)[1] == i for i, d in enumerate(digests))
    for d in digests[::2]:
        shard.withdraw(d)
    assert [shard.find(d) is None for d in digests] == [i % 2 == 0 for i in range(3000)]


def test_index_adds_and_withdraws_between_runs(spark):
    rows = spark.createDataFrame([(i, bytes(hashlib.sha256(bytes([i % 5])).digest())) for i in range(20)], "doc_id long, digest binary")
    index = exact_dedup.update_index(None, rows, 3)
    index = exact_dedup.update_index(index, rows.limit(0), 3, rows.filter("doc_id = 2").select("digest"))
    assert sorted(r.keep_id for r in exact_dedup.index_entries(index).collect()) == [0, 1, 3, 4]


def simhash(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(docs, made):
    prints = {i: simhash(t or "") for i, t in made}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    for i, r in by_id(near_dedup.near_duplicate_groups(docs)).items():
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", group[i])


def test_a_large_group_of_near_prints_is_linked_without_its_pairs(spark):
    # all within the same 12 bits, so that posting lists are long
    values = [v * 4 for v in range(1000)] + [1 << 40, (1 << 40) + 7 * (1 << 50)]
    links = near_dedup.close_links(spark.createDataFrame([(v,) for v in values], "print long"))
    assert links.count() < 40 * len(values)
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links.collect())
    groups = near_dedup.components(links).groupBy("component").count().collect()
    assert [r["count"] for r in groups] == [1001]


def test_quality_counts(docs, made):
    for i, r in by_id(quality.assess(docs)).items():
        text = dict(made)[i] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip()]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
    assert quality.keep_good(docs).columns == docs.columns


def test_mix_fills_targets_up_to_the_ceiling(spark, docs):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 390), (None, 100)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # weights 1, 2, 3, 1 of 1,000 words; a stops at 30, and the others share 970 by 2, 3 and 1
    assert targets == {"a": 30.0, "b": pytest.approx(970 / 3), "c": 485.0, None: pytest.approx(970 / 6)}
    plan = by_id(mixing.mix_plan(docs))
    assert plan == by_id(mixing.mix_plan(docs)) and all(r.taken <= 3 * r.size for r in plan.values())
    copies = collections.Counter(r.doc_id for r in mixing.mixed(docs).collect())
    assert copies == {i: r.copies for i, r in plan.items() if r.copies}


@pytest.mark.parametrize("seed", range(6))
def test_mix_targets_match_a_plain_loop(spark, seed):
    draw = random.Random(seed)
    # few different sizes, so that many sources tie
    sizes = {f"s{i:02}": draw.choice([100, 200, 300, 900, 0]) for i in range(draw.randint(1, 12))}
    if seed < 2:
        sizes = [{"a": 100, "b": 200, "c": 300}, {"a": 100, "b": 500, "c": 900, "d": 100}][seed]
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes))}
    want, left = {}, float(sum(sizes.values()))
    while len(want) < len(sizes):
        share = left / sum(weight[s] for s in sizes if s not in want)
        full = [s for s in sizes if s not in want and share * weight[s] >= 3 * sizes[s]]
        want |= {s: 3.0 * sizes[s] for s in full} or {s: share * weight[s] for s in sizes if s not in want}
        left = sum(sizes.values()) - sum(want.values())
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    assert got == pytest.approx(want) and sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_documents_without_ids_draw_their_copies_apart(spark):
    rows = [(None, f"a{i} b c d", "x") for i in range(400)] + [(1, "w " * 4800, "y")]
    taken = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("doc_id is null")
    total = taken.agg(F.sum("taken"), F.first("target")).first()
    assert abs(total[0] / total[1] - 1) < 0.15


# made up: prose of languages that the stop words cover or leave out, and junk of repeated words
RUSSIAN = "Вчера мы долго гуляли по старому городу, потом сидели у реки и говорили о том, что будет дальше. "
ITALIAN = "Ieri abbiamo camminato a lungo per la città vecchia e poi ci siamo seduti vicino al fiume, parlando di tutto. "
ENGLISH = "YESTERDAY WE WALKED THROUGH THE OLD TOWN AND THEN SAT BY THE RIVER, TALKING OF WHAT IS TO COME. "


def test_good_prose_is_kept_in_any_language_and_junk_is_not(spark):
    draw = random.Random(1)
    # the words in another order on each line, so that no line or passage repeats
    prose = lambda line: "\n".join(" ".join(draw.sample(line.split(), len(line.split()))) for _ in range(10))
    junk = [" ".join(f"w{i}" for i in range(120)), " ".join(f"word{i // 6}" for i in range(60)), "# * $ " * 40, "too short"]
    texts = [prose(RUSSIAN), prose(ITALIAN), prose(ENGLISH), *junk]
    got = by_id(quality.assess(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert [got[i].kept for i in range(len(texts))] == [True] * 3 + [False] * len(junk)


def test_encoding_matches_the_library_and_decodes(docs, made):
    encoder = bpe.Encoder(bpe.read_rank_file(tokenizer_file(RANKS)))
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})
    for i, r in by_id(bpe.encode_documents(docs, tokenizer_file(RANKS))).items():
        text = dict(made)[i] or ""
        assert r.ids == library.encode_ordinary(text) and r.decoded_sha256 == sha(text.encode())
        assert r.ids_sha256 == sha(np.array(r.ids, "<u4").tobytes())


def test_encoder_keeps_little_memory():
    """Workers outlive the step that encodes, so what they remember must stay small."""
    encoder = bpe.Encoder("\n".join(f"{base64.b64encode(bytes([b])).decode()} {b}" for b in range(256)))
    tracemalloc.start()
    for i in range(400_000):  # made-up words, all different
        encoder.encode(f" {i}")
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 64 << 20


def test_prefix_tokens_survive_appends_and_edits():
    vocabulary = bpe.Encoder(bpe.read_rank_file(tokenizer_file(RANKS))).vocabulary
    whole = lambda data: bpe.PrefixTokens(vocabulary, data).ids()
    text = bpe.PrefixTokens(vocabulary, b"the training")
    text.append(b"s of corpora")
    assert text.ids() == whole(b"the trainings of corpora")
    text.replace(4, 13, b"weighing")
    assert text.data == b"the weighing of corpora" and text.ids() == whole(text.data)


def test_token_files_give_back_every_id_in_order(spark, docs, made, tmp_out):
    path = f"{tmp_out}/tokens"
    token_files.write_token_table(docs, path, tokenizer_file(JSON), 2)
    library, start = Tokenizer.from_file(tokenizer_file(JSON)), 0
    got = by_id(token_files.read_token_table(spark, path))
    for i, text in sorted(made):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].ids, got[i].start, got[i].ids_crc32) == (ids, start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeated_passages_go_to_the_byte(docs, made):
    seen, want = set(), {}
    for i, text in sorted(made):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[i] = len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)
    got = by_id(repeated_passages.drop_repeated_passages(docs))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for i, r in got.items()} == want
    assert any(r.n_removed for r in got.values())


def test_repeated_lines_keep_their_first_place(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb\nc", "a\nb", None, "\n\n\n\n", "\n\n\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(line_dedup.drop_repeated_lines(docs))
    assert [(got[i].n_removed, got[i].text) for i in range(7)] == [
        (0, texts[0]), (4, "x\ny"), (3, ""), (0, "a\nb"), (0, ""), (0, texts[5]), (0, texts[6]),
    ]


def test_unique_text_stays_where_ids_are_missing(spark):
    draw = random.Random(4)
    unique = ["\n".join("".join(draw.choices("abcdefgh ", k=100)) for _ in range(6)) for _ in range(5)]
    shared = "\n".join("".join(draw.choices("abcdefgh ", k=60)) for _ in range(4))
    texts = [*unique, unique[0][:300] + shared, shared + "\nlast"]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(5, shared)], "doc_id long, text string")
    lines = {r.n_lines: r for r in line_dedup.drop_repeated_lines(docs.filter("length(text) < 400")).collect()}
    assert lines[5].text == "last" and lines[4].n_removed == 0
    assert all(r.n_removed == 0 for r in line_dedup.drop_repeated_lines(docs.filter("length(text) > 600")).collect())
    seen, want = set(), {}
    for text in [shared, *sorted(texts, key=lambda t: sha(t.encode()))]:
        gone = bytearray(len(text))
        for p in range(len(text) - 99):
            if text[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(text[p : p + 100])
        want["".join(c for c, g in zip(text, gone) if not g)] = sum(gone)
    got = repeated_passages.drop_repeated_passages(docs).collect()
    assert {bytes(r.kept).decode(): r.n_removed for r in got} == want


def test_personal_data_spans(docs, made):
    got = by_id(personal_data.personal_data(docs))
    ids = {t: i for i, t in made}
    text = next(t for t in ids if t and t.startswith("mail"))
    place = lambda kind, value: f"{kind}:{text.index(value)}:{text.index(value) + len(value)}"
    strict = [place("email", "a.b@c.example.com"), place("phone", "+1 (017) 555-7713"), place("card", "4111 1111 1111 1111"), place("ip", "10.0.0.1")]
    row = got[ids[text]]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256) == (1, 1, 1, 1, sha(",".join(strict).encode()))
    assert set(strict) <= set(row.spans.split(","))
    assert got[ids["1.2.3.999 and a@b"]].spans == "" and got[ids["word"]].base_sha256 == sha(b"")


SECRET_TEXTS = {  # made-up credentials and account numbers
    'api_key = "9f8e7d6c5b4a39281706"': ["secret:11:31"],
    "Token: abcdefghij0123456789.": ["secret:7:28"],
    "password=short and the key: of it all": [],
    "to DE89 3704 0044 0532 0130 00 please": ["account:3:30"],
    "to DE88 3704 0044 0532 0130 00 please": [],
}


def test_secrets_and_accounts_are_added(spark):
    texts = list(SECRET_TEXTS)
    got = by_id(personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for i, text in enumerate(texts):
        assert [s for s in got[i].spans.split(",") if s.split(":")[0] in ("secret", "account")] == SECRET_TEXTS[text]
        assert got[i].base_sha256 == sha(b"") or got[i].n_card


def test_base_spans_match_plain_patterns(spark):
    draw = random.Random(8)
    pieces = ["a.b@c.de", "x@y", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1 2", "é日 ", "99", "..", "@", " "]
    texts = ["".join(draw.choice(pieces) + draw.choice(["", " ", ",", "x"]) for _ in range(draw.choice([3, 20, 900]))) for _ in range(40)]

    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    got = by_id(personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for i, text in enumerate(texts):
        found = sorted((m.start(), k, name, m.end()) for k, (name, (p, good)) in enumerate(kinds.items()) for m in re.finditer(p, text) if good(m[0]))
        assert got[i].base_sha256 == sha(",".join(f"{name}:{a}:{b}" for a, _, name, b in found).encode()), text[:200]


def test_labelers_that_agree_are_trusted():
    counts = [((1, 1, 1, None, 1), False, 50), ((0, 0, 0, None, 0), False, 50), ((1, 1, 0, None, 1), False, 5)]
    prior, rates = personal_data.estimate_reliability(counts)
    assert 0.3 < prior < 0.7 and rates[0][0] > 0.9 > 0.1 > rates[0][1]


def test_language_model_scores(spark, docs, made):
    tokens = lambda t: re.findall("[^\x20\x09-\x0d]+", (t or "").lower()) + ["\n"]
    held_out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    counts = collections.Counter(w for i, t in made if not held_out(i) for w in tokens(t))
    total = sum(counts.values())
    for i, r in by_id(language_model.score_documents(docs)).items():
        words = tokens(dict(made)[i])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i), len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base)
    # made-up language in which each word decides the next: grams must predict better than words alone
    ring = [(i, " ".join(f"w{(i + k) % 50}" for k in range(60))) for i in range(80)]
    rows = language_model.score_documents(spark.createDataFrame(ring, "doc_id long, text string")).filter("held_out").collect()
    assert rows and all(r.score > r.base_score + 10 for r in rows)


def test_scores_match_a_model_of_plain_counts(spark, docs, made):
    tokens = lambda t: ["\n", "\n"] + re.findall("[^\x20\x09-\x0d]+", (t or "").lower()) + ["\n"]
    grams = [collections.Counter() for _ in range(4)]
    for i, t in made:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            w = tokens(t)
            for n in (1, 2, 3):
                grams[n].update(tuple(w[k - n + 1 : k + 1]) for k in range(2, len(w)))
    total, distinct = sum(grams[1].values()), len(grams[1])

    def middle(gram):  # of the counts 1, 2-3, 4-7, ... that the gram's count is among
        level = grams[len(gram)][gram].bit_length()
        return 1.5 * 2 ** (level - 1) - 0.5 if level else 0

    def chance(a, b, c, first):
        before = grams[1][b,]
        base = (grams[1][c,] + 1) / (total + distinct + 1)
        pair = min(middle((b, c)), before, grams[1][c,])
        context = before if first else min(middle((a, b)), grams[1][a,], before)
        after_one = (pair + language_model.PAIR_PRIOR * base) / (before + language_model.PAIR_PRIOR)
        triple = min(middle((a, b, c)), pair, context)
        return (triple + language_model.TRIPLE_PRIOR * after_one) / (context + language_model.TRIPLE_PRIOR)

    # a large filter, so that hardly any unseen gram seems to be in it
    rows = by_id(language_model.score_documents(docs, bits_per_entry=200))
    for i, t in made:
        w = tokens(t)
        want = sum(math.log10(chance(*w[k - 2 : k + 1], k == 2)) for k in range(2, len(w)))
        assert rows[i].score == pytest.approx(want, rel=1e-3)


def test_a_text_seen_twice_is_likelier_than_one_seen_once(spark):
    # made-up texts whose words occur in no other text
    learned = [i for i in range(60) if zlib.crc32(str(i).encode()) % 7 != 2]
    text = {i: " ".join(f"w{i // 2 if i < 30 else i}x{k}" for k in range(40)) for i in learned}
    copies = collections.Counter(text.values())
    rows = by_id(language_model.score_documents(spark.createDataFrame(list(text.items()), "doc_id long, text string")))
    twice = [rows[i].score for i in learned if copies[text[i]] == 2]
    once = [rows[i].score for i in learned if copies[text[i]] == 1]
    assert twice and once and min(twice) > max(once)


def test_the_filter_is_never_sent_whole(spark, docs, monkeypatch):
    # a filter that one process must hold has to drop grams once the corpus is large
    def refuse(*_):
        raise AssertionError("the filter must stay in its parts")

    monkeypatch.setattr(SparkContext, "broadcast", refuse)
    assert language_model.score_documents(docs).count() == docs.count()


def test_grams_seen_once_in_training_count(spark):
    # made-up texts: no word occurs twice in training, and each held-out text repeats a training text
    held_out = [i for i in range(200) if zlib.crc32(str(i).encode()) % 7 == 2]
    learned = [i for i in range(200) if i not in held_out]
    text = {i: " ".join(f"w{i}x{k}" for k in range(40)) for i in learned} | {i: "" for i in held_out}
    text |= {i: text[j] for i, j in zip(held_out, learned)}
    rows = language_model.score_documents(spark.createDataFrame(list(text.items()), "doc_id long, text string")).filter("held_out").collect()
    assert len(rows) == len(held_out)
    # 39 of the triples follow a pair seen once, so each gets the weight of one sighting
    assert all(r.score > 39 * math.log10(1 / (1 + language_model.TRIPLE_PRIOR)) + r.base_score / 20 for r in rows)
