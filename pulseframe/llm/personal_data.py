"""Finding personal data: patterns for clear cases, weak supervision for doubtful ones.

Strict patterns find email addresses, IP addresses, card and phone numbers,
and beside them secrets given by name and bank accounts with a valid checksum.
Looser ones add candidates: numbers that fail a checksum, phone numbers
without a country code, addresses spelled with "at" and "dot".  Labelers vote on
every span by its shape, by lists of known prefixes and endings, and by the
words before it; each may abstain.  Expectation maximisation over the votes
estimates how reliable each labeler is, and its verdicts train a logistic
classifier on the votes and on what the span looks like: its kind, length,
characters and the sign before it.  That classifier decides about the
candidates.  Strict finds always stay.

Everything that touches documents is a built-in expression.  What reaches the
driver is a count per combination of votes and looks.  Both have few values, so
there are at most some thousand combinations, however large the corpus is.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.text import whole_text
from pulseframe.plans.materialize import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "account")

# An address can only begin at the start of a run of its characters or where the last one ended;
# saying so keeps long runs from being tried at every character.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SPELLED_EMAIL = r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+ ?(?:\.|[\[(]dot[\])]) ?[A-Za-z]{2,}"
LOCAL_PHONE = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"
# the value that follows a name like api_key and an equals sign or colon
SECRET = (
    r"(?i)(?<=(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key)[\"']?[\x20\t]{0,4}[=:][\x20\t]{0,4}[\"']?)"
    r"(?<![A-Za-z0-9_+/.=-])[A-Za-z0-9_+/.=-]{12,}+"
)
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

CONTEXT_CHARS = 40
CARD_PREFIXES = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38)"
MAIL_ENDINGS = r"(?i)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$"
TRUSTED_WORDS = (
    r"(?i)\b(?:card|visa|credit|pay|iban|phone|tel|call|mobile|fax|contact|mail|e-mail|write|"
    r"karte|telefon|anruf|carte|téléphone|appel|tarjeta|teléfono|llame|correo)\b[^.!?]*$"
)
DOUBTFUL_WORDS = r"(?i)\b(?:isbn|order|invoice|serial|version|part|item|page|ratio|total|number of)\b[^.!?]*$"

LABELERS = ("checksum", "shape", "listed", "context", "company")
# both fits run until nothing moves; more rounds than this are an error
MOST_ROUNDS = 10_000
CHUNK = 256
ADD_FROM = 0.9  # probability from which a doubtful span counts


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches in order as (start, kind_no, end, kind, value, before); positions count code points.

    The texts between the matches give their positions, and the words before them.
    """
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    span_type = "struct<start:int,kind_no:int,end:int,kind:string,value:string,before:string>"

    def span(part: Column, end: Column) -> Column:
        start = end - F.char_length(part["hit"])
        return F.struct(start, F.lit(KINDS.index(kind)), end, F.lit(kind), part["hit"], F.right(part["gap"], F.lit(CONTEXT_CHARS))).cast(span_type)

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.char_length(p["gap"]) + F.coalesce(F.char_length(p["hit"]), F.lit(0)))
        spans = F.zip_with(parts, _running_totals(lengths), span)
        return F.filter(spans, lambda s: s["value"].isNotNull())

    return F.when(text.rlike(pattern), _let(parts, placed)).otherwise(F.array().cast(f"array<{span_type}>"))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_totals(numbers: Column) -> Column:
    """Running totals of an array, chunk by chunk, as each step of a single fold would copy all totals so far."""

    def in_chunks(numbers: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / CHUNK).cast("int")), lambda c: F.slice(numbers, c * CHUNK + 1, CHUNK))
        return _let(chunks, totals)

    def total(chunk: Column) -> Column:
        return F.aggregate(chunk, F.lit(0), lambda acc, n: acc + n)

    def totals(chunks: Column) -> Column:
        sums = F.transform(chunks, total)
        below = lambda sums: F.flatten(F.transform(chunks, lambda chunk, c: within(chunk, total(F.slice(sums, 1, c)))))
        return _let(sums, below)

    def within(chunk: Column, start: Column) -> Column:
        first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("found"))
        step = lambda acc, n: F.struct((acc["at"] + n).alias("at"), F.concat(acc["found"], F.array(acc["at"] + n)).alias("found"))
        return F.aggregate(chunk, first, step, lambda acc: acc["found"])

    return _let(numbers, in_chunks)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _strict(s: Column) -> Column:
    """Whether a match of a strict pattern is personal data for certain."""
    n = F.char_length(_digits(s["value"]))
    return (
        F.when(s["kind"] == "email", True)
        .when(s["kind"] == "ip", s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(s["kind"] == "card", n.between(12, 19) & F.call_function("luhn_check", _digits(s["value"])))
        .otherwise(n.between(9, 15))
    )


def _valid_account(value: Column) -> Column:
    """The checksum of international bank account numbers: 1 modulo 97, with letters as 10 to 35."""
    text = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4)))
    number = lambda c: F.when(c.rlike("[0-9]"), c.try_cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda acc, c: (acc * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(step(acc, c))) == 1


def _looks(s: Column) -> Column:
    """What a span looks like, in a few values each: length, share of digits, separators, the sign before it."""
    size = F.char_length(s["value"])
    return F.struct(
        s["kind_no"].alias("kind"),
        F.least(F.floor(size / 6), F.lit(5)).cast("int").alias("length"),
        F.floor(F.char_length(_digits(s["value"])) * 4 / size).cast("int").alias("digits"),
        s["value"].rlike(r"[0-9][\x20().-]+[0-9]").cast("int").alias("separated"),
        s["before"].rlike(r"[:=#][\x20\"']*$").cast("int").alias("introduced"),
    )


def _votes(s: Column, others: Column) -> Column:
    """Each labeler's vote on a span: 1 for personal data, 0 against, null to abstain."""
    card, digits = s["kind"] == "card", _digits(s["value"])
    vote = lambda yes, no: F.when(yes, 1).when(no, 0)
    grouped = s["value"].rlike(r"^(?:[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$")
    return F.struct(
        F.when(card, F.call_function("luhn_check", digits).cast("int")).alias("checksum"),
        vote(F.when(card, grouped).otherwise(True), card).alias("shape"),
        vote((card & digits.rlike(CARD_PREFIXES)) | ((s["kind"] == "email") & s["value"].rlike(MAIL_ENDINGS)), card | (s["kind"] == "email")).alias("listed"),
        vote(s["before"].rlike(TRUSTED_WORDS), s["before"].rlike(DOUBTFUL_WORDS)).alias("context"),
        vote(others, F.lit(False)).alias("company"),
    )


def find_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, strict, named, doubtful): certain spans, secrets and accounts, and the candidates beside them."""
    text = F.col("text")
    has_digits, has_at = F.col("_digits"), F.contains(text, F.lit("@"))
    none = F.lit(None)
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("_digits", text.rlike("[0-9][^A-Za-z]{2,}[0-9]"))
    found = texts.select(
        "doc_id",
        F.when(has_at, _spans(text, EMAIL, "email")).otherwise(none).alias("email"),
        F.when(has_digits, _spans(text, IP, "ip")).otherwise(none).alias("ip"),
        F.when(has_digits, _spans(text, CARD, "card")).otherwise(none).alias("card"),
        F.when(has_digits & F.contains(text, F.lit("+")), _spans(text, PHONE, "phone")).otherwise(none).alias("phone"),
        F.when(F.contains(F.lower(text), F.lit("at")) & text.rlike(r"(?i)[\[(]at[\])]"), _spans(text, SPELLED_EMAIL, "email")).alias("spelled"),
        F.when(has_digits, _spans(text, LOCAL_PHONE, "phone")).alias("local"),
        F.when(text.rlike(r"(?i)(?:token|secret|passw|pwd|key)[\"']?[\x20\t]*[=:]"), _spans(text, SECRET, "secret")).alias("secret"),
        F.when(has_digits, F.filter(_spans(text, ACCOUNT, "account"), lambda s: _valid_account(s["value"]))).alias("account"),
    )
    empty = F.slice(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("kind_no"), F.lit(0).alias("end"), F.lit("").alias("kind"), F.lit("").alias("value"), F.lit("").alias("before"))), 1, 0)
    joined = lambda *names: F.concat(*[F.coalesce(n, empty) for n in names])
    long_number = lambda s: (s["kind"] == "card") & F.char_length(_digits(s["value"])).between(13, 19)
    return (
        found.withColumn("matches", joined("email", "ip", "card", "phone"))
        .withColumn("strict", F.array_sort(F.filter("matches", _strict)))
        .withColumn("named", joined("secret", "account"))
        .withColumn("loose", F.concat(F.filter("matches", lambda s: ~_strict(s) & long_number(s)), joined("spelled", "local")))
        .select(
            "doc_id",
            "strict",
            "named",
            F.filter("loose", lambda s: ~F.exists(F.concat("strict", "named"), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))).alias("doubtful"),
        )
    )


def estimate_reliability(counts: list[tuple[tuple[int | None, ...], bool, int]]) -> tuple[float, list[tuple[float, float]]]:
    """Expectation maximisation over (votes, certain, number of spans).

    Returns the share of personal data among the spans, and for each labeler
    how often it says so when it is (first) and when it isn't (second).
    Strict finds are known to be personal data.
    """
    prior, rates = 0.5, [(0.8, 0.2)] * len(LABELERS)
    for _ in range(MOST_ROUNDS):
        before = prior, rates
        weighted = [(votes, n, 1.0 if certain else _posterior(votes, prior, rates)) for votes, certain, n in counts]
        total = sum(n for _, n, _ in weighted)
        prior = (1 + sum(n * p for _, n, p in weighted)) / (2 + total)
        rates = []
        for k in range(len(LABELERS)):
            cast = [(v[k], n, p) for v, n, p in weighted if v[k] is not None]
            # four imagined votes for each side: labelers start out as better than chance
            yes = (4 + sum(n * p * v for v, n, p in cast)) / (5 + sum(n * p for _, n, p in cast))
            no = (1 + sum(n * (1 - p) * v for v, n, p in cast)) / (5 + sum(n * (1 - p) for _, n, p in cast))
            rates.append((yes, no))
        moved = [abs(a - b) for new, old in zip(rates, before[1]) for a, b in zip(new, old)]
        if max(*moved, abs(prior - before[0])) < 1e-9:
            return prior, rates
    raise RuntimeError(f"labeler reliabilities still move after {MOST_ROUNDS} rounds")


def _posterior(votes: tuple[int | None, ...], prior: float, rates: list[tuple[float, float]]) -> float:
    odds = math.log(prior / (1 - prior))
    for vote, (yes, no) in zip(votes, rates):
        if vote is not None:
            odds += math.log(yes / no if vote else (1 - yes) / (1 - no))
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


LOOKS = {"kind": range(len(KINDS)), "length": range(6), "digits": range(5), "separated": (1,), "introduced": (1,)}


def _features(votes: Column, looks: Column) -> list[Column]:
    """Two per labeler, voted for and voted against, and one for each value of the looks."""
    is_value = lambda c, v: F.coalesce((c == v).cast("double"), F.lit(0.0))
    return [is_value(votes[name], v) for name in LABELERS for v in (1, 0)] + [is_value(looks[name], v) for name, values in LOOKS.items() for v in values]


def train_classifier(spans: DataFrame) -> Column | None:
    """An expression for the log odds given ``votes`` and ``looks``, or None without any span to learn from.

    ``spans`` has ``votes``, ``looks`` and ``certain``.
    """
    combinations = spans.groupBy("votes", "looks", "certain").agg(F.count(F.lit(1)).alias("n")).collect()
    if not combinations:
        return None
    counts = [(tuple(r.votes), r.certain, r.n) for r in combinations]
    prior, rates = estimate_reliability(counts)
    rows = []
    for r in combinations:
        p = 1.0 if r.certain else _posterior(tuple(r.votes), prior, rates)
        rows += [(r.votes, r.looks, 1.0, r.n * p + 1e-6), (r.votes, r.looks, 0.0, r.n * (1 - p) + 1e-6)]
    fields = lambda names: f"struct<{','.join(f'{name}:int' for name in names)}>"
    schema = f"votes {fields(LABELERS)}, looks {fields(LOOKS)}, label double, weight double"
    examples = spans.sparkSession.createDataFrame(rows, schema)
    features = _features(F.col("votes"), F.col("looks"))
    names = [f"f{i}" for i in range(len(features))]
    table = examples.select("label", "weight", *[c.alias(n) for c, n in zip(features, names)])
    table = VectorAssembler(inputCols=names, outputCol="features").transform(table).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=MOST_ROUNDS).fit(table)
    if model.summary.totalIterations >= MOST_ROUNDS:
        raise RuntimeError(f"the span classifier still moves after {MOST_ROUNDS} rounds")
    weights = [float(w) for w in model.coefficients]
    return lambda votes, looks: reduce(add, [F.lit(w) * f for w, f in zip(weights, _features(votes, looks))], F.lit(float(model.intercept)))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with its personal data.

    Columns: doc_id, the numbers of strict finds n_email, n_ip, n_card and
    n_phone, base_sha256 (hex, over the strict spans), spans (all of them, with
    secrets, accounts and accepted candidates) and their number n_spans.
    A span reads ``kind:start:end`` in code points, end exclusive; spans are
    sorted by start, then kind, and joined by commas.  ``docs`` needs
    ``doc_id`` and ``text``; null and empty texts have no spans, repeated rows
    are searched each.
    """
    found = materialize(find_spans(docs))
    near = F.size("strict") > 0
    voted = lambda name, certain: found.select(
        F.explode(F.transform(name, lambda s: F.struct(_votes(s, near if not certain else F.size("strict") > 1).alias("votes"), _looks(s).alias("looks")))).alias("s"),
        F.lit(certain).alias("certain"),
    ).select("s.*", "certain")
    log_odds = train_classifier(voted("strict", True).union(voted("doubtful", False)))
    least = math.log(ADD_FROM / (1 - ADD_FROM))
    if log_odds is None:
        added = F.slice("doubtful", 1, 0)
    else:
        added = F.filter("doubtful", lambda s: log_odds(_votes(s, near), _looks(s)) >= least)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("everything", F.array_sort(F.concat("strict", "named", added))).select(
        "doc_id", *map(number, BASE_KINDS), F.sha2(written("strict"), 256).alias("base_sha256"), written("everything").alias("spans"), F.size("everything").cast("long").alias("n_spans")
    )
