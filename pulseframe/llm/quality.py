"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression over the whole text, so a scan applies
all rules at once, with no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.text import HAS_WORD, packed, unpacked, whole_text, words
from pulseframe.plans.materialize import materialize

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# frequent function words of languages in Latin letters: English, French, German, Spanish,
# Italian, Portuguese, Dutch, Swedish and Danish, Polish and Czech, Turkish, Finnish, Indonesian, Vietnamese
STOP_WORDS = (
    "the of and to in is that it for was on are with as be this by at from or "
    "le la les des et en un une que est pour dans qui sur par pas au avec ce il "
    "der die das und den ist im mit auf für nicht ein eine von dem sich auch "
    "el los las de del y se con para es no su al lo como más "
    "di che non per sono della anche o os do da em um uma não het een van niet zijn "
    "och att det som är jag og w z na jest że nie v že je ve bir bu için ile ja ei oli että "
    "yang dan untuk dengan ini và của là có không"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text while ``low <= measure <= high``; texts under ``min_words`` words are exempt.

    A rule ``latin_only`` exempts texts that are mostly in other scripts.
    """

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0
    latin_only: bool = False


# Set on texts labelled good and bad: junk holds 0.4 symbols a word and more, prose almost none;
# prose has 6% stop words and more, and next to no word twice in a row, which fills half of some junk.
# The stop-word rule leaves short texts alone, where chance decides.
RULES = (
    Rule("word_length", 1.5, 20.0),
    Rule("symbol_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.01, min_words=100, latin_only=True),
    Rule("same_word_ratio", high=0.3),
    Rule("duplicate_line_ratio", high=0.6),
)


def _repeated_words(windows: Column) -> Column:
    """Words covered by a window that occurs twice or more.

    ``windows`` holds one hash per window, in text order.  Sorting (hash,
    position) pairs puts equal windows side by side; the positions of those
    with an equal neighbour are sorted again, and each adds the words that
    the one before it hasn't covered.
    """
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # pairs beside their left and right neighbours; null at the ends
    sides = F.arrays_zip(
        pairs.alias("at"),
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), pairs).alias("before"),
        F.slice(pairs, 2, F.greatest(F.size(pairs), F.lit(1))).alias("after"),
    )
    repeated = F.filter(
        sides,
        lambda s: s["at"].isNotNull()
        & (
            F.coalesce(s["at"]["h"] == s["before"]["h"], F.lit(False))
            | F.coalesce(s["at"]["h"] == s["after"]["h"], F.lit(False))
        ),
    )
    starts = F.array_sort(F.transform(repeated, lambda s: s["at"]["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda acc, i: F.struct(
            (acc["n"] + F.least(i - acc["last"], F.lit(REPEAT_WINDOW))).alias("n"), i.alias("last")
        ),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(F.lit(0).cast("long"))


def _joined(hashes: str, width: int) -> Column:
    """Hashes of twice the width: each joined with the one ``width`` words on, null near the end."""
    after = F.slice(hashes, width + 1, F.greatest(F.size(hashes), F.lit(1)))
    return F.zip_with(hashes, after, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _same_as_next(hashes: str) -> Column:
    """For each word, whether the next one is the same."""
    return F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.coalesce(a == b, F.lit(False)))


def measures(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the column ``m``: a struct of counts and ratios of column ``text``.

    Null and empty texts have no words; ratios with an empty base are zero.
    """
    whole = whole_text(text)
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(F.lit(0.0))
    # each costly measure is a column of its own, so that it is computed once
    counted = (
        df.withColumn("_words", words(text))
        .withColumn("_lines", F.filter(F.split(whole, "\n"), lambda x: x.rlike(HAS_WORD)))
        .withColumn("_1", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_2", _joined("_1", 1))
        .withColumn("_4", _joined("_2", 2))
        .withColumn("_8", _joined("_4", 4))
        .withColumn("_windows", F.slice("_8", 1, F.greatest(F.size("_8") - (REPEAT_WINDOW - 1), F.lit(0))))
        .withColumn("_repeats", _repeated_words(F.col("_windows")))
        .withColumn("_n", F.size("_words").cast("long"))
        .withColumn("_chars", F.char_length(F.array_join("_words", "")).cast("long"))
        .withColumn("_symbols", F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"))
        .withColumn("_stops", F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))))
        .withColumn("_twice", F.size(F.filter(_same_as_next("_1"), lambda same: same)))
        .withColumn("_n_lines", F.size("_lines"))
        .withColumn("_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    )
    m = F.struct(
        F.col("_n").alias("n_words"),
        F.col("_chars").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"),
        F.col("_dup_lines").alias("n_dup_lines"),
        F.col("_repeats").alias("n_repeat_words"),
        ratio(F.col("_chars"), F.col("_n")).alias("word_length"),
        ratio(F.col("_symbols"), F.col("_n")).alias("symbol_ratio"),
        ratio(F.col("_stops"), F.col("_n")).alias("stop_word_ratio"),
        ratio(F.col("_twice"), F.col("_n")).alias("same_word_ratio"),
        # asked only of texts with hardly any stop word
        F.when(F.col("_stops") * 20 >= F.col("_n"), True).otherwise(F.size(F.filter("_words", lambda w: w.rlike("[A-Za-z]"))) * 2 > F.col("_n")).alias("latin"),
        ratio(F.col("_dup_lines"), F.col("_n_lines")).alias("duplicate_line_ratio"),
    )
    return counted.select(*[F.col(f"`{c}`") for c in df.columns], m.alias("m"))


def base_failed() -> Column:
    """Too short, or mostly the same windows of words again and again."""
    return (F.col("m.n_words") < 20) | (F.col("m.n_repeat_words") * 100 > F.col("m.n_words") * 30)


def verdict(rules: Sequence[Rule] = RULES) -> Column:
    """All rules as one boolean expression over ``m``."""
    passes = [
        F.col(f"m.{r.measure}").between(r.low, r.high)
        | (F.col("m.n_words") < r.min_words)
        | (F.lit(r.latin_only) & ~F.col("m.latin"))
        for r in rules
    ]
    return reduce(and_, passes, F.lit(True))


def assess(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document with its counts, ratios and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a
    repeated row gets a row of its own.
    """
    m = measures(docs.select("doc_id", "text"), "text")
    return m.select(
        "doc_id", "m.*", base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept")
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    The verdicts are staged beside the rows: a filter over the measures themselves
    would be moved below them, and compute them anew for each threshold.
    """
    rows = measures(packed(docs).withColumn("text", F.col("row.text")), "text")
    judged = materialize(rows.select("row", (~base_failed() & verdict(rules)).alias("kept")))
    return unpacked(judged.filter("kept"))
