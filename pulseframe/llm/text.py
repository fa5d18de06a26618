"""What the corpus operators share: word patterns, whole texts, row packing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space separates words; everything else belongs to a word
SPACES = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_text(text: Column | str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column | str = "text") -> Column:
    """The words of a text in order, as an array; empty for a text of white space."""
    inner = F.btrim(whole_text(text), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES))


def unnamed(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells documents without an id apart: a digest of their text; null for all others."""
    return F.when(F.col(doc_id).isNull(), F.sha2(F.col(text), 256))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``row``, so that added columns can't clash with its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def unpacked(df: DataFrame) -> DataFrame:
    """The reverse of :func:`packed`; every other column goes."""
    return df.select("row.*")
