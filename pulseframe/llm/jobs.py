"""Named corpus jobs: each takes (spark, folder) and reads the folder's documents table.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm import (
    bpe,
    divergence,
    exact_dedup,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality,
    repeated_passages,
    token_files,
)
from pulseframe.llm.text import documents
from pulseframe.plans.materialize import staging_path

DOCUMENT_END = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without the three-line passages that an earlier document has."""
    return line_dedup.drop_repeated_lines(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses, IP addresses, card and phone numbers in each document."""
    return personal_data.personal_data(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document, learned from six documents in seven."""
    return language_model.score_documents(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near copies."""
    return near_dedup.near_duplicate_groups(documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.duplicate_groups(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mixing.mix_plan(documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's byte-level BPE ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(documents(spark, folder), ranks, with_ids=False)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size, what earlier passages of 100 bytes remove, and a checksum of the rest."""
    cleaned = repeated_passages.drop_repeated_passages(documents(spark, folder))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what they hold."""
    path = staging_path(spark)
    token_files.write_token_table(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"), DOCUMENT_END)
    return token_files.read_token_table(spark, path, with_ids=False)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    return quality.assess(documents(spark, folder))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three labelled documents in four."""
    return language_id.predict_languages(documents(spark, folder))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and the terms that set each apart."""
    return divergence.source_divergence(documents(spark, folder))
