"""Small documents with the oddities that corpora have; all made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, source string, copies string, size int"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def made():
    """(doc_id, text) pairs: shared passages, copies, near copies, nulls, blanks, a long text."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß日") for _ in range(draw.randint(1, 7)))
    text = lambda n: "".join(word() + draw.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))
    shared = [text(40) for _ in range(8)]
    docs = [draw.choice(shared)[draw.randint(0, 30) :] + text(draw.randint(0, 60)) + draw.choice(shared) for _ in range(60)]
    docs += [docs[3], docs[3].replace(" ", "\t"), docs[4] + " end", None, None, "", " \n ", "word", "x" * 500, text(5000)]
    docs += ["mail a.b@c.example.com or +1 (017) 555-7713, card 4111 1111 1111 1111, host 10.0.0.1", "1.2.3.999 and a@b"]
    return [(i * 3 + 1, t) for i, t in enumerate(docs)]


@pytest.fixture(scope="session")
def docs(spark, made):
    """The documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 4}" if i % 5 else None, "c", 1) for i, t in made], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
