"""A small invented corpus with the rows that break careless code."""

from __future__ import annotations

import random

import pytest

PASSAGE = " ".join(f"passage{i}" for i in range(60))


def corpus_rows() -> list[tuple]:
    rng = random.Random(4)
    words = [a + b for a in ("ka", "lo", "mé", "ri", "tu") for b in ("n", "st", "ve", "x-y", "ß")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base = text(120)
    # The credentials below are made up for the tests.
    texts = [None, "", "   \n\t", "one", "two words", "1234 !?", base, base, base + " end", text(30_000),
             f"{text(40)} {PASSAGE} {text(40)}", f"{PASSAGE}\n{text(5)}", "ab" * 500, "é" * 900, "é" * 900,
             'x password = "abc123def" y', "token: short TOKEN=longer-one api_key:ABCDEF", "AKIA" + "Z9" * 9, "a1" * 15,
             "<|endoftext|> as text"] + [text(rng.randint(1, 400)) for _ in range(40)]
    return [(i, t, None if i % 7 == 0 else "en", f"src{i % 3}") for i, t in enumerate(texts)]


@pytest.fixture(scope="package")
def corpus(spark):
    """doc_id, text, lang and columns whose names the operators use themselves."""
    from pyspark.sql import functions as F
    rows = spark.createDataFrame(corpus_rows(), "doc_id long, text string, lang string, source string")
    return rows.withColumns({name: F.lit("kept?") for name in ("id", "n", "fingerprint", "word", "length", "doc")}).repartition(3).cache()


@pytest.fixture(scope="package")
def texts():
    return {i: t or "" for i, t, *_ in corpus_rows()}
