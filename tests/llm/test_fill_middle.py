"""Rearranged texts against a plain reading of the rules, and exact round trips."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tokoshield.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(mark in text for mark in fill_middle.MARKS) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_form_and_round_trip(spark):
    odd = [None, "", "  \n", "x", "é😀 b\n\n c  ", "$1 \\ $2 {3} a", "a <P> b", "a < P", "word " * 50_000, " " * 70_000 + "y" * 70_000]
    rows = [(i, odd[i % len(odd)]) for i in range(200)] + [(None, "no id at all")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("id", "n", "a", "form", "output")})
    found = fill_middle.fill_in_middle(documents).withColumn("text", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: (*expected(i, text), text or "") for i, text in rows}
    assert {r.form for r in found} == {"plain", "spm", "psm"}


def test_shares(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    shares = dict(fill_middle.fill_in_middle(rows, seed=7, percent=30, suffix_first=60).groupBy("form").count().collect())
    assert abs(shares["plain"] - 2800) < 120 and abs(shares["spm"] - 720) < 100
    assert fill_middle.fill_in_middle(rows.limit(0)).count() == 0
