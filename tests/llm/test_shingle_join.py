"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tokoshield.llm import shingle_join


def shingles(text: str | None, words: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text, words) for i, text in texts.items()}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies() -> dict[int, str]:
    """Chains and clusters: texts with ever more words changed, behind a line that all share."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts, line = [], " ".join(word() for _ in range(8))
    for size in (5, 12, 40, 150):
        base = [word() for _ in range(size)]
        for _ in range(25):
            if rng.random() < 0.5:
                base = [w if rng.random() > 0.02 else word() for w in base]
            texts.append(" ".join([line] + [w if rng.random() > 0.01 else word() for w in base]))
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_copies(spark, monkeypatch, words, percent):
    monkeypatch.setattr(shingle_join, "FEW", 3)  # so that the shared line counts as frequent
    texts = near_copies()
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(rows, words, percent).collect()}
    expected = groups(texts, words, percent)
    assert found == expected
    assert 5 < len({g for _, g in expected.values()}) < len(texts) - 20


def test_odd_rows(spark, corpus, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(corpus).collect()}
    assert found == groups(texts, 5, 80)
    twice = shingle_join.similar_documents(corpus.filter("doc_id < 9").union(corpus.filter("doc_id < 9"))).collect()
    assert len(twice) == 18 and {tuple(r) for r in twice} == {(i, *found[i]) for i in range(9)}


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert shingle_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (7, "A b c d e f"), (None, None), (3, " ")]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, 7), (7, 2, 7), (None, 0, None), (3, 0, 3)], key=str)


def test_repeated_rows_link_nothing_else(spark):
    """Two texts that share most of their first tokens, but too few of all, each twice."""
    texts = near_copies()
    rows = spark.createDataFrame([*texts.items()] * 2, "doc_id long, text string")
    found = {tuple(r) for r in shingle_join.similar_documents(rows, 4, 85).collect()}
    assert found == {(i, *values) for i, values in groups(texts, 4, 85).items()}


def test_only_texts_of_likely_pairs_are_moved(spark):
    """Pairs are dropped by their sketches, and texts that no pair needs before the join."""
    hashes = np.random.default_rng(5).integers(0, 1 << 63, 600, np.uint64) << np.uint64(1)
    sets = [hashes[:300], hashes[10:310], hashes[300:]]
    held = shingle_join.sketches(np.concatenate(sets), np.repeat(np.arange(3), 300), 3).to_pylist()
    kinds = spark.createDataFrame([(i, 10 + i, 300, bytearray(x)) for i, x in enumerate(held)], "node long, row long, n long, sketch binary")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(r) for r in shingle_join.may_be_similar(pairs, kinds, 85).collect()] == [(0, 1, 10, 11)]

    rows = [-(1 << 63), -5, 0, 1, 32767, 32768, 32769, (1 << 26) - 1, (1 << 63) - 1]
    texts = spark.createDataFrame([(row + d, "x") for row in rows for d in (0, 77) if row + d < 1 << 63], "row long, text string")
    kept = shingle_join.only_rows(texts, spark.createDataFrame([(row,) for row in rows], "row long"))
    assert sorted(r.row for r in kept.collect()) == rows
