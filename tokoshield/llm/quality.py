"""Text quality scored by a sparse ensemble of readable rules.

Each text is described by a few statistics. Shallow decision trees are grown over
the labelled texts, and every path from a root to a node becomes a rule, such as
"share_symbols > 0.08 and distinct_words <= 0.4". A logistic regression with an L1
penalty gives each rule a weight and drops most rules. What remains is compiled
into a Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import split_words, sums, text_slices, utf8

_NOT_NEWLINE = np.ones(256, bool)
_NOT_NEWLINE[10] = False
#: Bytes of each kind; continuation bytes of UTF-8 belong to none.
_KINDS = {"capitals": [range(65, 91)], "digits": [range(48, 58)], "spaces": [range(9, 14), range(32, 33)],
          "symbols": [range(33, 48), range(58, 65), range(91, 97), range(123, 127)], "beyond_ascii": [range(192, 256)],
          "letters": [range(97, 123)]}
STATISTICS = ("log_words", "word_length", "distinct_words", "distinct_trigrams", "distinct_lines", "line_words", "stutter",
              *(f"share_{kind}" for kind in _KINDS if kind != "letters"))


class Rule(NamedTuple):
    """Holds where all conditions (statistic, above, threshold) hold: the statistic is
    greater than the threshold if ``above``, otherwise at most as large."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(name) > limit if above else F.col(name) <= limit
                                       for name, above, limit in self.conditions))


class RuleEnsemble(NamedTuple):
    intercept: float
    weights: list[tuple[Rule, float]]

    def score(self) -> Column:
        """The probability of label 1, from 0 to 1, as an expression over the statistics."""
        total = reduce(add, (F.when(rule.column(), weight).otherwise(0.0) for rule, weight in self.weights),
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _distinct_share(codes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Different codes in each text by all its codes; 1 for a text without any."""
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (np.diff(codes) != 0) | (np.diff(text) != 0)
    total = np.bincount(text, minlength=n)
    return np.where(total, np.bincount(text[new], minlength=n) / np.maximum(total, 1), 1.0)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The values of ``STATISTICS`` for each text; a null text counts as empty."""
    n = len(texts)
    data, offsets = utf8(texts)
    counts = {}
    for kind, spans in _KINDS.items():
        member = np.zeros(256, bool)
        member[[b for span in spans for b in span]] = True
        counts[kind] = sums(member[data], offsets)
    chars = np.maximum(sum(counts.values()), 1)
    words = split_words(texts)
    lines = split_words(texts, _NOT_NEWLINE)
    n_words, n_lines = np.diff(words.bounds), np.diff(lines.bounds)
    text = np.repeat(np.arange(n), n_words)
    word = words.words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    again = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    third = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.zeros(0, np.int64)
    trigram = (word[third] * 1_000_003 + word[third + 1]) * 1_000_003 + word[third + 2]  # may wrap around
    line = lines.words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    out = {"log_words": np.log1p(n_words), "word_length": sums(words.lengths, words.bounds) / np.maximum(n_words, 1),
           "distinct_words": _distinct_share(word, text, n), "distinct_trigrams": _distinct_share(trigram, text[third], n),
           "distinct_lines": _distinct_share(line, np.repeat(np.arange(n), n_lines), n),
           "line_words": n_words / np.maximum(n_lines, 1), "stutter": np.bincount(text[1:][again], minlength=n) / np.maximum(n_words, 1)}
    return out | {f"share_{kind}": counts[kind] / chars for kind in _KINDS if kind != "letters"}


def with_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, the statistics) for every document."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=4 << 20):
            found = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(found[name], pa.float64()) for name in STATISTICS)], ["id", *STATISTICS])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = ", ".join([f"id {rows.schema['id'].dataType.simpleString()}", *(f"{name} double" for name in STATISTICS)])
    return rows.mapInArrow(task, schema).withColumnRenamed("id", id_col)


def tree_rules(description: str) -> list[Rule]:
    """A rule for each node below the root, from a tree's ``toDebugString``."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1]) - 2
            path = [*path[:depth], (STATISTICS[int(found[2])], found[3] == ">", float(found[4]))]
            rules.append(Rule(tuple(path)))
    return rules


def train(labelled: DataFrame, label_col: str, max_rows: int = 50_000, trees: int = 20, depth: int = 3,
          penalty: float = 2e-4, seed: int = 7) -> RuleEnsemble:
    """Learn from at most about ``max_rows`` rows with statistics and a label of 0 or 1.

    Rows with another label or none are left out. With labels of one kind only, or
    without any, the score is the same for all texts: the share of label 1, or 0.5."""
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    size = rows.agg(F.count("*").alias("n"), F.avg("label").alias("mean")).first()
    if not size["n"] or size["mean"] in (0.0, 1.0):
        mean = 0.5 if not size["n"] else min(max(size["mean"], 1e-3), 1 - 1e-3)
        return RuleEnsemble(float(np.log(mean / (1 - mean))), [])
    if size["n"] > max_rows:
        rows = rows.sample(max_rows / size["n"], seed=seed)
    rows = rows.checkpoint()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(
        rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    if not rules:
        return RuleEnsemble(float(np.log(size["mean"] / (1 - size["mean"]))), [])
    fired = F.array(*(rule.column().cast("double") for rule in rules))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=100, standardization=False).fit(
        rows.select("label", array_to_vector(fired).alias("features")))
    weights = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleEnsemble(float(lasso.intercept), weights)
