"""Secrets in texts, found through a trigram inverted index.

Each rule is a regular expression. The trigrams that it can't match without are
worked out from the expression (``trigram_query``). Texts are indexed in blocks:
the index of a block lists, for each trigram that some rule asks for, the texts
that hold it. A rule's query intersects and unites these lists, and the
expression itself runs only over the texts that are left. A rule without
mandatory trigrams runs over all texts.

A block and its index live in one task beside the texts they describe, so
nothing is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import LOWER, text_slices, utf8
from tokoshield.llm.trigram_query import is_ascii_only, search, trigram_query, trigrams

SPANS = "array<struct<kind string, start int, end int>>"


@dataclass(frozen=True)
class Rule:
    """Leftmost matches that don't overlap; those whose ``group`` has fewer than
    ``least`` characters are dropped afterwards."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, self.flags)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.regex.finditer(text) if len(m[self.group]) >= self.least]


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         6, 2, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[A-Za-z0-9._-]+:[^\s:/@]{6,}@[A-Za-z0-9.-]+"),
)


def postings(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each trigram marked in ``wanted``, the sorted numbers of the texts that hold it."""
    data, offsets = utf8(texts)
    data = LOWER[data].astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    at = np.flatnonzero(wanted[codes])
    text = np.searchsorted(offsets, at, "right") - 1
    within = at + 3 <= offsets[text + 1]
    pairs = np.unique(codes[at[within]].astype(np.int64) << 32 | text[within])
    codes, text = pairs >> 32, pairs & 0xFFFFFFFF
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return dict(zip(codes[starts].tolist(), np.split(text, starts[1:]))) if len(starts) else {}


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                 spans_col: str = "secrets") -> DataFrame:
    """``documents`` with the column ``spans_col``: the secrets of each text.

    A span has the rule's kind, the first character and the one after the last,
    in characters. Spans are ordered by start, then by the order of the rules;
    spans of different rules may overlap. A null or empty text has none. All rows
    and columns are kept; a column that already has the name is replaced."""
    for rule in rules:
        if not is_ascii_only(rule.flags):
            raise ValueError(f"rule {rule.kind}: combine IGNORECASE with ASCII")
    queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]
    asked = sorted(set().union(*map(trigrams, queries)))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, bool)
        wanted[asked] = True
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in text_slices(batches, text_col):
            texts = batch.column(text_col)
            index = postings(texts, wanted)
            found: list[list[tuple]] = [[] for _ in range(len(texts))]
            for order, (rule, query) in enumerate(zip(rules, queries)):
                for i in range(len(texts)) if query is None else search(query, index).tolist():
                    if text := texts[i].as_py():
                        found[i] += ((start, order, end) for start, end in rule.spans(text))
            spans = [[{"kind": rules[o].kind, "start": a, "end": b} for a, o, b in sorted(x)] for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(kind))],
                                             [*batch.schema.names, spans_col])

    documents = documents.drop(spans_col)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema] + [f"`{spans_col}` {SPANS}"])
    return documents.mapInArrow(task, schema)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``. Secrets that overlap give one mark."""
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    end = F.aggregate(spans, state, lambda done, x: F.struct(
        F.when(x["start"] >= done["at"], F.concat(
            done["done"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(mark)))
        .otherwise(done["done"]).alias("done"),
        F.greatest(done["at"], x["end"]).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(end["done"], F.substring(text, end["at"] + 1, F.length(text)))).otherwise(text)
