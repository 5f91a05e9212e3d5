"""Benchmark passages in training documents, found with suffix arrays.

The training texts are cut into shards of whole documents. A task builds the
suffix array of a shard over its words and binary-searches every suffix of every
benchmark item in it, which gives the places where the two agree word for word.
Neighbouring places are joined to the longest verbatim matches. A suffix of a
training text that starts with a word no item has, or that runs into such a word
before the shortest window ends, can't match and is left out of the array.

The benchmark is a fixed test set that doesn't grow with the corpus. It is sent
to the tasks in blocks of bounded size; a larger one takes more passes over the
documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import runs, split_words, text_slices

#: Bytes of words of digits, letters and all characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[ord("0"):ord("9") + 1] = WORD_BYTES[ord("a"):ord("z") + 1] = WORD_BYTES[128:] = True

BLOCK_BYTES = 32 << 20
MATCHES = "array<struct<item string, item_word int, word int, words int>>"
RANGES = "array<struct<word int, words int>>"


class TestSuffixes:
    """The distinct windows at the start of every item's suffixes, ready to search for."""

    def __init__(self, items: list[str | None], texts: list[str], window: int):
        found = split_words(pa.array(texts, pa.string()), WORD_BYTES)
        self.items, self.window = items, window
        coded = found.words.dictionary_encode()
        self.vocabulary = coded.dictionary
        ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        n_words = np.diff(found.bounds)
        counts = np.where(n_words == 0, 0, np.maximum(n_words - window + 1, 1))
        item = np.repeat(np.arange(len(items)), counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        left = n_words[item] - offset
        windows = _padded(ids, found.bounds[item] + offset, left, window)
        lengths = np.minimum(left, window)
        self.keys, which = np.unique(_keys(windows), return_inverse=True)
        first = np.zeros(len(self.keys), np.int64)
        first[which] = np.arange(len(which))
        self.lengths = lengths[first]
        last = windows[first]
        last[last == 0] = 0xFFFFFFFF  # after every suffix that starts with a short window
        self.last_keys = _keys(last)
        self.shortest = int(lengths.min()) if len(lengths) else window
        order = np.argsort(which, kind="stable")
        self.item, self.offset = item[order], offset[order]
        self.places = np.searchsorted(which[order], np.arange(len(self.keys) + 1))


def _padded(ids: np.ndarray, starts: np.ndarray, left: np.ndarray, window: int) -> np.ndarray:
    """The ``window`` words from each start, with 0 from where fewer are left."""
    step = np.arange(window)
    at = np.minimum(starts[:, None] + step, max(len(ids) - 1, 0))
    return np.where(step < left[:, None], ids[at] if len(ids) else 0, 0)


def _keys(windows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort alike."""
    return np.ascontiguousarray(windows.astype(">u4")).view(f"S{4 * windows.shape[1]}").ravel()


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of the counts, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def match_shard(texts: pa.Array, hits: list[list[dict]],
                tests: TestSuffixes) -> tuple[np.ndarray, list[list[dict]], list[list[dict]]]:
    """Per text: its words, the ranges of words within matches or ``hits``, and its
    longest match with each item."""
    found = split_words(texts, WORD_BYTES)
    bounds, n = found.bounds, len(found.words)
    ids = pc.fill_null(pc.index_in(found.words, tests.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    # Words from each position up to the next unknown word or the end of the text.
    stops = np.append(np.flatnonzero(ids == 0), n)
    left = stops[np.searchsorted(stops, np.arange(n), "left")] - np.arange(n)
    left = np.minimum(left, np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n))
    suffixes = np.flatnonzero(left >= max(tests.shortest, 1))
    keys = _keys(_padded(ids, suffixes, left[suffixes], tests.window))
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]

    low, high = np.searchsorted(keys, tests.keys, "left"), np.searchsorted(keys, tests.last_keys, "right")
    counts = np.maximum(high - low, 0)
    at, test = suffixes[_spread(low, counts)], np.repeat(np.arange(len(counts)), counts)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + tests.lengths[test], -1)
    for text, ranges in enumerate(hits):
        for x in ranges:
            edges[bounds[text] + x["word"]] += 1
            edges[bounds[text] + x["word"] + x["words"]] -= 1
    starts, ends = runs(np.cumsum(edges)[:-1] > 0, bounds)
    hits = [[] for _ in range(len(texts))]
    for text, start, size in zip((np.searchsorted(bounds, starts, "right") - 1).tolist(), starts.tolist(),
                                 (ends - starts).tolist()):
        hits[text].append({"word": start - int(bounds[text]), "words": size})

    # Matches of one window on the same diagonal of a text and an item join up.
    counts = np.diff(tests.places)[test]
    place = _spread(tests.places[test], counts)
    at, length = np.repeat(at, counts), np.repeat(tests.lengths[test], counts)
    item, offset = tests.item[place], tests.offset[place]
    text = np.searchsorted(bounds, at, "right") - 1
    order = np.lexsort((at, at - offset, item, text))
    text, item, at, offset, length = (x[order] for x in (text, item, at, offset, length))
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(at - offset) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    words = np.diff(np.append(first, len(at))) - 1 + length[first]
    order = np.lexsort((at[first], -words, item[first], text[first]))
    first, words = first[order], words[order]
    keep = np.ones(len(first), bool)
    keep[1:] = (np.diff(text[first]) != 0) | (np.diff(item[first]) != 0)
    matches: list[list[dict]] = [[] for _ in range(len(texts))]
    for f, w in zip(first[keep].tolist(), words[keep].tolist()):
        if tests.items[item[f]] is None:
            continue
        matches[text[f]].append({"item": tests.items[item[f]], "item_word": int(offset[f]),
                                 "word": int(at[f] - bounds[text[f]]), "words": w})
    return np.diff(bounds), hits, matches


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                       text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``documents`` with n_words, hits and matches.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    ``hits`` are the ranges of the document's words inside any occurrence of a
    window; ``matches`` has, for every item that shares a window with the document,
    the longest verbatim match and its first word in both. A null text has no
    words, and neither has an item without text. An item without an id counts for
    ``hits`` but is not named in ``matches``. All rows and columns are kept; columns with one of the three names are replaced."""
    out = documents.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast(RANGES),
                                 "matches": F.array().cast(MATCHES)})
    for items, texts in _blocks(benchmark, item_col):
        out = _search_block(out, TestSuffixes(items, texts, window), text_col)
    return out


def _blocks(benchmark: DataFrame, item_col: str) -> Iterator[tuple[list[str | None], list[str]]]:
    """The items in blocks of at most ``BLOCK_BYTES`` of text; one block at least."""
    items, texts, size = [], [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), "text").dropna(subset=["text"]).distinct()
    for item, text in rows.toLocalIterator():
        if size and size + len(text) > BLOCK_BYTES:
            yield items, texts
            items, texts, size = [], [], 0
        items.append(item)
        texts.append(text)
        size += len(text)
    yield items, texts


def _search_block(documents: DataFrame, tests: TestSuffixes, text_col: str) -> DataFrame:
    """Add what one block matches to the hits and matches so far."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col, 4 << 20):
            columns = dict(zip(batch.schema.names, batch.columns))
            n_words, hits, matches = match_shard(columns[text_col], columns["hits"].to_pylist(), tests)
            matches = [a + b for a, b in zip(columns["matches"].to_pylist(), matches)]
            columns |= {"n_words": pa.array(n_words, pa.int64()), "hits": pa.array(hits, columns["hits"].type),
                        "matches": pa.array(matches, columns["matches"].type)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return documents.mapInArrow(task, documents.schema)
