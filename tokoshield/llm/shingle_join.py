"""Documents that share most of their word shingles, joined by Jaccard similarity.

A document's set holds its distinct shingles of ``shingle_words`` words. Two documents
link when their sets have at least ``percent`` % of their union in common. Sets that
similar share a token near the front of any order that both are sorted by, so only the
first tokens, the prefix, of each set are compared.

The order puts shingles that very many documents share last, and the rest by hash. The
prefixes are grouped by token, which gives candidates; where the shared token stands in
both sets bounds what they can have in common. So do sketches, which count the shingles of
a set in a few ranges of their hashes. Only pairs that pass both bounds are verified on the
whole sets, so only their texts are moved.

Only groups are asked for, not all links. So equal sets are one node, and the members of
a token's group are first compared with one of them: that settles a group of
near copies in as many pairs as it has members. Whatever is in different groups after that
is compared pair by pair, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import split_words, sums, text_slices
from tokoshield.llm.components import connected_components
from tokoshield.llm.frequent import most_frequent
from tokoshield.session import ensure_checkpoint_dir, job_dir

#: Shingles that are kept as frequent, at most: 4 MB in each task.
FREQUENT = 1_000_000
#: A shingle of fewer documents is not frequent.
FEW = 16
#: Ranges of hashes that a sketch counts, in a byte each.
SKETCH = 128
#: Bits of the map by which tasks skip texts that no pair needs: 8 MB in each.
BITS = 1 << 26
#: Working arrays take about 60 times as much memory.
SLICE_BYTES = 1 << 20
#: Shingles that a task gathers before it hands their counts on.
HELD_CELLS = 1 << 22
_BASE = 0x9E3779B97F4A7C15 | 1
_ODD = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_SETS = "a long, b long, tokens array<long>"


def _mix(values: np.ndarray, odd: np.uint64) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * odd
    return values ^ values >> np.uint64(29)


class ShingleSets:
    """The distinct shingles of texts as 64-bit hashes, from one running sum over the bytes."""

    def __init__(self, shingle_words: int) -> None:
        self.words = shingle_words
        self.values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
        self.up = self.down = np.ones(1, np.uint64)

    def _sums(self, line: np.ndarray) -> np.ndarray:
        if len(self.up) < len(line) + 1:
            size = 2 * len(line) + 1
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64)
                                  for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return np.append(np.uint64(0), np.cumsum(self.values[line] * self.up[:len(line)], dtype=np.uint64))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes, distinct and rising within each text, and the row of each."""
        found = split_words(texts)
        ends = np.cumsum(found.lengths + 1)  # each word is followed by a space
        line = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
        letters = np.ones(len(line), bool)
        letters[ends - 1] = False
        line[letters] = found.content
        n_words = np.diff(found.bounds)
        counts = np.where(n_words == 0, 0, np.maximum(n_words - self.words + 1, 1))
        row = np.repeat(np.arange(len(counts)), counts)
        first = np.arange(len(row)) + np.repeat(found.bounds[:-1] - (np.cumsum(counts) - counts), counts)
        last = np.minimum(first + self.words, found.bounds[1:][row]) - 1
        start, total = (ends - found.lengths - 1)[first], self._sums(line)
        hashes = _mix((total[(ends - 1)[last]] - total[start]) * self.down[start], _ODD[0])
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(row)]
        return hashes[new], row[new]


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """How many first tokens of a set hold one of any set that is similar enough."""
    return np.where(size > 0, size - -(-percent * size // 100) + 1, 0)


def _fronts(hashes: np.ndarray, row: np.ndarray, last: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes of the prefixes of all sets."""
    key = _mix(hashes, _ODD[0]) >> np.uint64(1) | last.astype(np.uint64) << np.uint64(63)
    order = np.lexsort((key, row))
    start = np.searchsorted(row, np.arange(len(length)))
    return order[np.arange(len(row)) - start[row] < length[row]]


def sketches(hashes: np.ndarray, row: np.ndarray, rows: int) -> pa.BinaryArray:
    """How many hashes of each row fall into each of ``SKETCH`` ranges, 255 at most."""
    place = row * SKETCH + (hashes >> np.uint64(57)).astype(np.int64)
    counts = np.minimum(np.bincount(place, minlength=rows * SKETCH), 255).astype(np.uint8)
    bounds = np.arange(rows + 1, dtype=np.int32) * SKETCH
    return pa.BinaryArray.from_buffers(pa.binary(), rows, [None, pa.py_buffer(bounds), pa.py_buffer(counts)])


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values.view(np.int64)))


def _cells(hashes: np.ndarray) -> np.ndarray:
    """Shingles are counted by half of their hash. One that shares it with a frequent shingle
    only comes later in the orders."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _packed(cells: np.ndarray) -> pa.RecordBatch:
    """Cells as one row per range, the upper 12 bits, with the lower 20 bits in 3 bytes each."""
    cells = np.sort(cells)
    bounds = np.searchsorted(cells >> 20, np.arange(4097))
    low = np.ascontiguousarray((cells & 0xFFFFF).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])
    rows = pa.BinaryArray.from_buffers(pa.binary(), 4096, [None, pa.py_buffer((3 * bounds).astype(np.int32)), pa.py_buffer(low)])
    return pa.RecordBatch.from_arrays([pa.array(np.arange(4096), pa.int32()), rows], ["range", "cells"])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, n) of the cells with ``FEW`` entries or more, from rows sorted by range. A range
    has a million counters, however many entries it gets."""
    def finish(part: int, counts: np.ndarray) -> pa.RecordBatch:
        found = np.flatnonzero(counts >= FEW)
        return pa.RecordBatch.from_arrays([pa.array(found + (part << 20)), pa.array(counts[found])], ["cell", "n"])

    part, counts = -1, np.zeros(0, np.int64)
    for batch in batches:
        for here, cells in zip(batch.column("range").to_pylist(), batch.column("cells").to_pylist()):
            if here != part:
                yield finish(part, counts)
                part, counts = here, np.zeros(1 << 20, np.int64)
            low = np.frombuffer(cells, np.uint8).reshape(-1, 3).astype(np.int64)
            np.add.at(counts, low[:, 0] | low[:, 1] << 8 | low[:, 2] << 16, 1)
    yield finish(part, counts)


def frequent_cells(texts: DataFrame, shingle_words: int, most: int = FREQUENT) -> np.ndarray:
    """Cells of the shingles that the most documents share, rising."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held, size = ShingleSets(shingle_words), [np.zeros(0, np.uint32)], 0
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            held.append(_cells(sets.find(batch.column("text"))[0]))
            size += len(held[-1])
            if size >= HELD_CELLS:
                yield _packed(np.concatenate(held))
                held, size = [np.zeros(0, np.uint32)], 0
        yield _packed(np.concatenate(held))

    rows = texts.select("text").mapInArrow(task, "range int, cells binary").filter(F.length("cells") > 0)
    counts = rows.repartition("range").sortWithinPartitions("range").mapInArrow(_counted, "cell long, n long")
    return np.sort(most_frequent(counts.checkpoint(), most).select("cell").toArrow()["cell"].to_numpy()).astype(np.uint32)


def _fits(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough, by their sizes and the places of a token
    in them: before its place no token of one set is in the other."""
    size = lambda x: F.col(f"{x}.n")
    left = F.least(*(size(x) - F.col(f"{x}.place") for x in (a, b)))
    return (100 + percent) * left >= percent * (size(a) + size(b))


def head_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """(a, b): every node with one node of another group that may be similar: the one that
    heads the most of its tokens.

    Tokens have a head for each range of set sizes. It is the node whose tokens are shared
    most, as those of the original in a group of changed copies are."""
    central = postings.groupBy("node").agg(F.sum("members").alias("shared"))
    postings = postings.join(central, "node").withColumn("range", F.floor(F.log("n") / log(100 / percent)))
    heads = (postings.groupBy("token", "range").agg(F.max(F.struct("shared", "node", "n", "place", "component")).alias("head"))
             .select("token", "range", "head.node", "head.n", "head.place", "head.component"))
    shared = (postings.alias("x").join(heads.alias("y"), ["token", "range"])
              .filter((F.col("x.component") != F.col("y.component")) & _fits("x", "y", percent))
              .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(F.count("*").alias("tokens")))
    return shared.groupBy("a").agg(F.max_by("b", F.struct("tokens", "b")).alias("b"))


def all_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """(a, b): all nodes of different groups that may be similar."""
    return (postings.alias("x").join(postings.alias("y"), (F.col("x.token") == F.col("y.token"))
                                     & (F.col("x.component") < F.col("y.component")) & _fits("x", "y", percent))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def may_be_similar(pairs: DataFrame, kinds: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sketches are close enough, with the rows of their texts.

    Sets differ in at least as many shingles as the counts of their sketches differ by."""
    def close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"sketch_{x}").to_pylist()), np.uint8).reshape(-1, SKETCH).astype(np.int16)
                    for x in ("a", "b"))
            fits = (100 + percent) * np.abs(a - b).sum(1, dtype=np.int64) <= (100 - percent) * batch.column("n").to_numpy()
            yield batch.select(["a", "b", "row_a", "row_b"]).filter(pa.array(fits))

    for x in ("a", "b"):
        pairs = pairs.join(kinds.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("row", "n", "sketch"))), x)
    return (pairs.select("a", "b", "row_a", "row_b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("n"))
            .mapInArrow(close, "a long, b long, row_a long, row_b long"))


def only_rows(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``row`` is not in ``wanted``, so that a join with
    ``wanted`` moves few others. A bit stands for the rows that are equal modulo ``BITS``."""
    place = F.pmod("row", F.lit(BITS)) + 1
    found = (wanted.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())  # ``BITS`` at most
    bits = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for part, held in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        bits[part - 1] = np.frombuffer(held, np.uint8)
    known = texts.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("row").to_numpy() % BITS
            yield batch.filter(pa.array((known.value[place >> 3] >> (place & 7) & 1).astype(bool)))

    return texts.mapInArrow(keep, texts.schema)


def similar(sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose two ``sets`` (a, b, tokens) are similar enough. A repeated text
    gives its set more than once."""
    one, other = F.col("both")[0], F.col("both")[1]
    common = F.size(F.array_intersect(one, other))
    return (sets.groupBy("a", "b").agg(F.collect_set("tokens").alias("both"))
            .filter((100 + percent) * common >= percent * (F.size(one) + F.size(other))).select("a", "b"))


def unite(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after the groups of linked nodes (a, b) became one."""
    for x in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(x), F.col("component").alias(f"to_{x}")), x)
    merged = connected_components(links.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return groups.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component")).checkpoint()


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. A text with fewer words than a shingle has one, of all its words; a null text,
    or one without words, has none and is linked with nothing. Repeated rows give repeated
    rows. Rows without an id link others, but never name a component. Other columns of
    ``documents`` are not read."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    folder = job_dir(spark, "shingle-join")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    frequent = spark.sparkContext.broadcast(frequent_cells(texts, shingle_words))

    def last(hashes: np.ndarray) -> np.ndarray:
        cells, known = _cells(hashes), frequent.value
        return known[np.minimum(np.searchsorted(known, cells), len(known) - 1)] == cells if len(known) else np.zeros(len(cells), bool)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(shingle_words)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            hashes, row = sets.find(batch.column("text"))
            size = np.bincount(row, minlength=batch.num_rows)
            length = prefix_length(size, percent)
            total = sums(_mix(hashes, _ODD[1]).view(np.int64), np.append(0, np.cumsum(size)))
            node = _mix((total + size).view(np.uint64), _ODD[2])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(node.view(np.int64), mask=size == 0), pa.array(size, pa.int64()),
                 _lists(hashes[_fronts(hashes, row, last(hashes), length)], length), sketches(hashes, row, batch.num_rows)],
                ["id", "row", "node", "n", "first", "sketch"])

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(shingle_words)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            hashes, row = sets.find(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), _lists(hashes, np.bincount(row, minlength=batch.num_rows))],
                                             ["a", "b", "tokens"])

    def links(pairs: DataFrame) -> DataFrame:
        pairs = may_be_similar(pairs, kinds, percent).checkpoint()
        wanted = pairs.select("a", "b", F.explode(F.array("row_a", "row_b")).alias("row"))
        return similar(only_rows(texts.select("row", "text"), wanted).join(wanted, "row").select("a", "b", "text").mapInArrow(whole, _SETS), percent)

    (texts.mapInArrow(mark, f"id {texts.schema['id'].dataType.simpleString()}, row long, node long, n long, first array<long>, sketch binary")
     .write.parquet(f"{folder}/documents"))
    marked = spark.read.parquet(f"{folder}/documents")
    kinds = (marked.filter("node IS NOT NULL").groupBy("node")
             .agg(F.min("id").alias("id"), F.min("row").alias("row"), *(F.any_value(c).alias(c) for c in ("n", "first", "sketch"))).checkpoint())
    postings = kinds.select("node", "n", F.posexplode("first").alias("place", "token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("members")).filter("members > 1")
    postings = postings.join(shared, "token").withColumn("component", F.col("node")).checkpoint()
    groups = unite(kinds.select("node", F.col("node").alias("component")), links(head_pairs(postings, percent)))

    postings = postings.drop("component", "members").join(groups, "node")
    mixed = postings.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    postings = postings.join(mixed.select("token"), "token").checkpoint()
    groups = unite(groups, links(all_pairs(postings, percent)))

    classes = groups.join(kinds.select("node", "id"), "node")
    names = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = classes.join(names, "component").select("node", "component_id")
    return (marked.select("id", "node", F.col("n").alias("n_shingles")).join(classes, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
