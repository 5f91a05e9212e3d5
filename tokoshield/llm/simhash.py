"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's fingerprint has 64 bits; bit i is set when it is set in more than
half of the XXH64 hashes of the document's word shingles. Two documents are
linked when their fingerprints differ in at most ``max_bits`` bits, and groups
are the connected components of these links.

The links are found with a vantage-point tree that is spread over the cluster.
Level i of the tree measures the Hamming distance to the vantage point over the
i-th band of bits, and each distance is a branch, so the list of distances names
a leaf. The triangle inequality holds in each band: if two fingerprints differ
in b bits, their distances differ by b at most, summed over the levels. Branches
further off are pruned. A fingerprint is kept in its own leaf and in the leaves
within half that reach, across the boundaries; two fingerprints within
``max_bits`` therefore always meet in a leaf, where they are compared exactly.

Equal fingerprints are merged first, so a group of exact copies is one row. A
fingerprint has at most 2080 others within two bits, so the number of links grows
with the number of distinct fingerprints and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import split_words, text_slices
from tokoshield.llm.components import connected_components
from tokoshield.session import ensure_checkpoint_dir

SEED = 42
#: A tree of 8 levels has about a million well-filled leaves, one of 16 levels a thousand times more.
FINGERPRINTS_PER_8_LEVELS = 50_000_000


def shingle_hashes(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every word shingle, and how many shingles each text has."""
    found = split_words(texts)
    ends = np.cumsum(found.lengths + 1)  # each word is followed by a space
    spaced = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    letters = np.ones(len(spaced), bool)
    letters[ends - 1] = False
    spaced[letters] = found.content
    line = spaced.tobytes()
    n_words = np.diff(found.bounds)
    counts = np.where(n_words == 0, 0, np.maximum(n_words - shingle_words + 1, 1))
    before = np.cumsum(counts) - counts
    first = np.arange(counts.sum()) + np.repeat(found.bounds[:-1] - before, counts)
    last = np.minimum(first + shingle_words, np.repeat(found.bounds[1:], counts)) - 1
    starts, stops = (ends - found.lengths - 1)[first].tolist(), (ends - 1)[last].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(starts))
    return hashes, counts


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, the bits set in over half of its hashes, as signed 64-bit values."""
    out = np.zeros(len(counts), np.int64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(counts) - counts)[filled]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        packed = np.packbits(2 * ones > counts[filled, None], axis=1, bitorder="little")
        out[filled] = packed.view(np.int64).ravel()
    return out


def fingerprints(documents: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(``id_col``, fingerprint) for every document; 0 for a text without words."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            found = majority_bits(*shingle_hashes(batch.column("text"), shingle_words))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "fingerprint"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(task, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")
            .withColumnRenamed("id", id_col))


def leaves(fingerprint: Column, vantage: int, levels: int, reach: int) -> Column:
    """The leaf of a fingerprint and all leaves within ``reach`` of it, as an array."""
    width = 64 // levels
    seen = fingerprint.bitwiseXOR(F.lit(vantage))
    rings = [F.bit_count(F.shiftrightunsigned(seen, i * width).bitwiseAND(F.lit((1 << width) - 1)))
             .cast("long") for i in range(levels)]
    steps = [1 << (i * width) for i in range(levels)]
    own = reduce(add, (ring * F.lit(step) for ring, step in zip(rings, steps)))
    near = [own]
    for shift in _shifts(levels, reach):
        fits = reduce(Column.__and__, ((rings[i] + by).between(0, width) for i, by in shift))
        near.append(F.when(fits, own + F.lit(sum(by * steps[i] for i, by in shift))))
    return F.array_compact(F.array(*near))


def _shifts(levels: int, reach: int) -> list[list[tuple[int, int]]]:
    """Every way to move 1 to ``reach`` branches in total: lists of (level, branches)."""
    def moves(level: int, left: int) -> Iterator[list[tuple[int, int]]]:
        if level == levels:
            yield []
            return
        for by in range(-left, left + 1):
            for rest in moves(level + 1, left - abs(by)):
                yield [(level, by), *rest] if by else rest
    return [shift for shift in moves(0, reach) if shift]


def linked_pairs(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) with a < b for each two nodes whose fingerprints differ in at most
    ``max_bits`` bits. ``nodes`` has one row (node, fingerprint) per fingerprint."""
    head = nodes.agg(F.count("*").alias("n"), F.min("fingerprint").alias("vantage")).first()
    levels = 8 if head["n"] <= FINGERPRINTS_PER_8_LEVELS else 16
    placed = nodes.select("node", "fingerprint", F.explode(
        leaves(F.col("fingerprint"), head["vantage"] or 0, levels, ceil(max_bits / 2))).alias("leaf"))
    a, b = placed.alias("a"), placed.alias("b")
    differ = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return (a.join(b, (F.col("a.leaf") == F.col("b.leaf")) & (F.col("a.node") < F.col("b.node"))
                   & (differ <= max_bits))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included. Texts that are null, empty or blank have
    fingerprint 0 and are linked like all others. Repeated rows give repeated
    rows. A row without an id gets the component of its fingerprint, but never
    names one. Other columns of ``documents`` are not read."""
    ensure_checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle_words, id_col, text_col).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("node"))
    found = connected_components(linked_pairs(nodes.filter("node IS NOT NULL").checkpoint(), max_bits))
    classes = (nodes.join(found, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
