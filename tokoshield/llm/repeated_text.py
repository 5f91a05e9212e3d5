"""Long passages that occur more than once, removed to the byte.

A string of ``LONGEST`` bytes counts as repeated when it also starts anywhere else in
the corpus. A suffix array of all positions would be many times the corpus, so only
anchors are sorted: the positions whose next ``GRAM`` bytes have the smallest hash
within a window. Two equal strings of ``LONGEST`` bytes choose the same anchor, so each
repetition shows at an anchor. One byte in about a hundred is one.

Anchors are grouped by their next ``GRAM`` bytes. Where the whole surroundings of two
anchors are equal, nothing more needs to be compared; that settles copies of documents.
For the others, one anchor of each kind is taken: the suffixes from the anchors are
sorted (``blind_trie``), the bytes before them as well, and together they tell how far
each anchor agrees with any other, to the right and to the left.

A passage that more than ``MANY`` different surroundings share, such as a licence, would
make that one long task. There, every string of ``LONGEST`` bytes around the anchors is
hashed instead, and strings that occur at two anchors are found by grouping.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import text_slices
from tokoshield.llm.blind_trie import shared, sort_suffixes
from tokoshield.session import ensure_checkpoint_dir

LONGEST, GRAM = 400, 201
WINDOW = LONGEST - GRAM + 1
#: Comparing that many takes a task about 350 MB and 10 seconds.
MANY = 100_000
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = np.uint64((1 << 28) - 1)


class Anchors:
    """Finds anchors with a rolling hash; powers of its base are kept for the next text."""

    def __init__(self) -> None:
        self.values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
        self.up = self.down = np.ones(1, np.uint64)

    def find(self, text: bytes) -> np.ndarray:
        n = len(text) - GRAM + 1
        if len(text) < LONGEST:
            return np.zeros(0, np.int64)
        if len(self.up) <= len(text):
            size = 2 * len(text)
            self.up = np.cumprod(np.append(np.uint64(1), np.full(size, _BASE, np.uint64)), dtype=np.uint64)
            self.down = np.cumprod(np.append(np.uint64(1), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)), dtype=np.uint64)
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.values[np.frombuffer(text, np.uint8)] * self.up[:len(text)], out=total[1:])
        hashes = (total[GRAM:] - total[:n]) * self.down[:n]
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        marked = hashes & ~_PLACE | np.arange(n, dtype=np.uint64)
        blocks = np.full(-(-n // WINDOW) * WINDOW, np.iinfo(np.uint64).max)
        blocks[:n] = marked
        blocks = blocks.reshape(-1, WINDOW)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(back[:n - WINDOW + 1], ahead[WINDOW - 1:n])
        return (least[np.append(True, least[1:] != least[:-1])] & _PLACE).astype(np.int64)


def surroundings(text: bytes, at: int) -> tuple[bytes, bytes]:
    """The bytes before and from an anchor that can be in a string with it."""
    return text[max(0, at - WINDOW + 1):at], text[at:at + LONGEST]


def agreements(before: list[bytes], after: list[bytes]) -> list[list[tuple[int, int]]]:
    """For anchors with different surroundings but equal next ``GRAM`` bytes: how many
    bytes to the left and to the right each has in common with others, where that makes
    ``LONGEST`` bytes.

    Anchors are united from the longest common suffixes down, the smaller group into the
    larger. Each only needs to be compared with its neighbours in the order of the bytes
    before it, since all others agree less on that side."""
    order, common = sort_suffixes(after, GRAM)
    left = [x[::-1] for x in before]
    rank = {i: n for n, i in enumerate(sorted(range(len(left)), key=left.__getitem__))}
    by_rank = sorted(rank, key=rank.__getitem__)
    groups = [[rank[i]] for i in order]
    owner = list(range(len(order)))
    found: list[list[tuple[int, int]]] = [[] for _ in before]

    def group(n: int) -> int:
        while owner[n] != n:
            owner[n] = owner[owner[n]]
            n = owner[n]
        return n

    for n in sorted(range(len(common)), key=common.__getitem__, reverse=True):
        a, b = group(n), group(n + 1)
        small, large = (a, b) if len(groups[a]) < len(groups[b]) else (b, a)
        for r in groups[small]:
            at = bisect(groups[large], r)
            for other in groups[large][max(0, at - 1):at + 1]:
                i, j = by_rank[r], by_rank[other]
                size = shared(left[i], left[j])
                if size + common[n] >= LONGEST:
                    found[i].append((size, common[n]))
                    found[j].append((size, common[n]))
        for r in groups[small]:
            insort(groups[large], r)
        groups[small], owner[small] = [], large
    return found


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder, digest = Anchors(), xxhash.xxh3_64_intdigest
    for batch in text_slices(batches):
        docs, places, grams, kinds = [], [], [], []
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
            data = (text or "").encode()
            for at in finder.find(data).tolist():
                before, after = surroundings(data, at)
                docs.append(doc)
                places.append(at)
                grams.append(digest(after[:GRAM]))
                kinds.append(digest(after, digest(before, len(before))))
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(places, pa.int32()),
                                          *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (grams, kinds))],
                                         ["doc", "at", "gram", "kind"])


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=1 << 20):
        rows = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            data = text.encode()
            rows += [(x["gram"], x["kind"], *surroundings(data, x["at"])) for x in wanted]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["gram", "kind", "before", "after"])


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each string of ``LONGEST`` bytes that holds a wanted anchor's gram: how many
    bytes before the anchor it starts, and a hash of the string, the gram and that number.
    One occurrence of a string can hold several anchors, and they don't make it repeated."""
    digest = xxhash.xxh3_64_intdigest
    for batch in text_slices(batches, max_bytes=1 << 20):
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            data = text.encode()
            for x in wanted:
                at, seed = x["at"], x["gram"] % (1 << 63)
                left = range(max(0, at + LONGEST - len(data)), min(WINDOW - 1, at) + 1)
                found = np.fromiter((digest(data[at - n:at - n + LONGEST], seed + n) for n in left), np.uint64, len(left))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["gram"]] * len(left), pa.int64()), pa.array([x["kind"]] * len(left), pa.int64()),
                     pa.array(left, pa.int32()), pa.array(found.view(np.int64))], ["gram", "kind", "left", "string"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    kind = pa.list_(pa.struct([("left", pa.int32()), ("right", pa.int32())]))
    for gram, members in groupby(rows, key=lambda row: row[0]):
        _, kinds, before, after = zip(*members)
        found = [(k, [{"left": a, "right": b} for a, b in set(x)]) for k, x in zip(kinds, agreements(before, after)) if x]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([gram] * len(found)), pa.array([k for k, _ in found]),
                                              pa.array([x for _, x in found], kind)], ["gram", "kind", "reach"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in text_slices(batches):
        sizes, spans, kept = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            data = text.encode()
            merged: list[dict[str, int]] = []
            for span in found or ():
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], min(span["end"], len(data)))
                else:
                    merged.append({"start": span["start"], "end": min(span["end"], len(data))})
            borders = [0, *(x for span in merged for x in (span["start"], span["end"])), len(data)]
            sizes.append(len(data))
            spans.append(merged)
            kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(spans, kind),
                                          pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])


def _reach_by_strings(wanted: DataFrame) -> DataFrame:
    """What ``agreements`` finds, for passages with any number of surroundings."""
    strings = wanted.mapInArrow(_strings, "gram long, kind long, left int, string long").checkpoint()
    shared_by = strings.groupBy("string").agg(F.min("kind").alias("low"), F.max("kind").alias("high"))
    repeated = strings.join(shared_by.filter("low < high").select("string"), "string")
    # Strings that start at neighbouring bytes cover one range.
    starts = F.filter("lefts", lambda x: ~F.array_contains("lefts", x - 1))
    ends = F.filter("lefts", lambda x: ~F.array_contains("lefts", x + 1))
    ranges = F.zip_with(starts, ends, lambda a, b: F.struct(b.alias("left"), (F.lit(LONGEST) - a).alias("right")))
    return (repeated.groupBy("gram", "kind").agg(F.sort_array(F.collect_set("left")).alias("lefts"))
            .select("gram", "kind", ranges.alias("reach")))


def remove_repeated(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    many: int = MANY) -> DataFrame:
    """(``id_col``, n_bytes, spans, kept) for every document.

    ``spans`` are the longest ranges of bytes, as structs (start, end) with the end
    exclusive, that are covered by strings of ``LONGEST`` bytes which also start elsewhere
    in any text; ``kept`` are all other bytes. Every copy is removed, the first as well. A
    null text is an empty one. Repeated rows are copies of each other."""
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("id", "text"))
    anchors = texts.select("doc", "text").mapInArrow(_anchors, "doc long, at int, gram long, kind long")
    kinds = anchors.groupBy("gram", "kind").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("one"))
    # Both sides of the join read the same columns, so that one shuffle serves them.
    repeated = kinds.groupBy("gram").agg(F.sum("n").alias("total"), F.count("one").alias("kinds")).filter("total > 1")
    kinds = kinds.join(repeated, "gram").checkpoint()

    def wanted(which: Column) -> DataFrame:
        places = kinds.filter(which).groupBy("one.doc").agg(F.collect_list(F.struct("one.at", "gram", "kind")).alias("wanted"))
        # With the id, this is the shuffle of all texts that the last join uses as well.
        return texts.join(places, "doc").select("id", "text", "wanted")

    reach = (wanted(F.col("kinds").between(2, many))
             .mapInArrow(_fetch, "gram long, kind long, before binary, after binary")
             .repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_compare, "gram long, kind long, reach array<struct<left int, right int>>"))
    if not kinds.filter(F.col("kinds") > many).isEmpty():
        reach = reach.unionByName(_reach_by_strings(wanted(F.col("kinds") > many)))
    whole = F.when(F.col("n") > 1, F.array(F.struct(F.lit(WINDOW - 1).alias("left"), F.lit(LONGEST).alias("right"))))
    reach = (kinds.join(reach, ["gram", "kind"], "left")
             .select("gram", "kind", F.coalesce(whole, "reach").alias("reach")).filter("reach IS NOT NULL"))
    span = F.struct(F.greatest(F.col("at") - F.col("x.left"), F.lit(0)).alias("start"),
                    (F.col("at") + F.col("x.right")).alias("end"))
    spans = (anchors.join(reach, ["gram", "kind"]).select("doc", "at", F.explode("reach").alias("x"))
             .groupBy("doc").agg(F.sort_array(F.collect_set(span)).alias("found")))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.join(spans, "doc", "left").select("id", "text", "found")
            .mapInArrow(_cut, f"id {kind}, n_bytes long, spans array<struct<start int, end int>>, kept binary")
            .withColumnRenamed("id", id_col))
