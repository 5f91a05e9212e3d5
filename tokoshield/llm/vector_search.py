"""Nearest vectors by largest inner product, from balanced posting lists.

Centroids are fitted on a bounded sample so that their lists are of similar size,
and stay in memory with a graph that links each to its neighbours. A vector between
several centroids is kept in the lists of all of them. A query walks the graph to
its nearest centroids and reads the nearest few lists and those that are not much
further away than the first. It reads more where these hold too few vectors. Within
the lists, scores are exact.

Spark joins queries and lists by list. Long lists and busy ones are cut into parts
that meet in a grid, so no task holds a whole list. Equal vectors are indexed once,
with the few smallest ids that a result can name.

Stored vectors get one more component that makes their lengths equal. Queries are
stretched to the same length and get 0 there, which leaves all inner products in
proportion. Then the largest inner product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokoshield.session import ensure_checkpoint_dir

SAMPLE = 40_000
LIST_SIZE = 256
MOST_LISTS = 4096
#: A vector goes to up to COPIES lists within 1 + SPREAD times its smallest distance to a centroid.
COPIES, SPREAD = 4, 0.1
#: A query reads its LEAST nearest lists, and up to PROBES within 1 + REACH times its smallest distance.
LEAST, PROBES, REACH = 16, 48, 0.5
PART_ROWS = 8192
NEIGHBOURS = 16


class Index(NamedTuple):
    centroids: np.ndarray
    graph: np.ndarray  # the nearest other centroids of each
    entries: np.ndarray  # centroids where every search begins
    longest: float  # length of the longest vector


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


def fit(sample: np.ndarray, lists: int, longest: float, rounds: int = 12, seed: int = 3) -> Index:
    """Balanced k-means: a centroid seems further away the more vectors it has."""
    rng = np.random.default_rng(seed)
    points = lengthened(sample, longest)
    lists = max(1, min(lists, len(points)))
    centroids = points[rng.choice(len(points), lists, replace=False)]
    penalty = np.zeros(lists)
    for _ in range(rounds):
        near = np.concatenate([(distances(part, centroids) + penalty).argmin(1)
                               for part in np.array_split(points, 1 + len(points) // 4096)])
        sizes = np.bincount(near, minlength=lists)
        penalty += 0.02 * longest * (sizes * lists / len(points) - 1).clip(-1, 2)
        order = np.argsort(near, kind="stable")
        filled = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[filled]
        centroids[filled] = np.add.reduceat(points[order], starts, axis=0) / sizes[filled, None]
    apart = distances(centroids, centroids)
    np.fill_diagonal(apart, np.inf)
    graph = np.argsort(apart, axis=1)[:, :min(NEIGHBOURS, lists - 1)]
    entries = rng.choice(lists, min(lists, 4 * int(np.sqrt(lists)) + 1), replace=False)
    return Index(centroids, graph, entries, longest)


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    return np.column_stack([vectors, rest]).astype(np.float64)


def stretched(queries: np.ndarray, longest: float) -> np.ndarray:
    sizes = np.sqrt((queries ** 2).sum(1))
    return np.column_stack([queries * (longest / sizes)[:, None], np.zeros(len(queries))])


def walk(points: np.ndarray, index: Index, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` lists for each point, nearest first, and their distances. Places
    without a list have an infinite distance."""
    def away(lists: np.ndarray) -> np.ndarray:
        return np.sqrt(((index.centroids[lists] - points[:, None]) ** 2).sum(2))

    lists = np.broadcast_to(index.entries, (len(points), len(index.entries)))
    far, done = away(lists), np.zeros(lists.shape, bool)
    while True:
        best = np.argsort(far, axis=1)[:, :max(most, NEIGHBOURS)]
        lists, far, done = (np.take_along_axis(x, best, 1) for x in (lists, far, done))
        open_ = np.where(done, np.inf, far)
        if np.isinf(open_).all():
            break
        step = np.argsort(open_, axis=1)[:, :4]  # the nearest centroids whose neighbours weren't seen yet
        np.put_along_axis(done, step, True, 1)
        new = index.graph[np.take_along_axis(lists, step, 1)].reshape(len(points), -1)
        lists, far = np.concatenate([lists, new], 1), np.concatenate([far, away(new)], 1)
        done = np.concatenate([done, np.zeros(new.shape, bool)], 1)
        order = np.argsort(2 * lists + ~done, axis=1)
        lists, far, done = (np.take_along_axis(x, order, 1) for x in (lists, far, done))
        far[:, 1:][lists[:, 1:] == lists[:, :-1]] = np.inf
    return lists[:, :most], far[:, :most]


def lists_to_keep(vectors: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, list, whether it is the row's nearest) for vectors to store."""
    lists, far = walk(lengthened(vectors, index.longest), index, COPIES)
    row, column = np.nonzero((far <= far[:, :1] * (1 + SPREAD)) & np.isfinite(far))
    return row, lists[row, column], column == 0


def lists_to_read(vectors: np.ndarray, index: Index, homes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, list, whether it is the row's nearest) for queries. ``homes`` has the number
    of vectors whose nearest list each one is; a query reads lists until these are
    ``count`` at least, if there are so many."""
    points = stretched(vectors, index.longest)
    lists, far = walk(points, index, PROBES)
    held = np.where(np.isfinite(far), homes[lists], 0)
    before = np.cumsum(held, axis=1) - held
    near = (far <= far[:, :1] * (1 + REACH)) | (np.arange(far.shape[1]) < LEAST) | (before < count)
    short = held.sum(1) < count
    row, column = np.nonzero(near & np.isfinite(far) & ~short[:, None])
    # The few others look at all lists.
    others = np.flatnonzero(short)
    every = np.argsort(distances(points[others], index.centroids), axis=1)
    held = homes[every]
    wanted = (np.cumsum(held, axis=1) - held < count) | (np.arange(len(homes)) < PROBES)
    more, place = np.nonzero(wanted)
    return (np.concatenate([row, others[more]]), np.concatenate([lists[row, column], every[more, place]]),
            np.concatenate([column, place]) == 0)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def in_lists(rows: DataFrame, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Each (node, vector) once for every list that ``choose`` gives it, with the columns
    ``list`` and ``nearest``."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                row, lists, nearest = choose(matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(lists, pa.int32()), pa.array(nearest)],
                                                 ["node", "vector", "list", "nearest"])

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.select("node", "vector").mapInArrow(task, f"node long, vector {kind}, list int, nearest boolean")


def best_in_part(count: int):
    """The ``count`` nearest vectors of a part of a list for each query that reads it."""
    def task(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            stored, nodes = matrix(vectors["vector"]), vectors["node"].to_numpy()
            for start in range(0, queries.num_rows, 256):
                some = queries.slice(start, 256)
                asked = matrix(some["vector"])
                scores = asked @ stored.T
                top = np.sort(scores, axis=1)[:, -count:][:, :1]
                row, column = np.nonzero(scores >= top - 1e-9 * np.abs(top))  # with all ties
                exact = (asked[row] * stored[column]).sum(1)  # the same for a pair wherever it meets
                out.append((some["node"].to_numpy()[row], nodes[column], exact))
        query, node, score = map(np.concatenate, zip(*out))
        return pa.table({"query": query, "node": node, "score": score})
    return task


def search(vectors: DataFrame, is_query, count: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, ``id_col``, score): the ``count`` nearest rows found for each
    row that satisfies the expression ``is_query``, itself left out.

    Ranks start at 1; ties go to the smaller id. If there are fewer candidates, all are
    returned. Rows without an id, and vectors that are null, empty or zero or hold null
    or non-finite components take no part. All others need the same number of components."""
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    good = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .filter(F.col("id").isNotNull() & F.coalesce(good, F.lit(False))))
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (rows.select("vector", "id").withColumn("nth", order).filter(F.col("nth") <= count + 1)
             .groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))
             .checkpoint())
    queries = rows.filter("asks").select(F.col("id").alias("query_id"), "vector").join(
        nodes.select("vector", "node"), "vector").select("query_id", "node").checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    head = nodes.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).first()
    sample = nodes.select("vector").sample(min(1.0, SAMPLE / max(head["n"], 1)), seed=5).limit(2 * SAMPLE).toArrow()
    if not sample.num_rows:
        sample = nodes.select("vector").limit(1).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    index = fit(matrix(sample["vector"]), min(MOST_LISTS, 1 + head["n"] // LIST_SIZE), head["longest"])

    stored = in_lists(nodes, lambda some: lists_to_keep(some, index)).checkpoint()
    sizes = stored.filter("nearest").groupBy("list").count().toArrow()
    homes = np.bincount(sizes["list"].to_numpy(), sizes["count"].to_numpy(), len(index.centroids))
    asked = in_lists(nodes.join(queries.select("node").distinct(), "node"),
                     lambda some: lists_to_read(some, index, homes, count + 1)).checkpoint()
    parts = lambda side, name: side.groupBy("list").agg((1 + F.floor(F.count("*") / PART_ROWS)).cast("int").alias(name))
    # One row for each list, of which there are MOST_LISTS at most.
    grid = F.broadcast(parts(stored, "rows").join(parts(asked, "columns"), "list"))
    spread = lambda side, own, other: (
        side.join(grid, "list").withColumn(own[:-1], F.pmod(F.xxhash64("node"), F.col(own)).cast("int"))
        .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        .select("list", "row", "column", "node", "vector").groupBy("list", "row", "column"))
    found = (spread(asked, "columns", "rows").cogroup(spread(stored, "rows", "columns"))
             .applyInArrow(best_in_part(count + 1), "query long, node long, score double")
             .groupBy("query", "node").agg(F.max("score").alias("score")))
    nearest = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    found = found.withColumn("nth", nearest).filter(F.col("nth") <= count + 1).drop("nth")
    named = (found.join(nodes.select("node", "ids"), "node")
             .join(queries.withColumnRenamed("node", "query"), "query")
             .select("query_id", "score", F.explode("ids").alias(id_col)).filter(F.col(id_col) != F.col("query_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return named.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", id_col, "score")
