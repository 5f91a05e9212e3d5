"""Keyed merges: newest row per key, upserts, high-water marks, first-write-wins.

All of these are one shuffle on the key. Winners are picked with ``max_by``
over an ordering struct, which aggregates partially before the shuffle, so a
key with many versions never gathers them all in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRIORITY = "_merge_priority"
#: As many keys are sent to every task, so that the rows they pick need no shuffle.
FEW_KEYS = 1_000_000


def _winner(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), order).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def newest_first(ts: Column, priority: Column) -> Column:
    """Ordering where a later timestamp wins, null timestamps are oldest and
    ``priority`` breaks ties (higher wins)."""
    return F.struct(ts.isNotNull(), ts, priority)


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, ts_col: str,
                   tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the newest ``ts_col``; ties go to the largest
    ``tie_breakers`` values so that the choice is deterministic."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = F.struct(F.col(ts_col).isNotNull(), F.col(ts_col),
                     *[F.col(c) for c in tie_breakers])
    return _winner(df, keys, order).select(*df.columns)


def one_per_key(df: DataFrame, key: str, ts_col: str) -> DataFrame:
    """``latest_per_key`` with all other columns as tie breakers. Whole rows are shuffled only
    if some key is repeated."""
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return latest_per_key(df, key, ts_col, [c for c in df.columns if c not in (key, ts_col)])


def row_digest(*columns: Column) -> Column:
    """16 bytes that stand for the values of a row, nulls included, when rows are compared."""
    texts = [column.cast("string") for column in columns]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*marked), 256)), 1, 16)


def with_keys(df: DataFrame, keys: DataFrame, key: str, count: int) -> DataFrame:
    """Rows of ``df`` whose key is among ``count`` distinct ``keys``; null equals null."""
    keys = keys.select(F.col(key).alias("_wanted"))
    return df.join(F.broadcast(keys) if count <= FEW_KEYS else keys, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")


def without_keys(df: DataFrame, keys: DataFrame, key: str, count: int) -> DataFrame:
    """Rows of ``df`` whose key is null or not among ``count`` distinct ``keys``."""
    keys = keys.select(key)
    return df.join(F.broadcast(keys) if count <= FEW_KEYS else keys, key, "left_anti")


def upsert(target: DataFrame | None, incoming: DataFrame, keys: Sequence[str] | str,
           ts_col: str | None = None) -> DataFrame:
    """Merge ``incoming`` into ``target`` by key.

    Without ``ts_col`` an incoming row replaces the stored row of its key. With
    ``ts_col`` the later timestamp wins, null is oldest, and the incoming row
    wins a tie. Keys only in the target are kept; new keys are inserted. Each
    key appears once in the result, even if ``incoming`` repeats it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = incoming.columns
    tagged_in = incoming.withColumn(_PRIORITY, F.lit(1))
    if target is None:
        both = tagged_in
    else:
        tagged_target = target.withColumn(_PRIORITY, F.lit(0))
        both = tagged_target.unionByName(tagged_in, allowMissingColumns=True)
        columns = [c for c in both.columns if c != _PRIORITY]
    if ts_col is None:
        order = F.col(_PRIORITY)
    else:
        order = newest_first(F.col(ts_col), F.col(_PRIORITY))
    return _winner(both, keys, order).select(*columns)


def high_water_mark_filter(source: DataFrame, target: DataFrame | None,
                           source_col: str, target_col: str) -> DataFrame:
    """Rows of ``source`` strictly newer than the target's maximum.

    An absent or empty target (maximum null) takes every row, nulls included;
    otherwise rows with a null ``source_col`` are not loaded.
    """
    if target is None:
        return source
    mark = target.agg(F.max(target_col)).scalar()
    return source.filter(F.when(mark.isNull(), F.lit(True))
                         .otherwise(F.coalesce(F.col(source_col) > mark, F.lit(False))))


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str]) -> DataFrame:
    """The earliest row per key by ``order_cols`` (first write wins)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = F.struct(*[F.col(c) for c in order_cols])
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def new_keys_only(batch: DataFrame, target: DataFrame | None, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target`` (anti join)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if target is None:
        return batch
    return batch.join(target.select(*keys), on=keys, how="left_anti")
