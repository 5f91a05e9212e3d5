"""Lookup joins against dimension-like tables.

The joins are plain ones. Adaptive execution broadcasts a side whose measured size is
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise both sides are
shuffled, and it splits skewed partitions such as the flash-sale product's. No job
runs while a plan is made.

Joins on keys alone, which a stream repeats in every micro-batch, are merge joins. A
broadcast in each of them, batch after batch, would pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: As many rows are sent to every task, so that the rows that they meet need no shuffle.
FEW_ROWS = 50_000


def lookup_join(big: DataFrame, lookup: DataFrame, on: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Join ``big`` to ``lookup``."""
    return big.join(lookup, on=on, how=how)


def restrict_to_keys(table: DataFrame, probe_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` occurs in ``probe_keys``."""
    probe = probe_keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return table.join(probe.hint("merge"), key, "left_semi")


def keys_present(table: DataFrame, probe_keys: DataFrame, key: str) -> DataFrame:
    """The distinct ``key`` values of ``probe_keys`` that occur in ``table``."""
    return restrict_to_keys(table.select(key), probe_keys, key).distinct()


def keys_missing(table: DataFrame, probe_keys: DataFrame, key: str) -> DataFrame:
    """The distinct ``key`` values of ``probe_keys``, null aside, that ``table`` lacks."""
    probe = probe_keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return probe.join(table.select(key).hint("merge"), key, "left_anti")


def join_few(big: DataFrame, few: DataFrame, on: Column, count: int) -> DataFrame:
    """Every row of ``big`` with the row of ``few`` that it meets. ``few`` has at most
    ``count`` rows; unless those are many, ``big`` is not shuffled."""
    return big.join(F.broadcast(few) if count <= FEW_ROWS else few.hint("merge"), on, "left")
