"""The head of a table of counts, small enough for the memory of every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, most: int, count_col: str = "n") -> DataFrame:
    """The rows with the highest counts, ``most`` at most.

    Counts are cut at a power of two, so that rows with equal counts are in or out together.
    ``counts`` is read twice; store it before."""
    scale = F.floor(F.log2(count_col))
    lowest, total = 64, 0
    for power, rows in sorted(counts.groupBy(scale.alias("power")).count().collect(), reverse=True):  # 64 rows at most
        total += rows
        if total > most:
            break
        lowest = power
    return counts.filter(scale >= lowest)
