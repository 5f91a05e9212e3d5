"""What a context limit costs, for every limit at once.

Documents are counted by their length in tokens. This histogram is exact and has
one row for each different length, so it stays small however many documents there
are. Running sums over it give, for any limit, how many documents fit, how many
tokens remain after truncation, and which quantile the limit is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def length_histogram(counts: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """(n_tokens, n_documents): how many documents have each length; null lengths are left out."""
    return (counts.filter(F.col(length_col).isNotNull()).groupBy(F.col(length_col).alias("n_tokens"))
            .agg(F.count("*").alias("n_documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row for each length that occurs, as a context limit.

    n_documents have exactly this length; n_longer would be truncated; quantile is
    the share of documents that fit; total_tokens counts all tokens and
    truncated_tokens those left when every document is cut to the limit. For a
    limit that isn't listed, take the next smaller row and add n_longer for each
    token more. An empty histogram gives no rows."""
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_documents")
    total = F.sum(tokens).over(everything)
    n_longer = F.coalesce(F.sum("n_documents").over(longer), F.lit(0))
    longer_tokens = F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    return histogram.select(
        F.col("n_tokens").alias("context_limit"), "n_documents", n_longer.alias("n_longer"),
        (1 - n_longer / F.sum("n_documents").over(everything)).alias("quantile"), total.alias("total_tokens"),
        (total - longer_tokens + n_longer * F.col("n_tokens")).alias("truncated_tokens"))
