"""Connected components of users linked through shared values (such as
network addresses), by label propagation on the bipartite user-value graph.

Users who share a value are connected; components are taken transitively.
Instead of emitting every pair of users behind a busy value, the graph keeps
one edge per (user, value): each round every value takes the smallest label
of its users and every user the smallest label of its values. Labels start
as user ids, so a component ends labelled with its smallest user id. Each
round is a few joins and two partially aggregated group-bys, plus pointer
jumping (a user takes the label of its label), so long chains collapse in a
logarithmic number of rounds; the label table is checkpointed every round to
cut lineage, and the loop stops when no label changes. All joins are merge joins: a
broadcast in each of them, round after round, would fill the memory of the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokoshield.session import ensure_checkpoint_dir


def connected_users(edges: DataFrame, user_col: str = "user_id", value_col: str = "value",
                    max_rounds: int = 1000) -> DataFrame:
    """(user_col, component_id) for every user in ``edges`` (user, value)."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = (edges.select(F.col(user_col).alias("u"), F.col(value_col).alias("v"))
             .filter(F.col("u").isNotNull() & F.col("v").isNotNull()).distinct()).checkpoint()
    labels = links.select("u").distinct().select("u", F.col("u").alias("label")).checkpoint()
    for _ in range(max_rounds):
        value_labels = (links.join(labels.hint("merge"), "u").groupBy("v")
                        .agg(F.min("label").alias("label")))
        pulled = (links.join(value_labels.hint("merge"), "v").groupBy("u")
                  .agg(F.min("label").alias("pulled")))
        pulled_labels = (labels.join(pulled.hint("merge"), "u", "left")
                         .select("u", F.least("label", F.coalesce("pulled", "label"))
                                 .alias("label")))
        # Pointer jumping: a user also takes its label's label. Labels stay
        # user ids of the same component, and long chains shrink by half
        # each round instead of by one step.
        parents = pulled_labels.select(F.col("u").alias("label"),
                                       F.col("label").alias("grand"))
        updated = (pulled_labels.join(parents.hint("merge"), "label", "left")
                   .select("u", F.least("label", F.coalesce("grand", "label")).alias("label"))
                   .join(labels.select("u", F.col("label").alias("_old")).hint("merge"), "u")
                   .select("u", "label", (F.col("label") < F.col("_old")).alias("_changed"))
                   .checkpoint())
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.select("u", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return labels.select(F.col("u").alias(user_col), F.col("label").alias("component_id"))
