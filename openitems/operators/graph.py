"""Connected components of an edge list, as repeated joins and aggregations.

Each round gives every node the smallest label among itself and its neighbours, then lets every
node adopt its label's own label (pointer jumping), which halves long chains each round. Rounds
are Spark jobs; the driver only reads one count per round to know when nothing changed. The label
table is checkpointed to the shared folder every round, so lineage never grows with the number of
rounds and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node."""
    ensure_checkpoint_dir(edges.sparkSession)
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.min("a")).alias("label")).checkpoint()
    for _ in range(max_rounds):
        spread = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .select(F.col("a").alias("node"), "label")
                  .unionByName(labels)
                  .groupBy("node").agg(F.min("label").alias("label")))
        hop = labels.select(F.col("node").alias("__ln"), F.col("label").alias("__ll"))
        jumped = (spread.join(hop, F.col("label") == F.col("__ln"), "left")
                  .select("node", F.least("label", F.coalesce("__ll", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "__old"), "node")
                   .where(F.col("label") != F.col("__old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return labels.withColumnRenamed("label", "component")
