"""Connected components of a key graph, for order-dependent jobs that only interact
through shared keys (sign-in subjects and e-mails, import codes and descriptions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.session import saved


def connected_labels(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component label (smallest node) of every node of an undirected graph.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Each round takes the
    smallest label among a node's neighbours and then jumps each label to its
    own label (pointer jumping), so long chains settle in few rounds. Each
    round is checkpointed to cut the lineage; the loop ends when no label
    changes.
    """
    # Both directions in one pass, so that the edges are computed only once.
    both = edges.where(F.col("a") != F.col("b")).select(F.inline(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    both = saved(both.distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        spread = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("_l")))
        stepped = (labels.join(spread, "node", "left")
                   .select("node", F.least("label", F.coalesce("_l", "label")).alias("label")))
        jumped = (stepped.join(stepped.select(F.col("node").alias("label"), F.col("label").alias("_j")),
                               "label", "left")
                  .select("node", F.least("label", F.coalesce("_j", "label")).alias("label")))
        new = saved(jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                    .select("node", "label", (F.col("label") < F.col("_old")).alias("_changed")))
        labels = new.select("node", "label")
        if new.where("_changed").limit(1).count() == 0:
            return labels
