"""Custody lineage: the root each ledger row's chain of ``source_tx_id`` links starts from.

Chains are followed by pointer doubling: every row keeps an ancestor and its
distance, and each round replaces the ancestor by the ancestor's ancestor,
so a chain of length L needs about log2(L) rounds, each one join. A row
whose ancestor is a root is final. Rows still unresolved once their distance
exceeds the number of rows must sit on, or lead into, a loop; they get NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.session import saved, size_tasks


def lineage_roots(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """id, root_id and depth (links followed to existing rows) for every ledger row."""
    links = ledger.select("id", "source_tx_id")
    total = links.count()
    size_tasks(spark, total)
    ids = links.select(F.col("id").alias("source_tx_id"), F.lit(True).alias("_exists"))
    with_parent = (links.where(F.col("source_tx_id").isNotNull()).join(ids, "source_tx_id", "left")
                   .select("id", F.when(F.col("_exists"), F.col("source_tx_id")).alias("parent"))
                   .unionByName(links.where(F.col("source_tx_id").isNull())
                                .select("id", F.lit(None).cast("bigint").alias("parent"))))
    roots = with_parent.where(F.col("parent").isNull()).select("id", F.lit(True).alias("_root"))
    state = (with_parent.join(roots.withColumnRenamed("id", "parent"), "parent", "left")
             .select("id",
                     F.coalesce("parent", "id").alias("anc"),
                     F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("depth"),
                     (F.col("parent").isNull() | F.col("_root").isNotNull()).alias("fin")))
    state = saved(state)
    # Finished rows are saved once; later rounds only write what they have moved on.
    done, open_rows = state.where("fin"), state.where("not fin")
    reach = 1
    while reach <= total and open_rows.limit(1).count():
        step = done.unionByName(open_rows).select(F.col("id").alias("anc"), F.col("anc").alias("_anc"),
                                                  F.col("depth").alias("_d"), F.col("fin").alias("_fin"))
        moved = saved(open_rows.join(step, "anc").select(
            "id", F.col("_anc").alias("anc"), (F.col("depth") + F.col("_d")).alias("depth"),
            F.col("_fin").alias("fin")))
        done, open_rows = done.unionByName(moved.where("fin")), moved.where("not fin")
        reach *= 2
    state = done.unionByName(open_rows)
    return state.select("id", F.when(F.col("fin"), F.col("anc")).alias("root_id"),
                        F.when(F.col("fin"), F.col("depth")).cast("int").alias("depth"))


LOAN_LINEAGE_ROOTS_SQL = """WITH RECURSIVE
p AS (SELECT t.id, CASE WHEN s.id IS NOT NULL THEN t.source_tx_id END AS parent
      FROM item_transactions t LEFT JOIN item_transactions s ON s.id = t.source_tx_id),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM p
  UNION ALL
  SELECT w.id, p.parent, w.depth + 1 FROM walk w JOIN p ON p.id = w.cur
  WHERE p.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM p)),
ends AS (SELECT w.id, w.cur, w.depth FROM walk w JOIN p ON p.id = w.cur WHERE p.parent IS NULL)
SELECT p.id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth
FROM p LEFT JOIN ends e ON e.id = p.id"""
