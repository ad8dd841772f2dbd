"""Merging items that were entered more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.text import clean_text
from custodia.session import saved

QUANTITIES = ("qty_found", "qty_needed", "qty_available")
#: Two different values of one of these mean two different things, whatever their descriptions say.
DISTINCTIVE = ("part_id", "serial_number")


@dataclass
class MergedItems:
    """The tables after a merge, each removed id with the one that replaces it, and one row per merged group."""

    items: DataFrame
    ledger: DataFrame
    replaced: DataFrame
    merged: DataFrame


def merge_duplicates(items: DataFrame, ledger: DataFrame) -> MergedItems:
    """Joins items of one location whose trimmed descriptions are equal and not blank.

    The item with the lowest id stays, with the group's summed quantities; where a field of its own is NULL,
    it takes the value of the next item that has one. The whole history of the others becomes
    its own. Groups that hold two part codes or two serial numbers are left alone.
    """
    keys = items.withColumn("_name", clean_text("description"))
    groups = keys.where(F.col("_name").isNotNull()).groupBy("location_id", "_name").agg(
        F.min("id").alias("_kept"), F.count("*").alias("_n"),
        *(agg(c).alias(f"_{name}_{c}") for c in DISTINCTIVE for name, agg in (("low", F.min), ("high", F.max))))
    same = [F.coalesce(F.col(f"_low_{c}") == F.col(f"_high_{c}"), F.lit(True)) for c in DISTINCTIVE]
    groups = groups.where((F.col("_n") > 1) & same[0] & same[1]).select("location_id", "_name", "_kept")
    members = saved(keys.join(groups, ["location_id", "_name"]).select("_kept", *items.columns))

    others = [c for c in items.columns if c not in ("id", *QUANTITIES)]
    joint = members.groupBy("_kept").agg(
        F.count("*").alias("_n"), *(F.sum(F.col(c).cast("bigint")).alias(c) for c in QUANTITIES),
        *(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in others))
    joint = saved(joint.withColumnRenamed("_kept", "id"))
    types = dict(items.dtypes)
    # Stored quantities keep their type: a sum beyond it stops the merge instead of losing units.
    kept = joint.select(*(F.col(c).cast(types[c]).alias(c) for c in items.columns))
    replaced = members.where("id <> _kept").select("id", F.col("_kept").alias("replaced_by"))
    new_items = items.join(members.select("id"), "id", "left_anti").select(*items.columns).unionByName(kept)

    moves = replaced.select(F.col("id").alias("_old"), "replaced_by")
    new_ledger = ledger.join(moves, F.col("item_id") == F.col("_old"), "left").withColumn(
        "item_id", F.coalesce("replaced_by", "item_id")).select(*ledger.columns)
    counts = new_ledger.join(joint.select(F.col("id").alias("item_id")), "item_id", "left_semi").groupBy("item_id").agg(F.count("*").alias("ledger_rows"))
    merged = joint.join(counts, F.col("id") == F.col("item_id"), "left").select(
        "id", (F.col("_n") - 1).alias("removed"), *QUANTITIES, F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"))
    return MergedItems(new_items, new_ledger, replaced, merged)
