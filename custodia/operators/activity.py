"""Activity reports over the ledger: per item, user, day, project and pair.

Every report aggregates the ledger before joining it to anything, so the
large table is reduced map-side and the busiest item (a tenth of all rows)
only adds partial rows, never one oversized group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.alerts import as_date
from custodia.operators.history import open_loans
from custodia.sources.tables import Tables


def _uncancelled(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("cancelled_at").isNull())


def item_action_summary(ledger: DataFrame) -> DataFrame:
    """Per item and action over rows not undone: rows, units, first and last time."""
    return (_uncancelled(ledger).groupBy("item_id", "action")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("qty").cast("bigint")).alias("units"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))


def user_action_summary(t: Tables) -> DataFrame:
    """Per user and action: all rows, undone rows, units not undone and distinct items."""
    undone = F.col("cancelled_at").isNotNull()
    agg = (t.ledger.groupBy("user_id", "action")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(undone).alias("undone"),
                F.coalesce(F.sum(F.when(~undone, F.col("qty").cast("bigint"))), F.lit(0))
                .alias("units"),
                F.count_distinct("item_id").alias("items")))
    names = t.users.select(F.col("id").alias("user_id"), "full_name")
    return agg.join(names, "user_id", "left").select(
        "user_id", "action", "full_name", "rows", "undone", "units", "items")


def daily_action_counts(ledger: DataFrame) -> DataFrame:
    """Per calendar day and action over rows not undone: rows, units, items and people."""
    return (_uncancelled(ledger).withColumn("day", F.to_date("created_at"))
            .groupBy("day", "action")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("qty").cast("bigint")).alias("units"),
                 F.count_distinct("item_id").alias("items"),
                 F.count_distinct("user_id").alias("users")))


def transfer_pairs(ledger: DataFrame) -> DataFrame:
    """Uncancelled transfers per sender and recipient: count, units, items, last time."""
    rows = _uncancelled(ledger).where((F.col("action") == "transfer")
                                      & F.col("to_user_id").isNotNull())
    return (rows.groupBy(F.col("user_id").alias("from_user_id"), "to_user_id")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum(F.col("qty").cast("bigint")).alias("units"),
                 F.count_distinct("item_id").alias("items"), F.max("created_at").alias("last_at")))


def top_active_items(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` items with most uncancelled ledger rows, ties by lower id, ranked from 1."""
    counts = _uncancelled(t.ledger).groupBy("item_id").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("item_id")).limit(n)
    names = t.items.select(F.col("id").alias("item_id"), "description")
    # The window runs over at most n rows, after the top-k.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rows").desc(), F.col("item_id"))).cast("int"))
    return ranked.join(names, "item_id", "left").select("rank", "item_id", "description", "rows")


def _loan_totals(ledger: DataFrame) -> DataFrame:
    loans = open_loans(ledger)
    return loans.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("open_loans"), F.sum(F.col("qty").cast("bigint")).alias("open_qty"),
        F.count_distinct("user_id").alias("holders"))


def custody_balance(t: Tables) -> DataFrame:
    """Per item: shelf stock, open loans with their units and holders, and units taken."""
    is_open = ((F.col("action") == "borrow") & (F.col("status") == "active")
               & F.col("cancelled_at").isNull())
    is_take = (F.col("action") == "take") & F.col("cancelled_at").isNull()
    per_item = t.ledger.where(is_open | is_take).groupBy("item_id").agg(
        F.count_if(is_open).alias("open_loans"),
        F.sum(F.when(is_open, F.col("qty").cast("bigint"))).alias("open_qty"),
        F.count_distinct(F.when(is_open, F.col("user_id"))).alias("holders"),
        F.sum(F.when(is_take, F.col("qty").cast("bigint"))).alias("taken_qty"))
    items = t.items.select(F.col("id").alias("item_id"), "qty_available")
    return items.join(per_item, "item_id", "left").select(
        "item_id", "qty_available",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("open_loans", "open_qty", "holders", "taken_qty")])


def open_loan_aging(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Each open loan with holder, item and whole days out as of a date."""
    loans = open_loans(t.ledger)
    holders = t.users.select(F.col("id").alias("user_id"), F.col("full_name").alias("holder"))
    items = t.items.select(F.col("id").alias("item_id"), F.col("description").alias("item"))
    return (loans.join(holders, "user_id", "left").join(items, "item_id", "left")
            .select("id", "item_id", "user_id", "holder", "item", "qty",
                    F.col("created_at").alias("since"),
                    F.datediff(as_date(as_of), F.to_date("created_at")).cast("int")
                    .alias("age_days")))


def project_custody(t: Tables) -> DataFrame:
    """Per project: assigned items, their stock, and open loans on them."""
    loans = _loan_totals(t.ledger).select("item_id", "open_loans", "open_qty")
    assigned = (t.items.where(F.col("project_id").isNotNull())
                .select(F.col("id").alias("item_id"), "project_id", "qty_available"))
    per_project = (assigned.join(loans, "item_id", "left").groupBy("project_id")
                   .agg(F.count(F.lit(1)).alias("items"),
                        F.sum(F.col("qty_available").cast("bigint")).alias("stock"),
                        F.sum("open_loans").alias("open_loans"),
                        F.sum("open_qty").alias("open_qty")))
    out = t.projects.join(per_project, t.projects["id"] == per_project["project_id"], "left")
    return out.select("id", "name", "status",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("items", "stock", "open_loans", "open_qty")])


def idle_items(t: Tables, as_of: dt.date | str | None = None, days: int = 180) -> DataFrame:
    """Items with no custody activity not undone in the ``days`` before ``as_of`` (inclusive).

    One row per item whose location exists: last_activity (latest such
    ledger time ever, NULL when none) and idle_days (whole days from its date
    to ``as_of``, NULL when none). Useful to find equipment nobody uses.
    """
    end = as_date(as_of)
    last = (_uncancelled(t.ledger).where(F.to_date("created_at") <= end)
            .groupBy("item_id").agg(F.max("created_at").alias("last_activity")))
    loc = F.broadcast(t.locations.select(F.col("id").alias("location_id"),
                                         F.col("name").alias("location")))
    items = t.items.join(loc, "location_id").select(F.col("id").alias("item_id"), "description",
                                                    "location", "qty_available")
    idle = F.datediff(end, F.to_date("last_activity"))
    return (items.join(last, "item_id", "left")
            .where(F.col("last_activity").isNull() | (idle > days))
            .select("item_id", "description", "location", "qty_available", "last_activity",
                    idle.alias("idle_days")))
