"""What became of loans: how long they lasted, where their units went, and how busy that kept each item."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.alerts import as_date
from custodia.operators.estimates import CLOSING_ACTIONS
from custodia.operators.lineage import lineage_roots
from custodia.operators.sequences import with_latest, with_next
from custodia.session import size_tasks

DEFAULT_UNTIL = dt.datetime(2026, 3, 1)


def not_undone(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("cancelled_at").isNull())


def closed_loans(ledger: DataFrame) -> DataFrame:
    """Loans (borrow rows not undone) with closed_at, the first return, breakdown or transfer that names them.

    closed_at is NULL while a loan is open. A loan that is neither open nor closed by any row has no known end and is left out.
    """
    size_tasks(ledger.sparkSession, ledger.count())
    live = not_undone(ledger)
    ends = (live.where(F.col("action").isin(CLOSING_ACTIONS) & F.col("source_tx_id").isNotNull())
            .groupBy(F.col("source_tx_id").alias("loan")).agg(F.min("created_at").alias("closed_at")))
    loans = live.where(F.col("action") == "borrow").select("id", "item_id", "user_id", "qty", "created_at", "status")
    return (loans.join(ends, loans["id"] == ends["loan"], "left").drop("loan")
            .where(F.col("closed_at").isNotNull() | (F.col("status") == "active")))


def loan_settlement(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """For every checkout, the units returned, broken and still out over its whole chain of rows.

    A chain follows source_tx_id over any number of rows. Undone rows and what only they lead to
    are no part of it, because links are followed among the other rows alone.
    """
    live = not_undone(ledger)
    roots = lineage_roots(spark, live).select("id", "root_id")
    is_open = (F.col("action") == "borrow") & (F.col("status") == "active")
    units = lambda which: F.coalesce(F.sum(F.when(which, F.col("qty").cast("bigint"))), F.lit(0)).cast("bigint")
    chains = live.select("id", "user_id", "action", "status", "qty", "created_at").join(roots, "id").where(
        F.col("root_id").isNotNull()).groupBy("root_id").agg(
        units(F.col("action") == "return").alias("returned"), units(F.col("action") == "breakdown").alias("broken"), units(is_open).alias("still_out"),
        F.count_distinct(F.when(is_open, F.col("user_id"))).alias("holders"), F.count_if(F.col("action") == "transfer").alias("transfers"),
        F.max("created_at").alias("last_event"))
    checkouts = live.where((F.col("action") == "borrow") & F.col("source_tx_id").isNull()).select(
        F.col("id").alias("loan_id"), "item_id", "user_id", F.col("qty").alias("lent"))
    return checkouts.join(chains, F.col("loan_id") == F.col("root_id")).drop("root_id").withColumn(
        "balanced", F.col("returned") + F.col("broken") + F.col("still_out") == F.col("lent"))


def _micros(at: Column) -> Column:
    return F.unix_micros(at.cast("timestamp"))


def item_utilization(ledger: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Per item and calendar month: loans that were out, unit-days, and the most units out at one moment.

    Nothing from ``until`` on counts. The units out are summed over an item's days first and
    within each day then, so that even the busiest item is spread over many tasks.
    """
    until = F.lit(until or DEFAULT_UNTIL).cast("timestamp_ntz")
    loans = (closed_loans(ledger).withColumn("end", F.least(F.coalesce("closed_at", until), until))
             .where(F.col("created_at") < F.col("end")).select("item_id", F.col("qty").cast("bigint").alias("qty"), F.col("created_at").alias("start"), "end"))
    last = F.trunc(F.to_date(F.col("end") - F.expr("interval 1 microsecond")), "month")
    parts = loans.withColumn("month", F.explode(F.sequence(F.trunc(F.to_date("start"), "month"), last, F.expr("interval 1 month"))))
    first = F.col("month").cast("timestamp_ntz")
    out_for = _micros(F.least("end", F.add_months("month", 1).cast("timestamp_ntz"))) - _micros(F.greatest("start", first))
    # Whole microseconds add up to the same sum in any order.
    use = parts.groupBy("item_id", "month").agg(
        F.count("*").alias("loans"), (F.sum((F.col("qty") * out_for.cast("decimal(20,0)")).cast("decimal(38,0)")).cast("double") / 86_400e6).alias("unit_days"))

    moves = loans.select("item_id", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.col("qty").alias("units")), F.struct(F.col("end").alias("at"), (-F.col("qty")).alias("units")))))
    # A month begins with what is out already.
    moves = moves.unionByName(use.select("item_id", first.alias("at"), F.lit(0).cast("bigint").alias("units")))
    moves = moves.groupBy("item_id", "at").agg(F.sum("units").alias("units")).withColumn("day", F.to_date("at"))
    in_day = Window.partitionBy("item_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = moves.withColumn("level", F.sum("units").over(in_day)).groupBy("item_id", "day").agg(F.sum("units").alias("units"), F.max("level").alias("top"))
    before = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = days.withColumn("top", F.col("top") + F.coalesce(F.sum("units").over(before), F.lit(0))).groupBy(
        "item_id", F.trunc("day", "month").alias("month")).agg(F.max("top").alias("peak_units"))
    return use.join(peaks, ["item_id", "month"])


def overdue_use(ledger: DataFrame, items: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Loans with at least one day after the item's maintenance date, and the number of such days.

    A loan's days include its first and last; an open loan's last day is ``as_of``.
    """
    end = as_date(as_of)
    due = items.where(F.col("maintenance_next") < end).select(F.col("id").alias("item"), "maintenance_next")
    last = F.least(F.coalesce(F.to_date("closed_at"), end), end)
    first = F.greatest(F.to_date("created_at"), F.date_add("maintenance_next", 1))
    loans = closed_loans(ledger).join(due, F.col("item_id") == F.col("item"))
    return loans.withColumn("overdue_days", F.date_diff(last, first) + 1).where("overdue_days > 0").select(
        "id", "item_id", "user_id", "qty", "maintenance_next", "overdue_days")


def project_periods(ledger: DataFrame) -> DataFrame:
    """Every assignment of an item to a project, when and how it ended, and the checkouts in between.

    An assignment lasts until the item's next project row, be it a release or another assignment.
    """
    live = not_undone(ledger)
    moves = live.where(F.col("action").isin("assign_to_project", "release_from_project")).select("id", "item_id", "project_id", "action", "created_at")
    checkouts = live.where((F.col("action") == "take") | ((F.col("action") == "borrow") & F.col("source_tx_id").isNull())).select("item_id", "created_at")
    counts = (with_latest(checkouts, moves.select("item_id", "created_at", "id"), "item_id").groupBy(F.col("latest.id").alias("period"))
              .agg(F.count("*").alias("checkouts")).where("period is not null"))
    periods = with_next(moves, "item_id").where(F.col("action") == "assign_to_project")
    ended_by = F.when(F.col("next.action") == "release_from_project", "release").when(F.col("next").isNotNull(), "reassign")
    return periods.join(counts, F.col("id") == F.col("period"), "left").select(
        "id", "item_id", "project_id", F.col("created_at").alias("assigned_at"), F.col("next.created_at").alias("ended_at"),
        ended_by.alias("ended_by"), F.coalesce("checkouts", F.lit(0)).cast("bigint").alias("checkouts"))


def breakdown_last_use(ledger: DataFrame) -> DataFrame:
    """For every breakdown found on the shelf, the item's last return before it: who had it, and from when to when."""
    live = not_undone(ledger)
    broken = live.where((F.col("action") == "breakdown") & F.col("source_tx_id").isNull()).select("id", "item_id", "user_id", "created_at")
    returns = live.where(F.col("action") == "return").select("id", "item_id", "user_id", "created_at", "source_tx_id")
    found = with_latest(broken, returns, "item_id").select(
        "id", "item_id", F.col("user_id").alias("reported_by"), F.col("created_at").alias("reported_at"), F.col("latest.id").alias("return_id"),
        F.col("latest.user_id").alias("last_user_id"), F.col("latest.created_at").alias("returned_at"), F.col("latest.source_tx_id").alias("loan"))
    loans = live.where(F.col("action") == "borrow").select(F.col("id").alias("loan"), F.col("created_at").alias("borrowed_at"))
    # Returns that name no loan stay out of the join, where they would all meet in one task.
    with_loan = found.where("loan is not null").join(loans, "loan", "left")
    return with_loan.unionByName(found.where("loan is null"), allowMissingColumns=True).select(*(c for c in found.columns if c != "loan"), "borrowed_at")
