"""Estimates at scale: distinct borrowers per item, loan-duration quantiles, stock-out forecast.

Sketches (HyperLogLog++ and the quantile summary behind ``percentile_approx``)
are built map-side and merged, so the busiest item or action never needs all
its rows in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.alerts import as_date
from custodia.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch.
BORROWER_RSD = 0.01
# Accuracy of the quantile summary: rank error about 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
CLOSING_ACTIONS = ["return", "breakdown", "transfer"]


def distinct_borrowers(ledger: DataFrame, rsd: float = BORROWER_RSD) -> DataFrame:
    """Estimated number of distinct users among each item's borrow rows (any status)."""
    return (ledger.where(F.col("action") == "borrow").groupBy("item_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("borrowers")))


def loan_durations(ledger: DataFrame) -> DataFrame:
    """Closed loans with the action that closed them and the hours they stayed out.

    The closing event is the earliest uncancelled return, breakdown or
    transfer linked to the loan (then the lowest id), found by a per-loan
    minimum before the join to the loans.
    """
    closing = (ledger.where(F.col("action").isin(CLOSING_ACTIONS) & F.col("cancelled_at").isNull()
                            & F.col("source_tx_id").isNotNull())
               .groupBy(F.col("source_tx_id").alias("id"))
               .agg(F.min(F.struct("created_at", "id", "action")).alias("c")))
    loans = ledger.where(F.col("action") == "borrow").select("id", "created_at")
    joined = loans.join(closing, "id")
    hours = (F.unix_micros(F.col("c.created_at").cast("timestamp"))
             - F.unix_micros(F.col("created_at").cast("timestamp"))) / 3.6e9
    return joined.select("id", F.col("c.action").alias("action"), hours.alias("hours"))


def loan_duration_quantiles(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per closing action: exact count of closed loans and approximate p50, p90 and p99 hours."""
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (loan_durations(ledger).groupBy("action")
            .agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
            .select("action", "loans", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def daily_outflow(ledger: DataFrame) -> DataFrame:
    """Net units leaving the shelf per item and day, from rows not undone.

    Takes, borrows and shelf breakdowns take stock out; returns bring it back.
    """
    live = ledger.where(F.col("cancelled_at").isNull())
    sign = (F.when(F.col("action").isin("take", "borrow"), 1)
            .when((F.col("action") == "breakdown") & F.col("source_tx_id").isNull(), 1)
            .when(F.col("action") == "return", -1).otherwise(0))
    return (live.select("item_id", F.to_date("created_at").alias("day"),
                        (sign * F.col("qty")).cast("long").alias("net"))
            .where(F.col("net") != 0)
            .groupBy("item_id", "day").agg(F.sum("net").alias("net")))


#: Stock that lasts longer than this many days has no date.
LAST_DAY = 1_000_000


def stockout_forecast(t: Tables, as_of: dt.date | str | None = None, window_days: int = 365,
                      horizon_days: int = 28) -> DataFrame:
    """Items expected to run out of stock within ``horizon_days`` after ``as_of``.

    The daily consumption rate is learnt per item as the mean net outflow
    over the ``window_days`` before ``as_of``; stock divided by the rate
    gives the days left. Items without positive consumption are never at
    risk. A date more than ``LAST_DAY`` days away is left out. One row per item
    with stock.
    """
    end = as_date(as_of)
    start = F.date_sub(end, window_days)
    flows = daily_outflow(t.ledger).where((F.col("day") > start) & (F.col("day") <= end))
    rates = flows.groupBy("item_id").agg((F.sum("net") / F.lit(window_days)).alias("daily_rate"))
    items = t.items.where(F.col("qty_available").isNotNull()).select(
        F.col("id").alias("item_id"), "description", "qty_available")
    out = items.join(rates, "item_id", "left").withColumn(
        "daily_rate", F.coalesce("daily_rate", F.lit(0.0)))
    days_left = F.when(F.col("daily_rate") > 0, F.col("qty_available") / F.col("daily_rate"))
    return out.select(
        "item_id", "description", "qty_available", "daily_rate", days_left.alias("days_left"),
        F.when(days_left < LAST_DAY, F.date_add(end, F.floor(days_left).cast("int")))
        .alias("stockout_date"),
        F.coalesce(days_left <= horizon_days, F.lit(False)).alias("at_risk"))
