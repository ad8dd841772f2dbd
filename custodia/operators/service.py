"""Planned calibration and maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.alerts import as_date

PLAN_MONTHS = 12


def service_plan(items: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Services due per provider and month, in the month of ``as_of`` and the eleven after it.

    An overdue service is due on ``as_of``, and its repeats count from there. Repeats keep the day of the
    first service, or take the last day of a shorter month.
    """
    today = as_date(as_of)
    month_number = lambda day: F.year(day) * 12 + F.month(day)
    due = items.where(F.col("maintenance_next").isNotNull()).select(
        "service_provider", "location_id", "maintenance_freq_months", (F.col("maintenance_next") < today).alias("late"),
        F.greatest("maintenance_next", today).alias("first"))
    left = F.lit(PLAN_MONTHS - 1) - (month_number(F.col("first")) - month_number(today))
    due = due.withColumn("left", left).where("left >= 0")
    repeats = F.when(F.col("maintenance_freq_months") > 0, F.floor(F.col("left") / F.col("maintenance_freq_months"))).otherwise(0).cast("int")
    visits = due.withColumn("repeat", F.explode(F.sequence(F.lit(0), repeats)))
    day = F.add_months("first", F.col("repeat") * F.when(F.col("repeat") > 0, F.col("maintenance_freq_months")).otherwise(0))
    return visits.groupBy("service_provider", F.trunc(day, "month").alias("month")).agg(
        F.count("*").alias("services"), F.count_if(F.col("late") & (F.col("repeat") == 0)).alias("overdue"), F.count_distinct("location_id").alias("locations"))
