"""Alert flags over item rows, as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 2, 28)


def as_date(value: dt.date | str | None) -> Column:
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def low_stock(qty_available: str = "qty_available",
              threshold: str = "low_stock_threshold") -> Column:
    """Stock at or below the threshold; no threshold counts as 0; NULL stock gives NULL."""
    return F.col(qty_available) <= F.coalesce(F.col(threshold), F.lit(0))


def alert_date(next_date: str = "maintenance_next", value: str = "calibration_alert_value",
               unit: str = "calibration_alert_unit") -> Column:
    """The due date minus the lead time: whole months (clamped to month end) or days."""
    d, n = F.col(next_date), F.col(value)
    return F.when(F.col(unit) == "months", F.add_months(d, -n)).otherwise(F.date_sub(d, n))


def calibration_due(as_of: dt.date | str | None = None, next_date: str = "maintenance_next",
                    value: str = "calibration_alert_value",
                    unit: str = "calibration_alert_unit") -> Column:
    """True when the due date and lead time are set and the alert date is on or before as_of.

    The lead time comes off the due date rather than being added to ``as_of``,
    because month steps do not invert (31 Mar - 1 month is 28 Feb, but
    28 Feb + 1 month is 28 Mar). Never NULL.
    """
    due = F.col(next_date).isNotNull() & F.col(value).isNotNull() & (
        alert_date(next_date, value, unit) <= as_date(as_of))
    return F.coalesce(due, F.lit(False))
