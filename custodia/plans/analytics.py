"""Analytics jobs: lineage roots, estimates at scale, forecasts and sign-in roles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import estimates, identity, lineage
from custodia.sources.tables import read_table, scan_tables

LOAN_LINEAGE_ROOTS_SQL = lineage.LOAN_LINEAGE_ROOTS_SQL

ROLE_FROM_GROUPS_SQL = """SELECT seq, CASE
  WHEN list_has_any(coalesce(groups, []), ['Admin']) THEN 'admin'
  WHEN list_has_any(coalesce(groups, []), ['ProjectManager', 'DeviceTestingManager']) THEN 'manager'
  ELSE 'employee' END AS role
FROM identity_claims"""


def loan_lineage_roots(spark: SparkSession, root: str) -> DataFrame:
    """For every ledger row, the row its custody chain starts from and how far away it is."""
    return lineage.lineage_roots(spark, read_table(spark, root, "item_transactions"))


def distinct_borrowers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of different people who ever borrowed each item."""
    return estimates.distinct_borrowers(read_table(spark, root, "item_transactions"))


def loan_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile hours out, by how loans ended."""
    return estimates.loan_duration_quantiles(read_table(spark, root, "item_transactions"))


def stockout_forecast(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                      window_days: int = 365, horizon_days: int = 28) -> DataFrame:
    """Items expected to run out within the horizon, from their recent consumption rate."""
    return estimates.stockout_forecast(scan_tables(spark, root), as_of, window_days, horizon_days)


def role_from_groups(spark: SparkSession, root: str) -> DataFrame:
    """The application role each sign-in's group list maps to."""
    claims = read_table(spark, root, "identity_claims")
    return claims.select("seq", identity.role_from_groups(F.col("groups")).alias("role"))
