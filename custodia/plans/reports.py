"""Report jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the stored tables, registered as views under their file names; the tests run
them in DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import activity, catalog, history
from custodia.sources.tables import read_table, scan_tables

AS_OF_SQL = "DATE '2026-02-28'"

_LOW_STOCK_SQL = "(e.qty_available <= coalesce(e.low_stock_threshold, 0))"
_CAL_DUE_SQL = f"""coalesce(e.maintenance_next IS NOT NULL AND e.calibration_alert_value IS NOT NULL
  AND CAST(CASE WHEN e.calibration_alert_unit = 'months'
           THEN e.maintenance_next - to_months(e.calibration_alert_value)
           ELSE e.maintenance_next - to_days(e.calibration_alert_value) END AS DATE) <= {AS_OF_SQL},
  false)"""

_CATALOG_CTE = f"""catalog AS (
  SELECT e.id, e.part_id, e.description, c.name AS category, l.name AS location, e.sub_location,
         e.qty_found, e.qty_needed, e.qty_available, e.low_stock_threshold,
         {_LOW_STOCK_SQL} AS low_stock, e.maintenance_next, {_CAL_DUE_SQL} AS calibration_due,
         e.notes, p.name AS project
  FROM equipment e JOIN locations l ON l.id = e.location_id
  LEFT JOIN categories c ON c.id = e.category_id
  LEFT JOIN projects p ON p.id = e.project_id)"""

ITEM_CATALOG_SQL = f"WITH {_CATALOG_CTE} SELECT * FROM catalog"

LOW_STOCK_PAGE_SQL = f"""WITH {_CATALOG_CTE}, f AS (SELECT * FROM catalog WHERE low_stock)
SELECT f.*, (SELECT count(*) FROM f) AS total FROM f ORDER BY description, id LIMIT 50"""

LOW_STOCK_COUNT_SQL = f"SELECT count(*) AS n FROM equipment e WHERE {_LOW_STOCK_SQL}"

CALIBRATION_DUE_COUNT_SQL = f"SELECT count(*) AS n FROM equipment e WHERE {_CAL_DUE_SQL}"

LOCATION_COUNTS_SQL = """SELECT l.id, l.name, count(e.id) AS item_count
FROM locations l LEFT JOIN equipment e ON e.location_id = l.id GROUP BY l.id, l.name"""

CATEGORY_COUNTS_SQL = """SELECT c.id, c.name, count(e.id) AS item_count
FROM categories c LEFT JOIN equipment e ON e.category_id = c.id GROUP BY c.id, c.name"""

PROJECT_SUMMARY_SQL = """SELECT p.id, p.name, p.status, u.full_name AS created_by_name,
  (SELECT count(*) FROM equipment e WHERE e.project_id = p.id) AS item_count
FROM projects p LEFT JOIN users u ON u.id = p.created_by"""

LOCATION_ALERTS_SQL = f"""SELECT l.id, l.name, count(e.id) AS items,
  count(*) FILTER (WHERE e.id IS NOT NULL AND coalesce({_LOW_STOCK_SQL}, false)) AS low_stock,
  count(*) FILTER (WHERE e.id IS NOT NULL AND {_CAL_DUE_SQL}) AS calibration_due
FROM locations l LEFT JOIN equipment e ON e.location_id = l.id GROUP BY l.id, l.name"""

PROJECT_ITEMS_SQL = """SELECT e.project_id, e.id, e.description, l.name AS location
FROM equipment e JOIN locations l ON l.id = e.location_id
WHERE e.project_id IN (SELECT id FROM projects)"""

SHARED_DESCRIPTIONS_SQL = """SELECT description, count(*) AS items, list(id ORDER BY id) AS ids
FROM equipment GROUP BY description HAVING count(*) >= 2"""

SHARED_PART_CODES_SQL = """SELECT part_id, count(*) AS items, list(id ORDER BY id) AS ids,
  min(id) AS chosen_id
FROM equipment WHERE part_id IS NOT NULL GROUP BY part_id HAVING count(*) >= 2"""

USER_LIST_SQL = """SELECT id, email, full_name, user_role FROM users ORDER BY full_name, id"""

LOAN_HOLDINGS_SQL = """SELECT t.id, t.user_id, t.item_id, e.description AS item, l.name AS location,
  t.qty, t.created_at AS since
FROM item_transactions t JOIN equipment e ON e.id = t.item_id JOIN locations l ON l.id = e.location_id
WHERE t.action = 'borrow' AND t.status = 'active' AND t.cancelled_at IS NULL"""

ITEM_ACTION_SUMMARY_SQL = """SELECT item_id, action, count(*) AS "rows", CAST(sum(qty) AS BIGINT) AS units,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM item_transactions WHERE cancelled_at IS NULL GROUP BY item_id, action"""

USER_ACTION_SUMMARY_SQL = """SELECT t.user_id, t.action, any_value(u.full_name) AS full_name,
  count(*) AS "rows", count(t.cancelled_at) AS undone,
  CAST(coalesce(sum(t.qty) FILTER (WHERE t.cancelled_at IS NULL), 0) AS BIGINT) AS units,
  count(DISTINCT t.item_id) AS items
FROM item_transactions t LEFT JOIN users u ON u.id = t.user_id GROUP BY t.user_id, t.action"""

DAILY_ACTION_COUNTS_SQL = """SELECT CAST(created_at AS DATE) AS day, action, count(*) AS "rows",
  CAST(sum(qty) AS BIGINT) AS units, count(DISTINCT item_id) AS items, count(DISTINCT user_id) AS users
FROM item_transactions WHERE cancelled_at IS NULL GROUP BY 1, 2"""

TRANSFER_PAIRS_SQL = """SELECT user_id AS from_user_id, to_user_id, count(*) AS transfers,
  CAST(sum(qty) AS BIGINT) AS units, count(DISTINCT item_id) AS items, max(created_at) AS last_at
FROM item_transactions
WHERE cancelled_at IS NULL AND action = 'transfer' AND to_user_id IS NOT NULL GROUP BY 1, 2"""

TOP_ACTIVE_ITEMS_SQL = """WITH c AS (SELECT item_id, count(*) AS "rows" FROM item_transactions
  WHERE cancelled_at IS NULL GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY c."rows" DESC, c.item_id) AS INTEGER) AS rank, c.item_id,
  e.description, c."rows"
FROM c LEFT JOIN equipment e ON e.id = c.item_id ORDER BY c."rows" DESC, c.item_id LIMIT 20"""

CUSTODY_BALANCE_SQL = """SELECT e.id AS item_id, e.qty_available,
  count(t.id) FILTER (WHERE t.action = 'borrow' AND t.status = 'active' AND t.cancelled_at IS NULL) AS open_loans,
  CAST(coalesce(sum(t.qty) FILTER (WHERE t.action = 'borrow' AND t.status = 'active' AND t.cancelled_at IS NULL), 0) AS BIGINT) AS open_qty,
  count(DISTINCT t.user_id) FILTER (WHERE t.action = 'borrow' AND t.status = 'active' AND t.cancelled_at IS NULL) AS holders,
  CAST(coalesce(sum(t.qty) FILTER (WHERE t.action = 'take' AND t.cancelled_at IS NULL), 0) AS BIGINT) AS taken_qty
FROM equipment e LEFT JOIN item_transactions t ON t.item_id = e.id GROUP BY e.id, e.qty_available"""

OPEN_LOAN_AGING_SQL = f"""SELECT t.id, t.item_id, t.user_id, u.full_name AS holder, e.description AS item,
  t.qty, t.created_at AS since, CAST({AS_OF_SQL} - CAST(t.created_at AS DATE) AS INTEGER) AS age_days
FROM item_transactions t LEFT JOIN users u ON u.id = t.user_id LEFT JOIN equipment e ON e.id = t.item_id
WHERE t.action = 'borrow' AND t.status = 'active' AND t.cancelled_at IS NULL"""

CALIBRATION_SCHEDULE_SQL = f"""SELECT e.id, e.description, l.name AS location, e.maintenance_next,
  CAST(CASE WHEN e.calibration_alert_unit = 'months'
       THEN e.maintenance_next - to_months(e.calibration_alert_value)
       ELSE e.maintenance_next - to_days(e.calibration_alert_value) END AS DATE) AS alert_date,
  {_CAL_DUE_SQL} AS calibration_due,
  CAST(e.maintenance_next - {AS_OF_SQL} AS INTEGER) AS days_until_due
FROM equipment e JOIN locations l ON l.id = e.location_id
WHERE e.maintenance_next IS NOT NULL AND e.calibration_alert_value IS NOT NULL"""

IDLE_ITEMS_SQL = f"""WITH last AS (SELECT item_id, max(created_at) AS last_activity FROM item_transactions
  WHERE cancelled_at IS NULL AND CAST(created_at AS DATE) <= {AS_OF_SQL} GROUP BY item_id)
SELECT e.id AS item_id, e.description, l.name AS location, e.qty_available, last.last_activity,
  CAST({AS_OF_SQL} - CAST(last.last_activity AS DATE) AS INTEGER) AS idle_days
FROM equipment e JOIN locations l ON l.id = e.location_id LEFT JOIN last ON last.item_id = e.id
WHERE last.last_activity IS NULL OR {AS_OF_SQL} - CAST(last.last_activity AS DATE) > 180"""

PROJECT_CUSTODY_SQL = """WITH loans AS (
  SELECT item_id, count(*) AS n, sum(qty) AS q FROM item_transactions
  WHERE action = 'borrow' AND status = 'active' AND cancelled_at IS NULL GROUP BY item_id),
per AS (SELECT e.project_id, count(*) AS items, sum(e.qty_available) AS stock,
  sum(l.n) AS open_loans, sum(l.q) AS open_qty
  FROM equipment e LEFT JOIN loans l ON l.item_id = e.id WHERE e.project_id IS NOT NULL
  GROUP BY e.project_id)
SELECT p.id, p.name, p.status, CAST(coalesce(per.items, 0) AS BIGINT) AS items,
  CAST(coalesce(per.stock, 0) AS BIGINT) AS stock, CAST(coalesce(per.open_loans, 0) AS BIGINT) AS open_loans,
  CAST(coalesce(per.open_qty, 0) AS BIGINT) AS open_qty
FROM projects p LEFT JOIN per ON per.project_id = p.id"""


def item_catalog(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The catalogue view with names and alert flags."""
    return catalog.item_catalog(scan_tables(spark, root), as_of)


def catalog_page(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                 location: str | None = None, search: str | None = None,
                 low_stock: bool = False, calibration_due: bool = False, page: int = 1,
                 limit: int = 50) -> DataFrame:
    """One page of the filtered catalogue with the total of matching rows."""
    return catalog.catalog_page(scan_tables(spark, root), as_of, location, search, low_stock,
                                calibration_due, page, limit)


def low_stock_page(spark: SparkSession, root: str) -> DataFrame:
    """First page of items at or below their low-stock threshold: what to reorder, and where."""
    return catalog_page(spark, root, low_stock=True)


def item_detail(spark: SparkSession, root: str, ids: DataFrame,
                as_of: dt.date | str | None = None) -> DataFrame:
    return catalog.item_detail(scan_tables(spark, root), ids, as_of)


def low_stock_count(spark: SparkSession, root: str) -> DataFrame:
    return catalog.low_stock_count(read_table(spark, root, "equipment"))


def calibration_due_count(spark: SparkSession, root: str,
                          as_of: dt.date | str | None = None) -> DataFrame:
    return catalog.calibration_due_count(read_table(spark, root, "equipment"), as_of)


def location_counts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.location_counts(scan_tables(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_counts(scan_tables(spark, root))


def project_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.project_summary(scan_tables(spark, root))


def location_alerts(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    return catalog.location_alerts(scan_tables(spark, root), as_of)


def project_items(spark: SparkSession, root: str, project_ids: DataFrame | None = None) -> DataFrame:
    """Items of the listed projects; all projects when no list is given."""
    t = scan_tables(spark, root)
    ids = t.projects.select("id") if project_ids is None else project_ids
    return catalog.project_items(t, ids)


def shared_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return catalog.shared_descriptions(read_table(spark, root, "equipment"))


def shared_part_codes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.shared_part_codes(read_table(spark, root, "equipment"))


def user_list(spark: SparkSession, root: str, directory: bool = False) -> DataFrame:
    """Users by full name (binary order), then id; the directory keeps id and name only."""
    users = read_table(spark, root, "users")
    cols = ["id", "full_name"] if directory else ["id", "email", "full_name", "user_role"]
    return users.select(*cols).orderBy("full_name", "id")


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return user_list(spark, root, directory=True)


def ledger_history(spark: SparkSession, root: str) -> DataFrame:
    return history.ledger_history(scan_tables(spark, root))


def history_page(spark: SparkSession, root: str, viewer_id: int, viewer_role: str,
                 user_id: int | None = None, item_id: int | None = None,
                 search: str | None = None, action: str | None = None, page: int = 1,
                 limit: int = 50) -> DataFrame:
    return history.history_page(scan_tables(spark, root), viewer_id, viewer_role, user_id,
                                item_id, search, action, page, limit)


def loan_holdings(spark: SparkSession, root: str, user_ids: DataFrame | None = None) -> DataFrame:
    """Open loans of the listed users; everyone's when no list is given."""
    return history.loan_holdings(scan_tables(spark, root), user_ids)


def item_action_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.item_action_summary(read_table(spark, root, "item_transactions"))


def user_action_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_action_summary(scan_tables(spark, root))


def daily_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_action_counts(read_table(spark, root, "item_transactions"))


def transfer_pairs(spark: SparkSession, root: str) -> DataFrame:
    return activity.transfer_pairs(read_table(spark, root, "item_transactions"))


def top_active_items(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_active_items(scan_tables(spark, root))


def custody_balance(spark: SparkSession, root: str) -> DataFrame:
    return activity.custody_balance(scan_tables(spark, root))


def open_loan_aging(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    return activity.open_loan_aging(scan_tables(spark, root), as_of)


def project_custody(spark: SparkSession, root: str) -> DataFrame:
    return activity.project_custody(scan_tables(spark, root))


def calibration_schedule(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Alert dates and days until due for every item with a calibration lead time."""
    return catalog.calibration_schedule(scan_tables(spark, root), as_of)


def idle_items(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
               days: int = 180) -> DataFrame:
    """Items without custody activity in the last ``days`` days before ``as_of``."""
    return activity.idle_items(scan_tables(spark, root), as_of, days)
