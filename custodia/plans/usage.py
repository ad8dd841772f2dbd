"""Jobs about the use of equipment: what became of loans, how busy items were, what to check, merge and service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import audit, loans, merging, service
from custodia.session import work_path
from custodia.sources.tables import read_table, table_path

_LOANS = """live AS (SELECT * FROM item_transactions WHERE cancelled_at IS NULL),
loans AS (SELECT b.*, (SELECT min(c.created_at) FROM live c WHERE c.source_tx_id = b.id
                       AND c.action IN ('return', 'breakdown', 'transfer')) AS closed_at
          FROM live b WHERE b.action = 'borrow')"""

LOAN_SETTLEMENT_SQL = """WITH RECURSIVE live AS (SELECT * FROM item_transactions WHERE cancelled_at IS NULL),
chain AS (SELECT id AS loan_id, id FROM live WHERE action = 'borrow' AND source_tx_id IS NULL
          UNION ALL SELECT c.loan_id, t.id FROM chain c JOIN live t ON t.source_tx_id = c.id),
sums AS (SELECT loan_id, coalesce(sum(qty) FILTER (action = 'return'), 0)::BIGINT AS returned,
           coalesce(sum(qty) FILTER (action = 'breakdown'), 0)::BIGINT AS broken,
           coalesce(sum(qty) FILTER (action = 'borrow' AND status = 'active'), 0)::BIGINT AS still_out,
           count(DISTINCT user_id) FILTER (action = 'borrow' AND status = 'active') AS holders,
           count(*) FILTER (action = 'transfer') AS transfers, max(created_at) AS last_event
         FROM chain JOIN live USING (id) GROUP BY loan_id)
SELECT loan_id, item_id, user_id, qty AS lent, returned, broken, still_out, holders, transfers, last_event,
  returned + broken + still_out = qty AS balanced
FROM sums JOIN live ON id = loan_id"""

ITEM_UTILIZATION_SQL = f"""WITH {_LOANS},
spans AS (SELECT item_id, qty, created_at AS s, least(coalesce(closed_at, TIMESTAMP '2026-03-01'), TIMESTAMP '2026-03-01') AS e
          FROM loans WHERE closed_at IS NOT NULL OR status = 'active'),
parts AS (SELECT item_id, qty, greatest(s, m) AS s, least(e, m + INTERVAL 1 MONTH) AS e, m::DATE AS month
          FROM spans, generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-02-01', INTERVAL 1 MONTH) g(m)
          WHERE s < e AND s < m + INTERVAL 1 MONTH AND e > m),
levels AS (SELECT a.item_id, a.month, a.s, sum(b.qty) AS out
           FROM (SELECT DISTINCT item_id, month, s FROM parts) a
           JOIN parts b ON b.item_id = a.item_id AND b.month = a.month AND b.s <= a.s AND b.e > a.s GROUP BY ALL)
SELECT item_id, month, count(*) AS loans, sum(qty * epoch_us(e - s)::HUGEINT)::DOUBLE / 86400e6 AS unit_days,
  (SELECT max(out) FROM levels l WHERE l.item_id = p.item_id AND l.month = p.month)::BIGINT AS peak_units
FROM parts p GROUP BY item_id, month"""

PROJECT_EQUIPMENT_PERIODS_SQL = """WITH live AS (SELECT * FROM item_transactions WHERE cancelled_at IS NULL),
moves AS (SELECT *, lead(created_at) OVER w AS ended_at, lead(action) OVER w AS next_action FROM live
          WHERE action IN ('assign_to_project', 'release_from_project') WINDOW w AS (PARTITION BY item_id ORDER BY created_at, id))
SELECT id, item_id, project_id, created_at AS assigned_at, ended_at,
  CASE next_action WHEN 'release_from_project' THEN 'release' WHEN 'assign_to_project' THEN 'reassign' END AS ended_by,
  (SELECT count(*) FROM live c WHERE c.item_id = m.item_id AND (c.action = 'take' OR (c.action = 'borrow' AND c.source_tx_id IS NULL))
     AND c.created_at >= m.created_at AND (m.ended_at IS NULL OR c.created_at < m.ended_at)) AS checkouts
FROM moves m WHERE action = 'assign_to_project'"""

OVERDUE_EQUIPMENT_USE_SQL = f"""WITH {_LOANS},
days AS (SELECT l.id, item_id, user_id, qty, maintenance_next, greatest(created_at::DATE, maintenance_next + 1) AS s,
           least(coalesce(closed_at::DATE, DATE '2026-02-28'), DATE '2026-02-28') AS e
         FROM (SELECT id, item_id, user_id, qty, created_at, closed_at FROM loans WHERE closed_at IS NOT NULL OR status = 'active') l
         JOIN (SELECT id AS i, maintenance_next FROM equipment WHERE maintenance_next IS NOT NULL) ON i = item_id)
SELECT id, item_id, user_id, qty, maintenance_next, (e - s + 1)::INTEGER AS overdue_days FROM days WHERE s <= e"""

BREAKDOWN_LAST_USE_SQL = """WITH live AS (SELECT * FROM item_transactions WHERE cancelled_at IS NULL),
found AS (SELECT b.*, (SELECT r.id FROM live r WHERE r.action = 'return' AND r.item_id = b.item_id AND r.created_at <= b.created_at
                       ORDER BY r.created_at DESC, r.id DESC LIMIT 1) AS return_id
          FROM live b WHERE action = 'breakdown' AND source_tx_id IS NULL)
SELECT f.id, f.item_id, f.user_id AS reported_by, f.created_at AS reported_at, return_id, r.user_id AS last_user_id,
  r.created_at AS returned_at, l.created_at AS borrowed_at
FROM found f LEFT JOIN live r ON r.id = return_id LEFT JOIN live l ON l.id = r.source_tx_id AND l.action = 'borrow'"""

CUSTODY_AUDIT_SQL = """WITH live AS (SELECT * FROM item_transactions WHERE cancelled_at IS NULL),
closing AS (SELECT * FROM live WHERE action IN ('return', 'breakdown', 'transfer') AND source_tx_id IS NOT NULL),
good AS (SELECT c.*, l.status AS loan_status, l.qty AS loan_qty FROM closing c JOIN live l
         ON l.id = c.source_tx_id AND l.action = 'borrow' AND l.item_id = c.item_id AND l.user_id = c.user_id)
SELECT id, item_id, 'link' AS rule FROM closing WHERE id NOT IN (SELECT id FROM good)
UNION ALL SELECT id, item_id, 'link' FROM live b WHERE action = 'borrow' AND source_tx_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM live s WHERE s.id = b.source_tx_id AND s.item_id = b.item_id AND s.action IN ('return', 'breakdown', 'transfer'))
UNION ALL SELECT id, item_id, 'status' FROM good
  WHERE loan_status <> CASE action WHEN 'return' THEN 'returned' WHEN 'breakdown' THEN 'broken' ELSE 'transferred' END
UNION ALL SELECT id, item_id, 'twice' FROM good WHERE source_tx_id IN (SELECT source_tx_id FROM closing GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT id, item_id, 'quantity' FROM good g WHERE loan_qty <> CASE action WHEN 'transfer' THEN 0 ELSE qty END
  + (SELECT coalesce(sum(qty), 0) FROM live b WHERE b.action = 'borrow' AND b.source_tx_id = g.id)
UNION ALL SELECT id, item_id, 'unclosed' FROM live WHERE action = 'borrow' AND status <> 'active' AND id NOT IN (SELECT source_tx_id FROM closing)
UNION ALL SELECT t.id, t.item_id, 'time' FROM live t JOIN live s ON s.id = t.source_tx_id WHERE t.created_at < s.created_at"""

DUPLICATE_ITEM_MERGE_SQL = """WITH named AS (
  SELECT *, regexp_replace(description, '^[\\t-\\r\\p{Z}\\x{FEFF}]+|[\\t-\\r\\p{Z}\\x{FEFF}]+$', '', 'g') AS name FROM equipment),
merged AS (SELECT location_id, name, min(id) AS id, count(*) - 1 AS removed, sum(qty_found)::BIGINT AS qty_found, sum(qty_needed)::BIGINT AS qty_needed,
             sum(qty_available)::BIGINT AS qty_available, list(id) AS ids
           FROM named WHERE name <> '' GROUP BY location_id, name
           HAVING count(*) > 1 AND count(DISTINCT part_id) <= 1 AND count(DISTINCT serial_number) <= 1)
SELECT id, removed, qty_found, qty_needed, qty_available,
  (SELECT count(*) FROM item_transactions t JOIN (SELECT m.id AS kept, unnest(m.ids) AS old FROM merged m) x ON x.old = t.item_id
   WHERE x.kept = merged.id) AS ledger_rows
FROM merged"""

SERVICE_PLAN_SQL = """WITH due AS (SELECT *, maintenance_next < DATE '2026-02-28' AS late, greatest(maintenance_next, DATE '2026-02-28') AS s
             FROM equipment WHERE maintenance_next IS NOT NULL),
visits AS (SELECT service_provider, location_id, late AND k = 0 AS late,
             date_trunc('month', s) + to_months((k * coalesce(maintenance_freq_months, 0))::INTEGER) AS month
           FROM due, range(12) r(k) WHERE k = 0 OR maintenance_freq_months > 0)
SELECT service_provider, month::DATE AS month, count(*) AS services, count(*) FILTER (late) AS overdue, count(DISTINCT location_id) AS locations
FROM visits WHERE month < DATE '2027-02-01' GROUP BY 1, 2"""


def loan_settlement(spark: SparkSession, root: str) -> DataFrame:
    """For every checkout, where the lent units ended up, and whether they add up."""
    return loans.loan_settlement(spark, read_table(spark, root, "item_transactions"))


def item_utilization(spark: SparkSession, root: str, until: dt.datetime | None = None) -> DataFrame:
    """How much of each item was out on loan, month by month, and the most units out at once."""
    return loans.item_utilization(read_table(spark, root, "item_transactions"), until)


def project_equipment_periods(spark: SparkSession, root: str) -> DataFrame:
    """Which equipment each project had, from when to when, and how often it was checked out meanwhile."""
    return loans.project_periods(read_table(spark, root, "item_transactions"))


def overdue_equipment_use(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Loans during which the equipment was past its maintenance date, so that measurements can be checked again."""
    return loans.overdue_use(read_table(spark, root, "item_transactions"), read_table(spark, root, "equipment"), as_of)


def breakdown_last_use(spark: SparkSession, root: str) -> DataFrame:
    """Who had used equipment last that was found broken on the shelf, and when it came back."""
    return loans.breakdown_last_use(read_table(spark, root, "item_transactions"))


def custody_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows that contradict each other, with the rule that each breaks."""
    return audit.contradictions(read_table(spark, root, "item_transactions"))


def duplicate_item_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges items entered twice; writes the new equipment and ledger, and replaced_items with the old and new ids, to ``out``."""
    out = out or work_path(spark, "duplicate_item_merge")
    result = merging.merge_duplicates(read_table(spark, root, "equipment"), read_table(spark, root, "item_transactions"))
    for name, table in (("equipment", result.items), ("item_transactions", result.ledger), ("replaced_items", result.replaced)):
        table.write.mode("errorifexists").parquet(table_path(out, name))
    return result.merged


def service_plan(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Calibration and maintenance work of the coming twelve months per service provider."""
    return service.service_plan(read_table(spark, root, "equipment"), as_of)
