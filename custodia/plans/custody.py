"""Custody ledger jobs over a folder of stored tables and the command log.

Each ``*_batch`` job applies the commands of one kind from the log, in
``seq`` order, against the stored stock and ledger, writes the new state of the
item buckets that it touches (ledger and item tables) to a fresh folder under the
shared work folder, and returns one outcome row per distinct command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import custody, history, ledger_store
from custodia.sources.tables import read_table, scan_tables

COMMAND_VALIDATION_SQL = """SELECT DISTINCT seq,
  NOT (coalesce(action NOT IN ('take','borrow','return','breakdown','transfer','assign_to_project',
                               'release_from_project','undo')
    OR coalesce(qty, 1) < 1
    OR (action <> 'undo' AND item_id IS NULL)
    OR (action = 'undo' AND tx_id IS NULL)
    OR (action = 'transfer' AND (to_user_id IS NULL OR to_user_id < 1))
    OR (action = 'assign_to_project' AND (project_id IS NULL OR project_id < 1))
    OR (borrow_id IS NOT NULL AND borrow_id < 1), true)) AS ok,
  CASE WHEN coalesce(action NOT IN ('take','borrow','return','breakdown','transfer','assign_to_project',
                               'release_from_project','undo')
    OR coalesce(qty, 1) < 1
    OR (action <> 'undo' AND item_id IS NULL)
    OR (action = 'undo' AND tx_id IS NULL)
    OR (action = 'transfer' AND (to_user_id IS NULL OR to_user_id < 1))
    OR (action = 'assign_to_project' AND (project_id IS NULL OR project_id < 1))
    OR (borrow_id IS NOT NULL AND borrow_id < 1), true) THEN 'INVALID' END AS error,
  CAST(coalesce(qty, 1) AS INTEGER) AS qty
FROM commands"""

REQUEST_AUTHORIZATION_SQL = """SELECT DISTINCT c.seq, coalesce(c.role, u.user_role) AS effective_role,
  CASE WHEN c.action IN ('assign_to_project', 'release_from_project')
       THEN coalesce(coalesce(c.role, u.user_role) IN ('admin', 'manager'), false)
       ELSE true END AS allowed
FROM commands c LEFT JOIN users u ON u.id = c.user_id"""

OPEN_LOAN_RESOLUTION_SQL = """WITH req AS (
  SELECT DISTINCT seq, item_id, user_id, borrow_id FROM commands
  WHERE action IN ('return', 'breakdown', 'transfer') AND item_id IS NOT NULL),
loans AS (SELECT id, item_id, user_id, qty, created_at FROM item_transactions
  WHERE action = 'borrow' AND status = 'active' AND cancelled_at IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id, user_id
  ORDER BY created_at DESC, id DESC) AS rn FROM loans)
SELECT r.seq, l.id AS loan_id, l.qty AS loan_qty FROM req r
  LEFT JOIN loans l ON l.id = r.borrow_id AND l.item_id = r.item_id AND l.user_id = r.user_id
  WHERE r.borrow_id IS NOT NULL
UNION ALL
SELECT r.seq, l.id, l.qty FROM req r
  LEFT JOIN ranked l ON l.item_id = r.item_id AND l.user_id = r.user_id AND l.rn = 1
  WHERE r.borrow_id IS NULL"""


def command_validation(spark: SparkSession, root: str) -> DataFrame:
    """Shape check of every distinct command, with the quantity defaulted to 1."""
    cmds = custody.command_checks(read_table(spark, root, "commands").dropDuplicates(["seq"]))
    return cmds.select("seq", F.col("error").isNull().alias("ok"), "error", "qty")


def request_authorization(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct command marked allowed or forbidden by the actor's effective role."""
    cmds = read_table(spark, root, "commands").dropDuplicates(["seq"])
    with_role = custody.effective_role(cmds, read_table(spark, root, "users"))
    return with_role.select("seq", F.col("eff_role").alias("effective_role"),
                            custody.role_allowed(F.col("action"), F.col("eff_role"))
                            .alias("allowed"))


def open_loan_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The stored open loan each return, breakdown or transfer request would act on."""
    cmds = (read_table(spark, root, "commands").dropDuplicates(["seq"])
            .where(F.col("action").isin("return", "breakdown", "transfer")
                   & F.col("item_id").isNotNull()))
    return history.resolve_open_loans(read_table(spark, root, "item_transactions"),
                                      cmds.select("seq", "item_id", "user_id", "borrow_id"))


def _run(spark: SparkSession, root: str, commands: DataFrame, authorize: bool,
         legacy_fallback: bool = True, strict: bool = False) -> custody.CustodyResult:
    t = scan_tables(spark, root)
    return ledger_store.apply_to_touched(spark, t, commands, authorize=authorize,
                                         legacy_fallback=legacy_fallback, strict=strict)


def _of_action(spark: SparkSession, root: str, action: str) -> DataFrame:
    return read_table(spark, root, "commands").where(F.col("action") == action)


def _undos_of(spark: SparkSession, root: str, kinds: list[str]) -> DataFrame:
    """Undo commands whose row to undo is a stored ledger row of one of ``kinds``."""
    ledger = read_table(spark, root, "item_transactions")
    named = ledger.where(F.col("action").isin(kinds)).select(F.col("id").alias("tx_id"))
    return _of_action(spark, root, "undo").join(named, "tx_id", "left_semi")


_STOCK_OUT = ["seq", "ok", "error", "item_id", "qty", "qty_available", "transaction_id"]
_UNDO_OUT = ["seq", "ok", "error", "tx_id", "qty_available"]
_PROJECT_OUT = ["seq", "ok", "error", "item_id", "project_id"]


def take_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply take requests: stock falls permanently, one ledger row each."""
    return _run(spark, root, _of_action(spark, root, "take"), False).outcomes.select(*_STOCK_OUT)


def borrow_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply borrow requests: stock is lent to the actor as an open loan."""
    return _run(spark, root, _of_action(spark, root, "borrow"), False).outcomes.select(*_STOCK_OUT)


def return_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply returns against the actor's open loans, leaving remainders for partial returns."""
    out = _run(spark, root, _of_action(spark, root, "return"), False).outcomes
    return out.select(*_STOCK_OUT, "remainder")


def breakdown_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply breakdown reports against a loan when one is found, else against shelf stock."""
    out = _run(spark, root, _of_action(spark, root, "breakdown"), False).outcomes
    return out.select(*_STOCK_OUT, "source", "remainder")


def _stored_stock(spark: SparkSession, root: str, out: DataFrame) -> DataFrame:
    """Outcomes with the item's stored stock: transfers never change stock, so every
    row, refused or not, reports it."""
    stock = read_table(spark, root, "equipment").select(F.col("id").alias("item_id"),
                                                        F.col("qty_available").alias("_stock"))
    return out.join(stock, "item_id", "left").withColumn("qty_available", F.col("_stock"))


def transfer_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply transfers of part or all of an open loan to another user."""
    out = _run(spark, root, _of_action(spark, root, "transfer"), False).outcomes
    return _stored_stock(spark, root, out).select(*_STOCK_OUT, "remainder")


def undo_checkout_batch(spark: SparkSession, root: str) -> DataFrame:
    """Undo stored takes and borrows, returning their quantity to stock."""
    cmds = _undos_of(spark, root, ["take", "borrow"])
    return _run(spark, root, cmds, False).outcomes.select(*_UNDO_OUT)


def undo_return_batch(spark: SparkSession, root: str) -> DataFrame:
    """Undo stored returns: stock back out, the returned loan reopened."""
    cmds = _undos_of(spark, root, ["return"])
    return _run(spark, root, cmds, False).outcomes.select(*_UNDO_OUT)


def undo_breakdown_batch(spark: SparkSession, root: str) -> DataFrame:
    """Undo stored breakdown reports, reopening the broken loan or restoring shelf stock."""
    cmds = _undos_of(spark, root, ["breakdown"])
    return _run(spark, root, cmds, False).outcomes.select(*_UNDO_OUT)


def undo_transfer_batch(spark: SparkSession, root: str) -> DataFrame:
    """Undo stored transfers, voiding the received loan and remainder, reopening the original."""
    cmds = _undos_of(spark, root, ["transfer"])
    return _stored_stock(spark, root, _run(spark, root, cmds, False).outcomes).select(*_UNDO_OUT)


def project_assign_batch(spark: SparkSession, root: str) -> DataFrame:
    """Assign items to projects in request order, logging each assignment."""
    out = _run(spark, root, _of_action(spark, root, "assign_to_project"), False).outcomes
    return out.select(*_PROJECT_OUT)


def project_release_batch(spark: SparkSession, root: str) -> DataFrame:
    """Release items from their projects in request order, logging the project left."""
    out = _run(spark, root, _of_action(spark, root, "release_from_project"), False).outcomes
    return out.select(*_PROJECT_OUT)


def command_batch_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole mixed command log in order, with role rules, giving one outcome each."""
    return _run(spark, root, read_table(spark, root, "commands"), True, strict=True).outcomes


def followup_batch_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply the follow-up log on top of the first one; its undos may name commands of either."""
    t = scan_tables(spark, root)
    base_id = t.ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    store = ledger_store.create_store(spark, t)
    ledger_store.update_store(spark, store, t, read_table(spark, root, "commands"), base_id)
    later = custody.resolve_undone_commands(read_table(spark, root, "followup_commands"), base_id)
    second = ledger_store.update_store(spark, store, t, later, base_id)
    return second.outcomes


def stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock crossings while applying the whole command log: 'low' and 'recovered'."""
    return _run(spark, root, read_table(spark, root, "commands"), True, strict=True).alerts
