"""Reports on the use of equipment against plain SQL, and on rows made for single rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custodia.operators import audit, loans, sequences
from custodia.plans import usage
from ledger_cases import T0, ledger_row, tables
from oracle import assert_same

CASES = [
    (usage.loan_settlement, usage.LOAN_SETTLEMENT_SQL), (usage.item_utilization, usage.ITEM_UTILIZATION_SQL),
    (usage.project_equipment_periods, usage.PROJECT_EQUIPMENT_PERIODS_SQL), (usage.overdue_equipment_use, usage.OVERDUE_EQUIPMENT_USE_SQL),
    (usage.breakdown_last_use, usage.BREAKDOWN_LAST_USE_SQL), (usage.custody_audit, usage.CUSTODY_AUDIT_SQL),
    (usage.duplicate_item_merge, usage.DUPLICATE_ITEM_MERGE_SQL), (usage.service_plan, usage.SERVICE_PLAN_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    # The smallest tables hold no duplicates and no contradictions.
    assert assert_same(job(spark, root), sql, root) > 0 or folder == "sf001"


def ledger(spark, rows):
    return tables(spark, [], ledger=[ledger_row(item_id=1, **row) for row in rows]).ledger


def test_settlement_leaves_out_undone_branches(spark):
    rows = [dict(id=1, user_id=5, action="borrow", created_at=T0, status="returned", qty=5),
            dict(id=2, user_id=5, action="return", created_at=T0, status="returned", qty=2, source_tx_id=1),
            dict(id=3, user_id=5, action="borrow", created_at=T0, status="transferred", qty=3, source_tx_id=2),
            dict(id=4, user_id=5, action="transfer", created_at=T0, status="transferred", qty=3, source_tx_id=3),
            dict(id=5, user_id=6, action="borrow", created_at=T0, status="broken", qty=3, source_tx_id=4),
            dict(id=6, user_id=6, action="breakdown", created_at=T0, status="broken", qty=1, source_tx_id=5),
            dict(id=7, user_id=6, action="borrow", created_at=T0, status="active", qty=2, source_tx_id=6),
            dict(id=8, user_id=6, action="return", created_at=T0, status="returned", qty=3, source_tx_id=5, cancelled_at=T0),
            dict(id=9, user_id=6, action="borrow", created_at=T0, status="active", qty=9, source_tx_id=8)]
    got = loans.loan_settlement(spark, ledger(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 5, 5, 2, 1, 2, 1, 1, T0, True)]


def test_busy_item_is_spread_over_its_days(spark, odd):
    """No task orders all rows of an item: windows run within days, or over one row for each day."""
    history = spark.read.parquet(f"{odd}/item_transactions.parquet")
    rows = history.where("action = 'take'").select("id", "item_id", "created_at")
    marks = history.where("action = 'return'").select("id", "item_id", "created_at", "qty")
    one_key = lambda df: df.withColumn("item_id", F.lit(1))
    got = {r.id: r.latest and r.latest.id for r in sequences.with_latest(one_key(rows), one_key(marks), "item_id").collect()}
    times = sorted((r.created_at, r.id) for r in marks.collect())
    for row in rows.collect():
        assert got[row.id] == max((m for m in times if m[0] <= row.created_at), default=(None, None))[1]
    order = [r.id for r in marks.orderBy("created_at", "id").collect()]
    following = {r.id: r.next and r.next.id for r in sequences.with_next(one_key(marks), "item_id").collect()}
    assert following == dict(zip(order, order[1:] + [None]))


def test_rules_of_the_custody_audit(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [dict(id=1, user_id=5, action="borrow", created_at=later, status="returned", qty=5),
            dict(id=2, user_id=5, action="return", created_at=T0, status="returned", qty=4, source_tx_id=1),
            dict(id=3, user_id=5, action="breakdown", created_at=later, status="broken", qty=5, source_tx_id=1),
            dict(id=4, user_id=7, action="return", created_at=later, status="returned", qty=1, source_tx_id=99),
            dict(id=5, user_id=5, action="borrow", created_at=later, status="active", qty=1, source_tx_id=1),
            dict(id=6, user_id=5, action="borrow", created_at=later, status="broken", qty=1)]
    got = sorted((r.id, r.rule) for r in audit.contradictions(ledger(spark, rows)).collect())
    assert got == [(2, "quantity"), (2, "time"), (2, "twice"), (3, "status"), (3, "twice"), (4, "link"), (5, "link"), (6, "unclosed")]


def test_merge_keeps_all_stock_and_history_and_is_done_once(spark, odd, scratch_dir):
    out = f"{scratch_dir}/merged"
    merged = usage.duplicate_item_merge(spark, odd, out).collect()
    old, new = (spark.read.parquet(f"{p}/equipment.parquet") for p in (odd, out))
    replaced = {r.id: r.replaced_by for r in spark.read.parquet(f"{out}/replaced_items.parquet").collect()}
    assert len(replaced) == sum(r.removed for r in merged) == old.count() - new.count() > 0
    stock = lambda df: tuple(df.agg(*(F.sum(c) for c in ("qty_found", "qty_needed", "qty_available"))).first())
    assert stock(old) == stock(new) and new.schema == old.select(*new.columns).schema
    items = lambda p: {r.id: r.item_id for r in spark.read.parquet(f"{p}/item_transactions.parquet").select("id", "item_id").collect()}
    assert items(out) == {i: replaced.get(item, item) for i, item in items(odd).items()}
    assert usage.duplicate_item_merge(spark, out).count() == 0


@pytest.mark.parametrize("job", [lambda spark, rows: loans.item_utilization(rows), loans.loan_settlement], ids=["utilization", "settlement"])
def test_shuffles_are_split_by_the_size_of_the_ledger(spark, one_row_tasks, capsys, job):
    rows = [dict(id=i, user_id=5, action="borrow", created_at=T0, status="active", qty=1) for i in range(23)]
    job(spark, ledger(spark, rows)).explain()
    assert ", 23), ENSURE_REQUIREMENTS" in capsys.readouterr().out
