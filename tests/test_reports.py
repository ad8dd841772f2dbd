import pytest

from custodia.plans import reports
from oracle import assert_same

CASES = [
    (reports.item_catalog, reports.ITEM_CATALOG_SQL),
    (reports.low_stock_page, reports.LOW_STOCK_PAGE_SQL),
    (reports.low_stock_count, reports.LOW_STOCK_COUNT_SQL),
    (reports.calibration_due_count, reports.CALIBRATION_DUE_COUNT_SQL),
    (reports.location_counts, reports.LOCATION_COUNTS_SQL),
    (reports.category_counts, reports.CATEGORY_COUNTS_SQL),
    (reports.project_summary, reports.PROJECT_SUMMARY_SQL),
    (reports.location_alerts, reports.LOCATION_ALERTS_SQL),
    (reports.project_items, reports.PROJECT_ITEMS_SQL),
    (reports.shared_descriptions, reports.SHARED_DESCRIPTIONS_SQL),
    (reports.shared_part_codes, reports.SHARED_PART_CODES_SQL),
    (reports.user_list, reports.USER_LIST_SQL),
    (reports.loan_holdings, reports.LOAN_HOLDINGS_SQL),
    (reports.item_action_summary, reports.ITEM_ACTION_SUMMARY_SQL),
    (reports.user_action_summary, reports.USER_ACTION_SUMMARY_SQL),
    (reports.daily_action_counts, reports.DAILY_ACTION_COUNTS_SQL),
    (reports.transfer_pairs, reports.TRANSFER_PAIRS_SQL),
    (reports.top_active_items, reports.TOP_ACTIVE_ITEMS_SQL),
    (reports.custody_balance, reports.CUSTODY_BALANCE_SQL),
    (reports.open_loan_aging, reports.OPEN_LOAN_AGING_SQL),
    (reports.project_custody, reports.PROJECT_CUSTODY_SQL),
    (reports.calibration_schedule, reports.CALIBRATION_SCHEDULE_SQL),
    (reports.idle_items, reports.IDLE_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, root)


def test_low_stock_page_has_expected_size(spark, sf001):
    df = reports.low_stock_page(spark, sf001)
    rows = df.collect()
    assert len(rows) <= 50
    assert len({r.total for r in rows}) <= 1


def test_page_past_the_end_is_empty(spark, sf001):
    assert reports.catalog_page(spark, sf001, page=10_000).count() == 0


def test_history_names_follow_the_references(spark, odd):
    rows = [r.asDict() for r in spark.read.parquet(f"{odd}/item_transactions.parquet").collect()]
    names = {r.id: r.full_name for r in spark.read.parquet(f"{odd}/users.parquet").collect()}
    items = {r.id for r in spark.read.parquet(f"{odd}/equipment.parquet").collect()}
    by_id = {r["id"]: r for r in rows}
    if len(by_id) < len(rows):
        rows = list(by_id.values())
    want = {}
    for r in rows:
        source = by_id.get(r["source_tx_id"]) or {}
        received = r["action"] == "borrow" and source.get("action") == "transfer" and source.get("to_user_id") == r["user_id"]
        if r["item_id"] in items and r["user_id"] in names:
            want[r["id"]] = (names.get(r["cancelled_by"]), names.get(r["to_user_id"]), names.get(source["user_id"]) if received else None)
    got = {r.id: (r.cancelled_by_name, r.to_user_name, r.from_user_name) for r in reports.ledger_history(spark, odd).collect()}
    assert got == want
