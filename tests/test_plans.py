"""Plan shape: no row-at-a-time Python, no unpartitioned window over a table, filters pushed down."""

import re

import pytest

from custodia.plans import analytics, custody, imports, reports

JOBS = [reports.item_catalog, reports.ledger_history, reports.loan_holdings, reports.custody_balance,
        reports.item_action_summary, reports.user_action_summary, reports.daily_action_counts,
        reports.transfer_pairs, reports.top_active_items, reports.open_loan_aging,
        reports.project_custody, reports.location_alerts, reports.shared_descriptions,
        reports.idle_items, custody.open_loan_resolution, custody.request_authorization,
        imports.import_row_matching, imports.import_row_validation, imports.constraint_audit,
        analytics.distinct_borrowers_approx, analytics.loan_duration_quantiles_approx,
        analytics.stockout_forecast]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow\b", line) and "WindowGroupLimit" not in line:
            # A window must be partitioned, except over the few rows left by a top-k.
            partitioned = re.search(r"\], \[[^\]]+\], \[", line) is not None
            assert partitioned or job is reports.top_active_items, line


def test_page_is_a_top_k_over_a_pushed_filter(spark, sf001):
    from pyspark.sql import functions as F

    from custodia.operators import catalog
    from custodia.sources.tables import scan_tables

    t = scan_tables(spark, sf001)
    filtered = catalog.filter_items(catalog.with_flags(catalog._located(t, t.items)),
                                    low_stock_only=True)
    plan = physical(catalog.take_page(filtered, [F.col("description"), F.col("id")], 2, 50))
    assert "TakeOrderedAndProject" in plan
    assert "IsNotNull(qty_available)" in plan


def test_item_scans_read_only_needed_columns(spark, sf001):
    plan = physical(reports.location_counts(spark, sf001))
    scans = [line for line in plan.splitlines() if "equipment.parquet" in line or "ReadSchema" in line]
    assert not any("serial_number" in line for line in scans)
