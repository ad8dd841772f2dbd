"""Lineage, sketches and reports with tolerances, against exact answers."""

import math

from custodia.operators import estimates, lineage
from custodia.plans import analytics, reports
from ledger_cases import T0, ledger_row, tables
from oracle import assert_same, duckdb_rows


def test_lineage_with_loops_and_dangling_links(spark):
    rows = [ledger_row(id=i, item_id=1, user_id=3, action="borrow", created_at=T0, status="active",
                       qty=1, source_tx_id=s)
            for i, s in [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9)]]
    t = tables(spark, [], ledger=rows)
    got = {r.id: (r.root_id, r.depth) for r in lineage.lineage_roots(spark, t.ledger).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (None, None),
                   7: (None, None), 8: (None, None), 9: (None, None)}


def test_lineage_matches_recursive_sql(spark, odd):
    assert_same(analytics.loan_lineage_roots(spark, odd), analytics.LOAN_LINEAGE_ROOTS_SQL, odd)


def test_sketches_stay_within_tolerance(spark, sf01):
    got = {r.item_id: r.borrowers for r in analytics.distinct_borrowers_approx(spark, sf01).collect()}
    _, exact = duckdb_rows("SELECT item_id, count(DISTINCT user_id) FROM item_transactions "
                           "WHERE action = 'borrow' GROUP BY 1", sf01)
    assert len(got) == len(exact)
    for item, n in exact:
        assert abs(got[item] - n) <= (2 if n < 40 else 0.05 * n)
    durations = {}
    for r in estimates.loan_durations(spark.read.parquet(f"{sf01}/item_transactions.parquet")).collect():
        durations.setdefault(r.action, []).append(r.hours)
    for r in analytics.loan_duration_quantiles_approx(spark, sf01).collect():
        values = sorted(durations[r.action])
        assert r.loans == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(q * len(values))
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * len(values) <= want <= hi + 0.01 * len(values)


def test_forecast_ranks_fast_movers(spark, sf001):
    fc = analytics.stockout_forecast(spark, sf001)
    rows = fc.collect()
    assert all((r.days_left is None) == (r.daily_rate <= 0) for r in rows)
    assert all(r.at_risk == (r.days_left is not None and r.days_left <= 28) for r in rows)


def test_user_directory(spark, sf001):
    assert reports.user_directory(spark, sf001).columns == ["id", "full_name"]


def test_forecast_beats_no_change_on_held_out_weeks(spark, sf01):
    """Fit on history up to a cutoff, then compare predicted with actual outflow after it.

    The rate is a mean, so it is judged by squared error; demand per item is
    intermittent, so absolute error would favour always predicting zero.
    """
    from pyspark.sql import functions as F

    from custodia.sources.tables import scan_tables

    cutoff, horizon = "2025-12-01", 28
    t = scan_tables(spark, sf01)
    fc = estimates.stockout_forecast(t, as_of=cutoff, horizon_days=horizon)
    actual = (estimates.daily_outflow(t.ledger)
              .where((F.col("day") > F.lit(cutoff).cast("date"))
                     & (F.col("day") <= F.date_add(F.lit(cutoff).cast("date"), horizon)))
              .groupBy("item_id").agg(F.sum("net").alias("actual")))
    joined = (fc.select("item_id", (F.col("daily_rate") * horizon).alias("predicted"))
              .join(actual, "item_id", "left").fillna({"actual": 0}))
    err = joined.agg(F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("model"),
                     F.sqrt(F.avg(F.col("actual") ** 2)).alias("naive"),
                     F.corr("predicted", "actual").alias("corr")).first()
    assert err.model < err.naive and err.corr > 0.3
