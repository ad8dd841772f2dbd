"""The constraint audit on made-up tables that break rules on purpose."""

from custodia.operators import audit
from ledger_cases import T0, item_row, ledger_row, tables


def test_audit_lists_every_broken_rule(spark):
    t = tables(spark, [item_row(1, 1, location_id=9), item_row(1, 2), item_row(2, 1)],
               ledger=[ledger_row(id=5, item_id=7, user_id=99, action="lend", created_at=T0,
                                  status="active", qty=1, cancelled_by=98, to_user_id=3,
                                  source_tx_id=5),
                       ledger_row(id=6, item_id=2, user_id=3, action="take", created_at=None,
                                  status="gone", qty=1, source_tx_id=40)])
    got = sorted((r.table_name, r.rule, r.column_name, r.row_id)
                 for r in audit.constraint_violations(t).collect())
    assert got == sorted([
        ("equipment", "fk", "location_id", 1),
        ("equipment", "pk", "id", 1), ("equipment", "pk", "id", 1),
        ("item_transactions", "enum", "action", 5),
        ("item_transactions", "fk", "cancelled_by", 5),
        ("item_transactions", "fk", "item_id", 5),
        ("item_transactions", "fk", "user_id", 5),
        ("item_transactions", "not_null", "created_at", 6),
        ("item_transactions", "enum", "status", 6),
        ("item_transactions", "fk", "source_tx_id", 6),
    ])


def test_audit_splits_shuffles_by_the_size_of_the_ledger(spark, one_row_tasks, capsys):
    rows = [ledger_row(id=i, item_id=1, user_id=3, action="take", created_at=T0, status="active", qty=1) for i in range(23)]
    audit.constraint_violations(tables(spark, [item_row(1, 1)], ledger=rows)).explain()
    assert ", 23), ENSURE_REQUIREMENTS" in capsys.readouterr().out
