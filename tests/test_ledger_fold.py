"""Carrying out an item's commands while they stream by."""

import pyarrow as pa

from custodia import schemas
from custodia.operators import custody, ledger_fold
from ledger_cases import T0, command, commands, item_row, ledger_row, tables


def _batch(kind, rows):
    """Input rows (seq, then the kind's values by name) of item 1."""
    arrow = {schemas.STR: pa.string(), schemas.LONG: pa.int64(), schemas.INT: pa.int32(), schemas.BOOL: pa.bool_(),
             schemas.TS: pa.timestamp("us")}
    columns = {"item_key": pa.array([1] * len(rows)), "kind": pa.array([list(ledger_fold.KINDS).index(kind)] * len(rows)),
               "seq": pa.array([seq for seq, _ in rows], pa.int64())}
    for name, fields in ledger_fold.KINDS.items():
        struct = pa.struct([(f.name, arrow[f.dataType]) for f in fields])
        columns[name] = pa.array([values if name == kind else None for _, values in rows], struct)
    return pa.RecordBatch.from_pydict(columns)


def test_outcomes_of_a_busy_item_come_before_its_last_command():
    read = []

    def given():
        yield _batch("item", [(None, {"qty_available": 10**6, "low_stock_threshold": 0})])
        for start in range(1, 100_001, 10_000):
            read.append(start)
            yield _batch("command", [(seq, {"item_id": 1, "ts": seq, "user_id": 3, "action": "take", "qty": 1})
                                     for seq in range(start, start + 10_000)])

    results = ledger_fold.make_fold(0)(given())
    first = next(results)
    assert first.num_rows == 10_000 and len(read) == 1
    assert first.num_rows + sum(b.num_rows for b in results) == 200_001


def test_undos_without_an_item_do_not_count_as_one_busy_item(spark, monkeypatch):
    t = tables(spark, [item_row(i, 5) for i in range(1, 5)])
    log = commands(spark, [command(i, 3, "take", i, 1) for i in range(1, 5)]
                   + [command(4 + i, 3, "undo", None, tx_id=3 * (i - 1) + 1) for i in range(1, 5)])
    passes, apply = [], custody.apply_commands
    monkeypatch.setattr(custody, "apply_commands", lambda *a, **k: passes.append(1) or apply(*a, **k))
    result = custody.apply_in_ranges(spark, t, log, max_per_item=2, base_id=0)
    assert len(passes) == 1
    assert result.outcomes.where("ok").count() == 8


def test_undoing_checkouts_reads_only_the_rows_they_name(spark):
    rows = [(1, "take", "active", None), (2, "borrow", "active", None), (3, "borrow", "returned", None),
            (4, "return", "returned", 3), (5, "borrow", "active", None), (6, "return", "returned", None)]
    t = tables(spark, [item_row(1, 5)], [ledger_row(id=i, item_id=1, user_id=3, action=action, created_at=T0, status=status,
                                                    qty=1, source_tx_id=source) for i, action, status, source in rows])

    def read(*undone):
        log = commands(spark, [command(seq, 3, "undo", tx_id=i) for seq, i in enumerate(undone, 1)])
        return sorted(r.id for r in custody._slice(t, custody._prepared(t, log, True, 6)).collect())

    assert read(1, 2, 3) == [1, 2, 3]
    assert read(4) == [3, 4]
    assert read(6) == [3, 6]
