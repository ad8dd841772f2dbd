"""Two logs applied one after the other against the rules applied one command at a time."""

from collections import Counter

from custodia.operators import custody
from custodia.plans import custody as jobs
from custodia.sources.tables import read_table
from ledger_cases import command, commands, item_row, tables
from ledger_model import Model


def test_followups_equal_the_rules_one_by_one(spark, odd):
    rows = lambda name: [r.asDict() for r in read_table(spark, odd, name).collect()]
    model = Model({r["id"]: r for r in rows("equipment")}, {r["id"]: r for r in rows("item_transactions")},
                  {r["id"]: r["user_role"] for r in rows("users")}, {r["id"]: r["status"] for r in rows("projects")})
    for c in sorted({r["seq"]: r for r in rows("commands")}.values(), key=lambda r: r["seq"]):
        model.run(c)
    want, named = {}, 0
    for c in sorted(rows("followup_commands"), key=lambda r: r["seq"]):
        if c["action"] == "undo" and c["tx_id"] is None and c["undo_seq"] is not None:
            c["tx_id"] = model.base + 3 * (c["undo_seq"] - 1) + 1
            named += 1
        want[c["seq"]] = model.run(c)
    got = {r.seq: (r.ok, r.error, r.transaction_id) for r in jobs.followup_batch_apply(spark, odd).collect()}
    different = {s: (got.get(s), w) for s, w in want.items() if got.get(s) != w}
    assert not different, (len(different), list(different.items())[:5])
    assert len(got) == len(want) and named > 50
    assert len(Counter(error for _, error, _ in want.values())) > 6


def test_undo_names_a_command_an_undo_and_nothing(spark):
    t = tables(spark, [item_row(1, 5), item_row(2, 5)])
    log = commands(spark, [command(1, 3, "borrow", 1, 2), command(2, 3, "take", 1, 9), command(3, 3, "undo", 2), command(4, 3, "undo"),
                           command(5, 3, "undo"), command(6, 3, "undo"), command(7, 3, "undo", 1)])
    names = spark.createDataFrame([(3, 1), (4, 1), (5, 3), (6, 2), (7, 99)], "seq long, undo_seq long")
    resolved = custody.resolve_undone_commands(log.join(names, "seq", "left"), 0)
    got = {r.seq: (r.ok, r.error) for r in custody.apply_commands(spark, t, resolved, base_id=0).outcomes.collect()}
    assert got == {1: (True, None), 2: (False, "INSUFFICIENT_STOCK"), 3: (True, None), 4: (False, "ALREADY_UNDONE"),
                   5: (False, "NOT_FOUND"), 6: (False, "NOT_FOUND"), 7: (False, "NOT_FOUND")}
