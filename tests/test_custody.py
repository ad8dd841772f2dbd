from custodia.operators import custody
from ledger_cases import command, commands, item_row, ledger_row, tables, T0


def outcomes_by_seq(result):
    return {r.seq: r for r in result.outcomes.collect()}


def ledger_by_id(result):
    return {r.id: r for r in result.ledger.collect()}


def test_scenario_of_linked_actions_and_undos(spark):
    t = tables(spark, [item_row(1, 5)])
    cmds = commands(spark, [
        command(1, 3, "borrow", 1, 4),
        command(2, 2, "take", 1, 2),
        command(3, 3, "return", 1, 1),
        command(4, 3, "transfer", 1, 2, to_user_id=2),
        command(5, 2, "breakdown", 1, 1),
        command(6, 3, "undo", 1, tx_id=10),
        command(7, 2, "undo", 1, tx_id=13),
        command(8, 3, "undo", 1, tx_id=10),
        command(9, 3, "undo", 1, tx_id=8),
        command(10, 3, "undo", 1, tx_id=7),
        command(11, 3, "undo", 1, tx_id=1),
    ])
    res = custody.apply_commands(spark, t, cmds, base_id=0)
    out = outcomes_by_seq(res)
    assert out[1].ok and out[1].transaction_id == 1 and out[1].qty_available == 1
    assert out[2].error == "INSUFFICIENT_STOCK"
    assert out[3].ok and out[3].transaction_id == 7 and out[3].remainder == 3
    assert out[3].qty_available == 2
    assert out[4].ok and out[4].transaction_id == 10 and out[4].remainder == 1
    assert out[5].ok and out[5].source == "borrow" and out[5].remainder == 1
    assert out[6].error == "CHILD_MOVED"
    assert out[7].ok
    assert out[8].ok
    assert out[9].error == "DERIVED_LOAN"
    assert out[10].ok and out[10].qty_available == 1
    assert out[11].ok and out[11].qty_available == 5
    rows = ledger_by_id(res)
    assert rows[1].status == "active" and rows[1].cancelled_at is not None
    assert rows[7].cancelled_at is not None and rows[8].cancelled_at is not None
    assert rows[8].status == "active"
    assert all(rows[i].cancelled_at is not None for i in (10, 11, 12, 13, 14))
    assert rows[11].status == "active" and rows[11].user_id == 2
    assert rows[12].qty == 1 and rows[12].user_id == 3
    assert res.items.where("id = 1").first().qty_available == 5


def test_refused_borrow_consumes_nothing(spark):
    t = tables(spark, [item_row(1, 5)])
    cmds = commands(spark, [command(1, 3, "borrow", 1, 4), command(2, 3, "borrow", 1, 3),
                            command(3, 3, "borrow", 1, 1), command(4, 3, "borrow", 99, 1),
                            command(5, 3, "borrow", 1, 0)])
    out = outcomes_by_seq(custody.apply_commands(spark, t, cmds))
    assert [out[s].ok for s in (1, 2, 3)] == [True, False, True]
    assert out[2].error == "INSUFFICIENT_STOCK" and out[3].qty_available == 0
    assert out[4].error == "NOT_FOUND" and out[5].error == "INVALID"


def test_stored_loans_and_guards(spark):
    old = T0.replace(year=2025)
    ledger = [
        ledger_row(id=100, item_id=1, user_id=3, action="borrow", created_at=old, status="active", qty=3),
        ledger_row(id=101, item_id=1, user_id=3, action="borrow", created_at=old.replace(month=4),
                   status="active", qty=5),
        ledger_row(id=102, item_id=1, user_id=4, action="take", created_at=old, status="active", qty=2),
    ]
    t = tables(spark, [item_row(1, 10)], ledger)
    cmds = commands(spark, [
        command(1, 3, "return", 1, 10),             # newest loan is 101 (qty 5)
        command(2, 3, "return", 1, 2),              # partial return of 101
        command(3, 3, "return", 1, 3, borrow_id=100),
        command(4, 3, "undo", None, tx_id=102),      # not the actor's row
        command(5, 1, "undo", None, tx_id=102),      # admins may
        command(6, 1, "undo", None, tx_id=102),
        command(7, 3, "transfer", 1, 1, to_user_id=3),
        command(8, 3, "transfer", 1, 1, to_user_id=999),
        command(9, 3, "return", 1, 1, borrow_id=100),
    ])
    out = outcomes_by_seq(custody.apply_commands(spark, t, cmds))
    assert out[1].error == "EXCEEDS_LOAN"
    assert out[2].ok and out[2].remainder == 3 and out[2].qty_available == 12
    assert out[3].ok and out[3].remainder is None and out[3].qty_available == 15
    assert out[4].error == "FORBIDDEN"
    assert out[5].ok and out[5].qty_available == 17
    assert out[6].error == "ALREADY_UNDONE"
    assert out[7].error == "SELF_TRANSFER" and out[8].error == "NOT_FOUND"
    assert out[9].error == "NO_LOAN"


def test_projects_and_roles(spark):
    projects = [(1, "Alpha", "active", 1), (2, "Beta", "completed", 1)]
    t = tables(spark, [item_row(1, 5), item_row(2, 5, project_id=1)], projects=projects)
    cmds = commands(spark, [
        command(1, 2, "assign_to_project", 1, project_id=1),
        command(2, 2, "assign_to_project", 1, project_id=1),
        command(3, 2, "assign_to_project", 1, project_id=2),
        command(4, 2, "assign_to_project", 1, project_id=7),
        command(5, 3, "release_from_project", 2),
        command(6, 2, "release_from_project", 2),
        command(7, 2, "release_from_project", 2),
        command(8, 3, "release_from_project", 2, role="manager"),
    ])
    res = custody.apply_commands(spark, t, cmds)
    out = outcomes_by_seq(res)
    assert out[1].ok and out[1].project_id == 1
    assert out[2].error == "ALREADY_ASSIGNED"
    assert out[3].error == "PROJECT_COMPLETED" and out[4].error == "NOT_FOUND"
    assert out[5].error == "FORBIDDEN"
    assert out[6].ok and out[6].project_id == 1
    assert out[7].error == "NOT_ASSIGNED" and out[8].error == "NOT_ASSIGNED"
    items = {r.id: r for r in res.items.collect()}
    assert items[1].project_id == 1 and items[2].project_id is None


def test_shelf_breakdown_and_its_undo(spark):
    t = tables(spark, [item_row(1, 4)])
    cmds = commands(spark, [
        command(1, 3, "breakdown", 1, 2),
        command(2, 3, "undo", 1, tx_id=1),
        command(3, 3, "breakdown", 1, 9),
    ])
    out = outcomes_by_seq(custody.apply_commands(spark, t, cmds, base_id=0))
    assert out[1].ok and out[1].source == "stock" and out[1].qty_available == 2
    assert out[2].ok and out[2].qty_available == 4
    assert out[3].error == "INSUFFICIENT_STOCK"


def test_requests_without_an_item_fail_by_their_own_checks(spark, odd):
    from custodia.plans import custody as jobs

    commands = {r.seq: r for r in spark.read.parquet(f"{odd}/commands.parquet").where("item_id is null").collect()}
    users = {r.id for r in spark.read.parquet(f"{odd}/users.parquet").collect()}
    status = {r.id: r.status for r in spark.read.parquet(f"{odd}/projects.parquet").collect()}

    def expected(r):
        if r.qty is not None and r.qty < 1 and r.action != "assign_to_project":
            return "INVALID"
        if r.action == "return":
            return "NO_LOAN"
        if r.action == "transfer":
            return ("INVALID" if r.to_user_id is None else "SELF_TRANSFER" if r.to_user_id == r.user_id
                    else "NO_LOAN" if r.to_user_id in users else "NOT_FOUND")
        return "PROJECT_COMPLETED" if status.get(r.project_id) == "completed" else "NOT_FOUND"

    for job in (jobs.return_batch, jobs.transfer_batch, jobs.project_assign_batch):
        found = [r for r in job(spark, odd).collect() if r.item_id is None]
        assert found and all(r.error == expected(commands[r.seq]) for r in found), job.__name__
