"""Random command logs: stock never goes negative and custody units are conserved."""

import random

from custodia.operators import custody
from ledger_cases import command, commands, item_row, tables

ACTIONS = ["take", "borrow", "borrow", "return", "return", "breakdown", "transfer", "undo", "undo"]


def random_log(rng, items, per_item):
    log, seq, item_of = [], 0, {}
    for _ in range(per_item * len(items)):
        seq += 1
        item = rng.choice(items)
        action = rng.choice(ACTIONS)
        user = rng.choice([3, 4, 1])
        qty = rng.choice([None, 1, 2, 3])
        if action == "undo":
            earlier = [s for s, i in item_of.items() if i == item]
            if not earlier:
                action = "borrow"
            else:
                target = rng.choice(earlier)
                log.append(command(seq, user, "undo", item, None,
                                   tx_id=3 * (target - 1) + rng.choice([1, 1, 2, 3])))
                item_of[seq] = item
                continue
        extra = {"to_user_id": rng.choice([3, 4, 2])} if action == "transfer" else {}
        log.append(command(seq, user, action, item, qty, **extra))
        item_of[seq] = item
    return log


def test_conservation_and_no_negative_stock(spark):
    rng = random.Random(7)
    items = list(range(1, 7))
    start = {i: rng.choice([12, 20, 30]) for i in items}
    t = tables(spark, [item_row(i, start[i]) for i in items])
    log = random_log(rng, items, 35)
    res = custody.apply_commands(spark, t, commands(spark, log), base_id=0, legacy_fallback=False)
    outcomes = res.outcomes.collect()
    assert len(outcomes) == len(log)
    done = {c[4] for c, o in zip(sorted(log), sorted(outcomes, key=lambda o: o.seq)) if o.ok}
    assert done >= {"take", "borrow", "return", "breakdown", "transfer", "undo"}
    stock = {r.id: r.qty_available for r in res.items.collect()}
    held = {i: 0 for i in items}
    for r in res.ledger.collect():
        live = r.cancelled_at is None
        if r.action == "borrow" and r.status == "active" and live:
            held[r.item_id] += r.qty
        elif r.action in ("take", "breakdown") and live:
            held[r.item_id] += r.qty
    for i in items:
        assert stock[i] >= 0
        assert stock[i] + held[i] == start[i], (i, stock[i], held[i], start[i])
    for o in outcomes:
        if o.ok and o.qty_available is not None:
            assert o.qty_available >= 0


def test_results_do_not_depend_on_bucketing(spark):
    rng = random.Random(11)
    items = list(range(1, 5))
    t = tables(spark, [item_row(i, 6) for i in items])
    log = commands(spark, random_log(rng, items, 20))
    a = custody.apply_commands(spark, t, log, base_id=0, buckets=1).outcomes.collect()
    b = custody.apply_commands(spark, t, log, base_id=0, buckets=64).outcomes.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_seq_ranges_give_the_same_result(spark):
    rng = random.Random(19)
    items = [1, 2, 3]
    t = tables(spark, [item_row(i, 60, threshold=50) for i in items])
    # Undos name a row by its id only; their own item is missing, wrong or right.
    log = commands(spark, [c[:5] + (rng.choice([None, 1, 2, 9]),) + c[6:] if c[4] == "undo" else c
                           for c in random_log(rng, items, 60)])
    one = custody.apply_commands(spark, t, log, base_id=0)
    assert one.outcomes.where("tx_id IS NOT NULL AND ok").count() > 3
    ranged = custody.apply_in_ranges(spark, t, log, max_per_item=24)
    assert sorted(map(tuple, one.outcomes.collect())) == sorted(map(tuple, ranged.outcomes.collect()))
    assert sorted(map(tuple, one.ledger.collect())) == sorted(map(tuple, ranged.ledger.collect()))
    assert sorted(map(tuple, one.items.collect())) == sorted(map(tuple, ranged.items.collect()))
    assert sorted(map(tuple, one.alerts.collect())) == sorted(map(tuple, ranged.alerts.collect()))
    assert sorted(map(tuple, one.changes.collect())) == sorted(map(tuple, ranged.changes.collect()))
