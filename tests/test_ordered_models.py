"""Order-dependent jobs against plain sequential Python models, on random made-up inputs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from custodia import schemas
from custodia.operators import identity, imports
from custodia.operators.upload_matching import match_in_order
from ledger_cases import item_row, tables
from test_identity import CLIENT, claims, python_sync


def test_identity_sync_matches_sequential_model(spark):
    rng = random.Random(5)
    subs = [f"sub-{i}" for i in range(6)]
    emails = [f"p{i}@example.com" for i in range(6)]
    rows = []
    for seq in range(1, 61):
        rows.append({"seq": seq, "sub": rng.choice(subs), "client_id": CLIENT,
                     "email": rng.choice(emails + [None])})
    t = tables(spark, [])
    stored = spark.createDataFrame([
        (1, "p0@example.com", "P0", "employee", "sub-1"),
        (2, "p1@example.com", "P1", "manager", None),
        (3, "p2@example.com", "P2", "admin", "sub-9"),
    ], schemas.USERS)
    t = t.replace(users=stored)
    outcomes, users = identity.sync_identities(spark, t, claims(spark, rows), CLIENT)
    got = {r.seq: (r.outcome, r.user_id) for r in outcomes.collect()}
    want = python_sync([{"id": r.id, "email": r.email, "sub": r.external_sub}
                        for r in stored.collect()], rows)
    assert got == want


def python_upsert(items, rows):
    """Sequential model of the upsert's matching: returns row -> (outcome, item)."""
    state = {i: (code, desc) for i, code, desc in items}
    out = {}
    for r in rows:
        code, desc = r["code"], r["desc"]
        by_code = sorted(i for i, (c, _) in state.items() if code is not None and c == code)
        if by_code:
            hit = by_code[0]
        else:
            hits = [i for i, (_, d) in state.items() if d == desc]
            if len(hits) > 1:
                out[r["row_no"]] = ("error", None)
                continue
            hit = hits[0] if hits else None
        if hit is None:
            hit = r["new_id"]
            state[hit] = (code, desc)
            out[r["row_no"]] = ("created", hit)
        else:
            state[hit] = (code if code is not None else state[hit][0], desc)
            out[r["row_no"]] = ("updated", hit)
    return out


def test_upsert_matches_sequential_model(spark):
    rng = random.Random(3)
    codes = ["A", "B", "C", "D", None, None]
    descs = ["alpha", "beta", "gamma", "delta", "eps"]
    stored = [(1, "A", "alpha"), (2, None, "beta"), (3, None, "beta"), (4, "C", "delta")]
    t = tables(spark, [item_row(i, 1, description=d) for i, _, d in stored])
    t = t.replace(items=t.items.withColumn(
        "part_id", F.when(F.col("id") == 1, "A").when(F.col("id") == 4, "C")))
    raw_rows, model_rows = [], []
    for n in range(2, 42):
        code, desc = rng.choice(codes), rng.choice(descs)
        row = {c: None for c in schemas.IMPORT_ROWS.fieldNames()}
        row.update(file_name="u.csv", row_no=n, description=desc, location="Lab 01", part_id=code or "")
        raw_rows.append(tuple(row[c] for c in schemas.IMPORT_ROWS.fieldNames()))
        model_rows.append({"row_no": n, "code": code, "desc": desc})
    raw = spark.createDataFrame(raw_rows, schemas.IMPORT_ROWS)
    outcomes, _report, _new = imports.import_items(spark, t, raw)
    got = {r.row_no: (r.outcome, r.item_id) for r in outcomes.collect()}
    top = 4
    for r in model_rows:
        r["new_id"] = top + r["row_no"]
    want = python_upsert(stored, model_rows)
    assert got == want


def test_uploads_that_all_hang_together_are_spread_over_tasks(spark):
    rng = random.Random(8)
    stored = [(i, f"C{i}", f"thing {i % 150}") for i in range(1, 201)]
    # Made-up uploads: codes and descriptions link them all, directly or through others.
    rows = [{"row_no": n, "code": rng.choice([None, f"C{rng.randrange(300)}"]), "desc": f"thing {rng.randrange(250)}", "new_id": 1000 + n}
            for n in range(1, 801)]
    uploads = spark.createDataFrame([("u.csv", r["row_no"], r["code"], r["desc"], None, r["new_id"]) for r in rows],
                                    "file_name string, row_no int, code string, desc string, write_error string, new_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = match_in_order(uploads, spark.createDataFrame(stored, "item_id long, code string, desc string"))
        found = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.row_no: (r.outcome, r.item_id) for r in found} == python_upsert(stored, rows)
    assert max(Counter(r.task for r in found).values()) < len(rows) / 2
