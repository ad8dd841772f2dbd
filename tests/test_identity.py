"""Sign-in roles, claims and linking, on made-up claims and users."""

from pyspark.sql import functions as F

from custodia import schemas
from custodia.operators import identity
from ledger_cases import tables

CLIENT = "test-client"


def claims(spark, rows):
    full = []
    for r in rows:
        row = {c: None for c in schemas.CLAIMS.fieldNames()}
        row.update(r)
        full.append(tuple(row[c] for c in schemas.CLAIMS.fieldNames()))
    return spark.createDataFrame(full, schemas.CLAIMS)


def test_roles_and_normalisation(spark):
    c = claims(spark, [
        {"seq": 1, "sub": "s1", "client_id": CLIENT, "groups": ["DeviceTesting", "ProjectManager"]},
        {"seq": 2, "sub": "s2", "aud": CLIENT, "groups": ["Visitors"], "email": "two@example.com"},
        {"seq": 3, "sub": "s3", "aud": "other", "groups": None, "username": "u3"},
        {"seq": 4, "sub": "s4", "client_id": CLIENT, "aud": "other", "groups": ["admin", "Admin"],
         "name": "", "provider_username": "p4"},
        {"seq": 5, "sub": "s5", "groups": []},
    ])
    got = {r.seq: r for r in identity.normalize_claims(c, CLIENT).collect()}
    assert got[1].role == "manager" and got[1].ok and got[1].email == "s1@cognito.local"
    assert got[2].role == "employee" and got[2].name == "two@example.com"
    assert not got[3].ok and got[3].name == "u3"
    assert got[4].role == "admin" and got[4].name == "" and got[4].ok
    assert not got[5].ok and got[5].role == "employee"


def python_sync(users, rows):
    by_email = {u["email"]: dict(u) for u in users}
    top = max(u["id"] for u in users)
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        email = r.get("email") or r["sub"] + "@cognito.local"
        holder = next((u for u in by_email.values() if u["sub"] == r["sub"]), None)
        if holder:
            out[r["seq"]] = ("matched", holder["id"])
        elif email in by_email:
            by_email[email]["sub"] = r["sub"]
            out[r["seq"]] = ("linked", by_email[email]["id"])
        else:
            by_email[email] = {"id": top + r["seq"], "email": email, "sub": r["sub"]}
            out[r["seq"]] = ("created", top + r["seq"])
    return out


def test_sync_follows_sign_in_order(spark):
    t = tables(spark, [])
    t = t.replace(users=t.users.withColumn("external_sub", F.when(F.col("id") == 1, "known")))
    rows = [
        {"seq": 1, "sub": "known", "email": "someone@example.com"},      # matched by subject
        {"seq": 2, "sub": "new-2", "email": "manager@example.com"},      # linked by e-mail
        {"seq": 3, "sub": "new-3", "email": "fresh@example.com"},        # created
        {"seq": 4, "sub": "new-3", "email": "fresh@example.com"},        # now matched
        {"seq": 5, "sub": "new-5", "email": "admin@example.com"},        # replaces 'known'
        {"seq": 6, "sub": "known", "email": "Admin@example.com"},        # no longer held: created
        {"seq": 7, "sub": "bad", "aud": "other"},
    ]
    for r in rows:
        r.setdefault("client_id", CLIENT if r["seq"] != 7 else None)
    outcomes, users = identity.sync_identities(spark, t, claims(spark, rows), CLIENT)
    got = {r.seq: (r.outcome, r.user_id) for r in outcomes.collect()}
    stored = [{"id": r.id, "email": r.email, "sub": r.external_sub} for r in t.users.collect()]
    want = python_sync(stored, [r for r in rows if r["seq"] != 7])
    want[7] = ("refused", None)
    assert got == want
    subs = {r.email: r.external_sub for r in users.collect()}
    assert subs["admin@example.com"] == "new-5" and subs["manager@example.com"] == "new-2"


def test_users_that_no_claim_names_are_left_out(spark):
    # Made-up users; two share the subject "s2", which no claim has.
    users = spark.createDataFrame([(1, "a@example.com", "A", "employee", None), (2, "b@example.com", "B", "employee", "s1"),
                                   (3, "c@example.com", "C", "employee", "s2"), (4, "d@example.com", "D", "employee", "s2"),
                                   (5, "e@example.com", "E", "employee", None)], schemas.USERS)
    claims = spark.createDataFrame([("a@example.com", "s9"), ("x@example.com", "s1"), ("c@example.com", "s1"), (None, None)], "email string, sub string")
    assert sorted(r.id for r in identity.reachable_users(users, claims).collect()) == [1, 2, 3]
