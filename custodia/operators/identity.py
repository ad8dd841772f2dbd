"""Sign-in identities: roles from groups, claim normalisation, linking claims to users,
and exact user lookups.

Linking is ordered (a claim sees earlier links), but claims only interact
through shared subjects and e-mail addresses. Claims and stored users are
grouped into connected components over those keys by min-label propagation
(a few joins), and each component is folded in ``seq`` order in a Pandas
group function. Components are bucketed by hash so one Python call serves
many of them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions.frames import pandas_frame
from custodia.operators.components import connected_labels
from custodia.session import work_path
from custodia.sources.tables import Tables

# Default mapping of sign-in groups to application roles.
DEFAULT_GROUP_ROLES = {
    "Admin": "admin",
    "ProjectManager": "manager",
    "DeviceTestingManager": "manager",
    "WaferProcessing": "employee",
    "DeviceTesting": "employee",
}
ROLE_STRENGTH = ["admin", "manager", "employee"]
DEFAULT_DOMAIN = "cognito.local"


def role_from_groups(groups: Column, mapping: dict[str, str] | None = None) -> Column:
    """The strongest mapped role among the groups; employee when none maps."""
    mapping = mapping or DEFAULT_GROUP_ROLES
    out: Column = F.lit("employee")
    for role in reversed(ROLE_STRENGTH):
        names = [g for g, r in mapping.items() if r == role]
        if names:
            hit = F.coalesce(F.exists(groups, lambda g: g.isin(names)), F.lit(False))
            out = F.when(hit, F.lit(role)).otherwise(out)
    return out


def normalize_claims(claims: DataFrame, client_id: str, domain: str = DEFAULT_DOMAIN,
                     mapping: dict[str, str] | None = None) -> DataFrame:
    """seq, ok (audience matches), email, name and role of each decoded claim.

    The audience is ``client_id`` when set, else ``aud``. E-mail defaults to
    subject@domain. The name falls through name, provider username,
    username and e-mail; only NULL falls through.
    """
    audience = F.coalesce(F.col("client_id"), F.col("aud"))
    email = F.coalesce(F.col("email"), F.concat(F.col("sub"), F.lit("@" + domain)))
    name = F.coalesce(F.col("name"), F.col("provider_username"), F.col("username"), email)
    return claims.select("seq", F.coalesce(audience == F.lit(client_id), F.lit(False)).alias("ok"),
                         email.alias("email"), name.alias("name"),
                         role_from_groups(F.col("groups"), mapping).alias("role"), "sub")


def lookup_users(users: DataFrame, keys: DataFrame, by: str = "email") -> DataFrame:
    """Users whose ``by`` column equals a key exactly; unknown and repeated keys are harmless."""
    k = keys.select(F.col(keys.columns[0]).alias(by))
    return users.join(k, by, "left_semi").select(*users.columns)


_SYNC_OUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()), T.StructField("full_name", T.StringType()),
    T.StructField("user_role", T.StringType()), T.StructField("external_sub", T.StringType()),
])


def _sync_fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """Link the claims of each component in seq order (runs in the tasks)."""
    records = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    by_comp: dict[str, dict[str, list]] = {}
    for r in records:
        by_comp.setdefault(r["comp"], {"user": [], "claim": []})[r["kind"]].append(r)
    out = []
    for part in by_comp.values():
        by_email: dict[str, dict] = {}
        by_sub: dict[str, dict] = {}
        for r in part["user"]:
            u = {"id": int(r["user_id"]), "email": r["email"], "sub": r["sub"], "name": r["name"],
                 "role": r["role"], "changed": False, "new": False}
            by_email[u["email"]] = u
            if u["sub"] is not None:
                by_sub[u["sub"]] = u
        for r in sorted(part["claim"], key=lambda c: int(c["seq"])):
            seq, sub = int(r["seq"]), r["sub"]
            if sub in by_sub:
                out.append({"kind": "out", "seq": seq, "outcome": "matched", "user_id": by_sub[sub]["id"]})
                continue
            u = by_email.get(r["email"])
            if u is not None:
                if u["sub"] is not None:
                    by_sub.pop(u["sub"], None)
                u["sub"], u["changed"] = sub, True
                by_sub[sub] = u
                out.append({"kind": "out", "seq": seq, "outcome": "linked", "user_id": u["id"]})
                continue
            u = {"id": int(r["new_id"]), "email": r["email"], "sub": sub, "name": r["name"],
                 "role": r["role"], "changed": True, "new": True}
            by_email[u["email"]] = u
            by_sub[sub] = u
            out.append({"kind": "out", "seq": seq, "outcome": "created", "user_id": u["id"]})
        for u in by_email.values():
            if u["changed"]:
                out.append({"kind": "new" if u["new"] else "link", "user_id": u["id"],
                            "email": u["email"], "full_name": u["name"], "user_role": u["role"],
                            "external_sub": u["sub"]})
    return pandas_frame(out, _SYNC_OUT)


def reachable_users(users: DataFrame, claims: DataFrame) -> DataFrame:
    """Users that some claim names by e-mail or subject.

    No other user can change an outcome: what a linked user shares with them, no claim asks for.
    """
    emails = claims.select("email").distinct()
    subjects = claims.select(F.col("sub").alias("external_sub")).distinct()
    by_subject = users.join(subjects, "external_sub", "left_semi").join(emails, "email", "left_anti")
    return users.join(emails, "email", "left_semi").unionByName(by_subject.select(*users.columns))


def sync_identities(spark: SparkSession, t: Tables, claims: DataFrame, client_id: str,
                    domain: str = DEFAULT_DOMAIN, buckets: int | None = None):
    """Link each claim to a user in seq order: by subject, else by e-mail, else create one.

    A claim failing the audience check is 'refused' and changes nothing. A
    link overwrites the user's subject; a new user gets the claim's e-mail,
    name, role and subject and id ``max(id) + seq``. Stored names and roles
    are never refreshed. Returns (outcomes, new_users).
    """
    norm = normalize_claims(claims, client_id, domain)
    path = work_path(spark, "identity_sync")
    norm.write.mode("errorifexists").parquet(path + "/claims")
    norm = spark.read.parquet(path + "/claims")
    valid = norm.where("ok")
    reachable_users(t.users, valid).write.mode("errorifexists").parquet(path + "/users")
    users = spark.read.parquet(path + "/users")
    edges = (valid.select(F.concat(F.lit("s:"), "sub").alias("a"),
                          F.concat(F.lit("e:"), "email").alias("b"))
             .unionByName(users.where(F.col("external_sub").isNotNull())
                          .select(F.concat(F.lit("s:"), "external_sub").alias("a"),
                                  F.concat(F.lit("e:"), "email").alias("b"))))
    labels = connected_labels(spark, edges)
    by_email = labels.where(F.col("node").startswith("e:")).select(
        F.expr("substring(node, 3)").alias("email"), F.col("label").alias("comp"))
    top = t.users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    claim_rows = (valid.join(by_email, "email").crossJoin(F.broadcast(top))
                  .select(F.lit("claim").alias("kind"), "comp", "seq", F.lit(None).cast("bigint").alias("user_id"),
                          "email", "sub", "name", "role", (F.col("_top") + F.col("seq")).alias("new_id")))
    user_rows = (users.join(by_email, "email")
                 .select(F.lit("user").alias("kind"), "comp", F.lit(None).cast("bigint").alias("seq"),
                         F.col("id").alias("user_id"), "email", F.col("external_sub").alias("sub"),
                         F.col("full_name").alias("name"), F.col("user_role").alias("role"),
                         F.lit(None).cast("bigint").alias("new_id")))
    buckets = buckets or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folded = (claim_rows.unionByName(user_rows)
              .withColumn("_b", F.pmod(F.xxhash64("comp"), F.lit(buckets)))
              .groupBy("_b").applyInPandas(_sync_fold, _SYNC_OUT))
    folded.write.mode("errorifexists").parquet(path + "/fold")
    folded = spark.read.parquet(path + "/fold")
    outcomes = (folded.where(F.col("kind") == "out").select("seq", "outcome", "user_id")
                .unionByName(norm.where(~F.col("ok")).select(
                    "seq", F.lit("refused").alias("outcome"), F.lit(None).cast("bigint").alias("user_id"))))
    links = folded.where(F.col("kind") == "link").select(F.col("user_id").alias("id"),
                                                         F.col("external_sub").alias("_sub"))
    created = folded.where(F.col("kind") == "new").select(
        F.col("user_id").alias("id"), "email", "full_name", "user_role", "external_sub")
    linked = t.users.join(links, "id", "left").select(
        "id", "email", "full_name", "user_role",
        F.when(F.col("_sub").isNotNull(), F.col("_sub")).otherwise(F.col("external_sub")).alias("external_sub"))
    return outcomes, linked.unionByName(created)
