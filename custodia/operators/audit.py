"""Constraint audit: every stored row that breaks a rule of the schema.

Rules are data (the tables below). The rules a row can break on its own are
evaluated together in one pass per table; references to one target table are
checked with one anti-join over the exploded referencing columns; uniqueness
is checked by counting per value first, so only repeated values are joined
back to their rows. All violations form one DataFrame of
(table_name, rule, column_name, row_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia import schemas
from custodia.session import size_tasks
from custodia.sources.tables import Tables

TABLES = ["users", "locations", "categories", "projects", "equipment", "item_transactions"]

NOT_NULL = {
    "users": ["email", "full_name", "user_role"],
    "locations": ["name"],
    "categories": ["name"],
    "projects": ["name", "status", "created_by"],
    "equipment": ["description", "location_id"],
    "item_transactions": ["item_id", "user_id", "action", "created_at", "status", "qty"],
}

UNIQUE = [("users", "email"), ("users", "external_sub"), ("categories", "name"),
          ("locations", "name")]

ENUMS = [("users", "user_role", schemas.USER_ROLES),
         ("projects", "status", schemas.PROJECT_STATUSES),
         ("item_transactions", "action", schemas.LEDGER_ACTIONS),
         ("item_transactions", "status", schemas.LEDGER_STATUSES)]

# Character limits of text columns.
LENGTHS = [
    ("categories", "name", 100), ("equipment", "part_id", 100),
    ("equipment", "device_status", 100), ("equipment", "calibration_alert_unit", 10),
    ("users", "email", 255), ("users", "full_name", 255), ("users", "external_sub", 255),
    ("locations", "name", 255), ("projects", "name", 255), ("equipment", "sub_location", 255),
    ("equipment", "serial_number", 255), ("equipment", "manufacturer", 255),
    ("equipment", "owner", 255), ("equipment", "service_provider", 255),
    ("equipment", "trainer", 255),
]

# (table, column, referenced table); the reference is always the ``id`` column.
REFERENCES = [
    ("projects", "created_by", "users"),
    ("equipment", "category_id", "categories"), ("equipment", "location_id", "locations"),
    ("equipment", "project_id", "projects"),
    ("item_transactions", "item_id", "equipment"), ("item_transactions", "user_id", "users"),
    ("item_transactions", "project_id", "projects"),
    ("item_transactions", "cancelled_by", "users"), ("item_transactions", "to_user_id", "users"),
    ("item_transactions", "source_tx_id", "item_transactions"),
]


def _hits(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), F.col("id").alias("row_id"))


def _repeated(df: DataFrame, column: str) -> DataFrame:
    values = df.where(F.col(column).isNotNull()).select(column)
    twice = values.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return df.join(twice.select(column), column, "left_semi")


def _row_rules(table: str) -> list[tuple[str, str, object]]:
    """(rule, column, violated) for the rules a single row can break on its own."""
    rules = [("pk", "id", F.col("id").isNull())]
    rules += [("not_null", c, F.col(c).isNull()) for c in NOT_NULL[table]]
    rules += [("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(allowed))
              for t, c, allowed in ENUMS if t == table]
    rules += [("length", c, F.length(c) > n) for t, c, n in LENGTHS if t == table]
    return rules


def constraint_violations(t: Tables) -> DataFrame:
    """All violations; each table is scanned once for its row rules, and references
    to one target table are checked with a single anti-join."""
    size_tasks(t.ledger.sparkSession, t.ledger.count())
    frames = t.as_dict()
    parts: list[DataFrame] = []
    for table in TABLES:
        df = frames[table]
        broken = F.array_compact(F.array(*[
            F.when(F.coalesce(bad, F.lit(False)),
                   F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, bad in _row_rules(table)]))
        parts.append(df.select(F.col("id").alias("row_id"), F.explode(broken).alias("v")).select(
            F.lit(table).alias("table_name"), "v.rule", "v.column_name", "row_id"))
        parts.append(_hits(_repeated(df, "id"), table, "pk", "id"))
    for table, column in UNIQUE:
        parts.append(_hits(_repeated(frames[table], column), table, "unique", column))
    targets = sorted({(table, target) for table, _, target in REFERENCES})
    for table, target in targets:
        cols = [c for tb, c, tg in REFERENCES if tb == table and tg == target]
        refs = frames[table].select("id", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("ref")) for c in cols])).alias("r"))
        refs = refs.select("id", "r.column_name", "r.ref").where(F.col("ref").isNotNull())
        keys = frames[target].where(F.col("id").isNotNull()).select(F.col("id").alias("ref"))
        parts.append(refs.join(keys, "ref", "left_anti").select(
            F.lit(table).alias("table_name"), F.lit("fk").alias("rule"), "column_name",
            F.col("id").alias("row_id")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _sql() -> str:
    """The same audit as plain SQL over the stored tables, built from the rule tables."""
    sel = "SELECT '{t}' AS table_name, '{r}' AS rule, '{c}' AS column_name, id AS row_id FROM {t}"
    parts = []
    for table in TABLES:
        parts.append(sel.format(t=table, r="pk", c="id") + " WHERE id IS NULL")
        parts.append(sel.format(t=table, r="pk", c="id") +
                     f" WHERE id IN (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)")
        for column in NOT_NULL[table]:
            parts.append(sel.format(t=table, r="not_null", c=column) + f" WHERE {column} IS NULL")
    for table, column in UNIQUE:
        parts.append(sel.format(t=table, r="unique", c=column) +
                     f" WHERE {column} IN (SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
                     f" GROUP BY {column} HAVING count(*) > 1)")
    for table, column, allowed in ENUMS:
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(sel.format(t=table, r="enum", c=column) +
                     f" WHERE {column} IS NOT NULL AND {column} NOT IN ({values})")
    for table, column, limit in LENGTHS:
        parts.append(sel.format(t=table, r="length", c=column) +
                     f" WHERE length({column}) > {limit}")
    for table, column, target in REFERENCES:
        parts.append(sel.format(t=table, r="fk", c=column) +
                     f" WHERE {column} IS NOT NULL AND {column} NOT IN"
                     f" (SELECT id FROM {target} WHERE id IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_AUDIT_SQL = _sql()

#: The status that a return, breakdown or transfer leaves its loan with.
CLOSED_AS = {"return": "returned", "breakdown": "broken", "transfer": "transferred"}


def contradictions(ledger: DataFrame) -> DataFrame:
    """Ledger rows that contradict each other, one row for each broken rule; undone rows don't count.

    A closing row is a return, breakdown or transfer that names a loan. Rules: ``link``, it names no loan of
    the same item and person, or a borrow row names no closing event of its item; ``status``, the
    loan isn't marked as closed that way; ``twice``, other rows close the loan too; ``quantity``, its units
    aren't all accounted for; ``unclosed``, a loan is over but no row closes it; ``time``, a row is
    older than the one it names.
    """
    live = ledger.where(F.col("cancelled_at").isNull()).select("id", "item_id", "user_id", "action", "status", "qty", "created_at", "source_tx_id")
    closing = F.col("action").isin(*CLOSED_AS)
    linked = live.where(F.col("source_tx_id").isNotNull())
    named = live.select(*(F.col(c).alias(f"s_{c}") for c in ("id", "item_id", "user_id", "action", "status", "qty", "created_at")))
    # What names each row: how many rows close it, and how many units go on as loans.
    after = linked.groupBy(F.col("source_tx_id").alias("of")).agg(
        F.count_if(closing).alias("closings"), F.sum(F.when(F.col("action") == "borrow", F.col("qty").cast("bigint"))).alias("lent_on"))
    closed = after.select(F.col("of").alias("s_of"), F.col("closings").alias("s_closings")).where("s_closings > 0")

    rows = (linked.join(named, F.col("source_tx_id") == F.col("s_id"), "left")
            .join(closed, F.col("source_tx_id") == F.col("s_of"), "left").join(after, F.col("id") == F.col("of"), "left"))
    fits = F.coalesce(F.when(closing, (F.col("s_action") == "borrow") & (F.col("s_item_id") == F.col("item_id")) & (F.col("s_user_id") == F.col("user_id")))
                      .otherwise(F.col("s_action").isin(*CLOSED_AS) & (F.col("s_item_id") == F.col("item_id"))), F.lit(False))
    closes = closing & fits
    due_status = F.coalesce(*(F.when(F.col("action") == action, status) for action, status in CLOSED_AS.items()))
    units = F.coalesce("lent_on", F.lit(0)) + F.when(F.col("action") == "transfer", 0).otherwise(F.col("qty"))
    broken = {
        "link": (closing | (F.col("action") == "borrow")) & ~fits, "status": closes & (F.col("s_status") != due_status),
        "twice": closes & (F.col("s_closings") > 1), "quantity": closes & (F.col("s_qty") != units), "time": F.col("created_at") < F.col("s_created_at")}
    found = rows.select("id", "item_id", F.explode(F.array_compact(F.array(*(F.when(bad, rule) for rule, bad in broken.items())))).alias("rule"))
    over = live.where((F.col("action") == "borrow") & (F.col("status") != "active"))
    return found.unionByName(over.join(closed, F.col("id") == F.col("s_of"), "left_anti").select("id", "item_id", F.lit("unclosed").alias("rule")))
