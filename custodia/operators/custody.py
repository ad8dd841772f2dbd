"""The custody ledger: take, borrow, return, breakdown, transfer, undo, assign, release.

Commands are applied one by one in ``seq`` order, each atomically: a refused
command changes nothing, so later, smaller requests can still pass. Every
command touches exactly one item (an undo touches the item of the row it
names), so ``item_id`` is an exact partition key. The plan is:

1. Validate the shape of each command and join the read-only facts it needs
   (actor role, recipient, project status, the item of an undone row).
2. Cut from the ledger only the rows the item's commands can touch: for each
   (item, user) pair, its newest k open, returned and broken loans, where k
   bounds how many such loans the pair's commands can use; plus rows
   named by ``borrow_id`` or ``tx_id``, their source loans and children.
3. Shuffle once by item, sort, and carry out each item's commands over that
   slice as the rows stream by (``ledger_fold``).
4. Materialise the fold once under the shared work folder, then split it into
   outcomes, changed or new ledger rows, and new stock and project ids.

New ledger ids are ``base + 3*(seq-1) + slot`` with ``base`` the highest
stored id and slot 1 to 3, since a command writes at most three rows: ids are
repeatable across retries and ordered by ``seq``.

One item's commands are inherently serial; in memory are only that item's
ledger rows that can still change, never its commands or its whole history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia import schemas
from custodia.operators import ledger_fold
from custodia.session import work_path
from custodia.sources.tables import Tables

CUSTODY_ACTIONS = ["take", "borrow", "return", "breakdown", "transfer"]
PROJECT_ACTIONS = ["assign_to_project", "release_from_project"]
# Role rule per command action; actions without an entry are open to every role.
ROLE_RULES = {"assign_to_project": ["admin", "manager"], "release_from_project": ["admin", "manager"]}

OUTCOME_COLUMNS = ["seq", "ok", "error", "item_id", "qty", "qty_available", "transaction_id",
                   "source", "remainder", "project_id", "tx_id"]


# ---------------------------------------------------------------- validation

def command_checks(commands: DataFrame) -> DataFrame:
    """Shape check of each command: defaults ``qty`` to 1 and sets ``error`` INVALID or NULL."""
    a = F.col("action")
    qty = F.coalesce(F.col("qty"), F.lit(1))
    bad = (~a.isin(schemas.COMMAND_ACTIONS) | (qty < 1)
           | ((a != "undo") & F.col("item_id").isNull())
           | ((a == "undo") & F.col("tx_id").isNull())
           | ((a == "transfer") & (F.col("to_user_id").isNull() | (F.col("to_user_id") < 1)))
           | ((a == "assign_to_project")
              & (F.col("project_id").isNull() | (F.col("project_id") < 1)))
           | (F.col("borrow_id").isNotNull() & (F.col("borrow_id") < 1)))
    bad = F.coalesce(bad, F.lit(True))
    return (commands.withColumn("qty", qty.cast("int"))
            .withColumn("error", F.when(bad, F.lit("INVALID"))))


def action_checks(commands: DataFrame) -> DataFrame:
    """The checks of the single-action jobs: only a custody quantity below 1 and a
    transfer without recipient are INVALID; everything else is decided by the fold."""
    a = F.col("action")
    qty = F.coalesce(F.col("qty"), F.lit(1))
    bad = ((a.isin(CUSTODY_ACTIONS) & (qty < 1))
           | ((a == "transfer") & F.col("to_user_id").isNull()))
    return (commands.withColumn("qty", qty.cast("int"))
            .withColumn("error", F.when(F.coalesce(bad, F.lit(False)), F.lit("INVALID"))))


def effective_role(commands: DataFrame, users: DataFrame) -> DataFrame:
    """The command's role when given, else the actor's stored role (NULL when unknown)."""
    roles = users.select(F.col("id").alias("user_id"), F.col("user_role").alias("_stored_role"))
    return (commands.join(roles, "user_id", "left")
            .withColumn("eff_role", F.coalesce(F.col("role"), F.col("_stored_role")))
            .drop("_stored_role"))


def role_allowed(action: Column, role: Column) -> Column:
    """Whether the role may run the action; an action without a rule is open to all."""
    allowed = F.lit(True)
    for act, roles in ROLE_RULES.items():
        allowed = F.when(action == act, F.coalesce(role.isin(roles), F.lit(False))).otherwise(allowed)
    return allowed


# ---------------------------------------------------------------- preparation

def resolve_undone_commands(commands: DataFrame, base_id: int) -> DataFrame:
    """Commands with ``tx_id`` set for undos that name an earlier command by ``undo_seq``.

    A command's first ledger row has an id of its own, whether the command was carried out
    or not; where it wasn't, or wrote nothing, as an undo does, no row has that id. An explicit ``tx_id`` wins.
    """
    named = F.when(F.col("action") == "undo", base_id + 3 * (F.col("undo_seq") - 1) + 1)
    return commands.withColumn("tx_id", F.coalesce("tx_id", named)).drop("undo_seq")


def _prepared(t: Tables, commands: DataFrame, authorize: bool, base_id: int, strict: bool = True) -> DataFrame:
    """Distinct commands with checks, facts and the item each one is routed to."""
    checks = command_checks if strict else action_checks
    cmds = checks(commands.dropDuplicates(["seq"]))
    cmds = effective_role(cmds, t.users)
    if authorize:
        cmds = cmds.withColumn("error", F.coalesce(
            F.col("error"), F.when(~role_allowed(F.col("action"), F.col("eff_role")),
                                   F.lit("FORBIDDEN"))))

    # Recipient existence, only for transfers.
    is_transfer = F.col("action") == "transfer"
    recipients = t.users.select(F.col("id").alias("to_user_id"),
                                F.lit(True).alias("recipient_known"))
    cmds = (cmds.where(is_transfer).join(recipients, "to_user_id", "left")
            .unionByName(cmds.where(~is_transfer | is_transfer.isNull())
                         .withColumn("recipient_known", F.lit(None).cast("boolean"))))

    # Project status, only for assignments.
    is_assign = F.col("action") == "assign_to_project"
    statuses = t.projects.select(F.col("id").alias("project_id"),
                                 F.col("status").alias("project_status"))
    cmds = (cmds.where(is_assign).join(statuses, "project_id", "left")
            .unionByName(cmds.where(~is_assign | is_assign.isNull())
                         .withColumn("project_status", F.lit(None).cast("string"))))

    # An undo is routed to the item of the row it names.
    is_undo = F.col("action") == "undo"
    targets = t.ledger.select(F.col("id").alias("tx_id"), F.col("item_id").alias("_target_item"),
                              F.col("user_id").alias("_target_user"), F.col("to_user_id").alias("_target_recipient"),
                              F.col("action").alias("_target_action"), F.col("source_tx_id").alias("_target_source"))
    undos = cmds.where(is_undo & F.col("tx_id").isNotNull()).join(targets, "tx_id", "left")
    # A row written earlier in the same log is not stored yet, but its id tells the
    # ``seq`` of the command that writes it. Ids of stored rows get a filler that no
    # ``seq`` equals.
    writers = cmds.where(~is_undo).select(F.col("seq").alias("_writer"), F.col("item_id").alias("_new_item"),
                                          F.col("user_id").alias("_new_user"), F.col("action").alias("_new_action"))
    undos = (undos.withColumn("_writer", F.when(F.col("tx_id") > base_id, F.expr(f"(tx_id - {base_id} - 1) div 3 + 1"))
                              .otherwise(-1 - F.abs("tx_id")))
             .join(writers, "_writer", "left")
             .withColumn("_target_item", F.coalesce("_target_item", "_new_item"))
             .withColumn("_target_user", F.coalesce("_target_user", "_new_user"))
             .withColumn("_target_action", F.coalesce("_target_action", "_new_action"))
             .drop("_writer", "_new_item", "_new_user", "_new_action"))
    undos = undos.withColumn("error", F.coalesce(
        F.col("error"), F.when(F.col("_target_item").isNull() & F.col("item_id").isNull(),
                               F.lit("NOT_FOUND"))))
    others = (cmds.where(~(is_undo & F.col("tx_id").isNotNull()))
              .withColumn("_target_item", F.lit(None).cast("bigint"))
              .withColumn("_target_user", F.lit(None).cast("bigint"))
              .withColumn("_target_recipient", F.lit(None).cast("bigint"))
              .withColumn("_target_action", F.lit(None).cast("string"))
              .withColumn("_target_source", F.lit(None).cast("bigint")))
    cmds = undos.unionByName(others)
    return cmds.withColumn("item_key", F.when(is_undo, F.coalesce("_target_item", "item_id"))
                           .otherwise(F.col("item_id")))


def _follows_links() -> Column:
    """Whether a command undoes a row whose source and followers matter; those of takes and borrows don't."""
    return (F.col("action") == "undo") & F.coalesce(~F.col("_target_action").isin("take", "borrow"), F.lit(True))


def _seeks_closed_loan() -> Column:
    """Whether a command undoes a row that may not name its loan, so that a closed one is looked up."""
    return _follows_links() & F.col("_target_source").isNull()


def _slice(t: Tables, fold_cmds: DataFrame) -> DataFrame:
    """Stored ledger rows the routed commands can read or change, keyed by item."""
    ledger = t.ledger
    # A command uses at most one loan of its user. An undo can void one loan of the undone row's
    # user and one of its recipient, and reopen one closed loan of that user. Open loans of users without
    # uses are never looked up, nor are closed ones unless an undo seeks one.
    uses = F.col("action").isin("return", "breakdown", "transfer").cast("int")
    undos = (F.col("action") == "undo").cast("int")
    budget = (fold_cmds.where(F.col("action").isin("return", "breakdown", "transfer", "undo"))
              .select("item_key", F.inline(F.array(
                  F.struct("user_id", uses.alias("_uses"), F.lit(0).alias("_undos"), F.lit(0).alias("_seeks")),
                  F.struct(F.col("_target_user").alias("user_id"), F.lit(0).alias("_uses"), undos.alias("_undos"),
                           _seeks_closed_loan().cast("int").alias("_seeks")),
                  F.struct(F.col("_target_recipient").alias("user_id"), F.lit(0).alias("_uses"), undos.alias("_undos"),
                           F.lit(0).alias("_seeks")))))
              .groupBy(F.col("item_key").alias("item_id"), "user_id")
              .agg(F.when(F.sum("_uses") > 0, F.sum("_uses") + F.sum("_undos")).otherwise(0).alias("_open"),
                   F.when(F.sum("_seeks") > 0, F.sum("_undos")).otherwise(0).alias("_closed"))
              .where("user_id is not null and _open + _closed > 0"))
    most = F.when(F.col("status") == "active", F.col("_open")).otherwise(F.col("_closed"))
    candidates = (ledger.where((F.col("action") == "borrow") & F.col("cancelled_at").isNull()
                               & F.col("status").isin("active", "returned", "broken"))
                  .join(budget, ["item_id", "user_id"], "inner").withColumn("_k", most).where("_k > 0"))
    ranked = candidates.withColumn("_r", F.row_number().over(
        Window.partitionBy("item_id", "user_id", "status")
        .orderBy(F.col("created_at").desc(), F.col("id").desc())))
    loans = ranked.where(F.col("_r") <= F.col("_k")).withColumn("item_key", F.col("item_id"))

    undo_cmds = fold_cmds.where(F.col("action") == "undo").select("item_key", "tx_id", _follows_links().alias("_linked"))
    targets = ledger.join(undo_cmds.withColumnRenamed("tx_id", "id"), "id", "inner")
    sources = ledger.join(
        targets.where(F.col("source_tx_id").isNotNull() & F.col("_linked"))
        .select("item_key", F.col("source_tx_id").alias("id")), "id", "inner")
    children = ledger.join(undo_cmds.where("_linked").withColumnRenamed("tx_id", "source_tx_id"),
                           "source_tx_id", "inner")
    named_cmds = (fold_cmds.where(F.col("borrow_id").isNotNull())
                  .select(F.col("borrow_id").alias("id"), F.col("item_key").alias("item_id")))
    named = ledger.join(named_cmds, ["id", "item_id"], "inner").withColumn(
        "item_key", F.col("item_id"))

    cols = ["item_key"] + schemas.LEDGER_COLUMNS
    rows = (loans.select(*cols).unionByName(targets.select(*cols))
            .unionByName(sources.select(*cols)).unionByName(children.select(*cols))
            .unionByName(named.select(*cols)))
    return rows.dropDuplicates(["item_key", "id"])


def _fold_input(t: Tables, fold_cmds: DataFrame) -> DataFrame:
    """All that the items' commands need, one row each, with a struct of the row's kind."""
    def shaped(df: DataFrame, kind: str, seq: Column | None = None) -> DataFrame:
        structs = [(F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]) if name == kind
                    else F.lit(None).cast(fields)).alias(name) for name, fields in ledger_fold.KINDS.items()]
        order = list(ledger_fold.KINDS).index(kind)
        return df.select("item_key", F.lit(order).alias("kind"),
                         (F.lit(None).cast("bigint") if seq is None else seq).alias("seq"), *structs)

    items = (t.items.join(fold_cmds.select(F.col("item_key").alias("id")).distinct(), "id", "left_semi")
             .select(F.col("id").alias("item_key"), *ledger_fold.ITEM.names))
    undone = fold_cmds.where("action = 'undo' and tx_id is not null").select(
        "item_key", F.col("tx_id").alias("id"), F.col("_target_user").alias("user_id"),
        _seeks_closed_loan().alias("seeks_loan"))
    return (shaped(fold_cmds, "command", F.col("seq")).unionByName(shaped(items, "item"))
            .unionByName(shaped(_slice(t, fold_cmds), "ledger")).unionByName(shaped(undone, "undone")))


# ---------------------------------------------------------------- the job

@dataclass
class CustodyResult:
    """Outcome of applying a batch of commands, as materialised tables."""

    outcomes: DataFrame   # one row per distinct command: OUTCOME_COLUMNS
    changes: DataFrame    # changed and new ledger rows
    stock: DataFrame      # new qty_available and project_id of touched items
    alerts: DataFrame     # low-stock crossings: item_id, seq, ts, qty_available, threshold, alert
    ledger: DataFrame     # the whole new ledger
    items: DataFrame      # the whole new item table
    path: str             # work folder holding the materialised fold


def _without_item() -> Column:
    """Why a command without an item fails: the first of its action's checks that it can't pass."""
    action = F.col("action")
    return (F.when(action == "return", "NO_LOAN")
            .when((action == "transfer") & (F.col("to_user_id") == F.col("user_id")), "SELF_TRANSFER")
            .when((action == "transfer") & F.col("recipient_known"), "NO_LOAN")
            .when((action == "assign_to_project") & (F.col("project_status") == "completed"), "PROJECT_COMPLETED")
            .otherwise("NOT_FOUND"))


def apply_commands(spark: SparkSession, t: Tables, commands: DataFrame, authorize: bool = True,
                   legacy_fallback: bool = True, base_id: int | None = None,
                   path: str | None = None, buckets: int | None = None,
                   strict: bool = True) -> CustodyResult:
    """Apply a mixed command log in ``seq`` order, one atomic command at a time.

    ``strict`` applies the full shape check of incoming commands; without it
    only the checks of the single-action jobs apply (``action_checks``).
    """
    path = path or work_path(spark, "custody")
    if base_id is None:
        base_id = t.ledger.agg(F.max("id")).first()[0] or 0
    # The checked, routed commands are read by several branches below; write
    # them once so the log is deduplicated and joined a single time.
    _prepared(t, commands, authorize, int(base_id), strict).write.mode("errorifexists").parquet(path + "/commands")
    cmds = spark.read.parquet(path + "/commands")

    pre = cmds.where(F.col("error").isNotNull() | F.col("item_key").isNull())
    fold_cmds = cmds.where(F.col("error").isNull() & F.col("item_key").isNotNull())
    # A task carries out many items, one after the other. All rows of an item are in one task.
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folded = (_fold_input(t, fold_cmds).repartition(buckets, "item_key")
              .sortWithinPartitions("item_key", "kind", "seq")
              .mapInArrow(ledger_fold.make_fold(int(base_id), legacy_fallback), ledger_fold.FOLD_OUTPUT))
    # One materialisation of the fold; every output below reads it back.
    folded.write.mode("errorifexists").parquet(path + "/fold")
    pre.select("seq", F.lit(False).alias("ok"),
               F.coalesce(F.col("error"), _without_item()).alias("error"),
               "item_id",
               # An undo has no quantity of its own, here as in the fold.
               F.when((F.col("action") == "undo") & (F.col("error") == "NOT_FOUND"), F.lit(None)).otherwise(F.col("qty")).alias("qty"),
               F.col("tx_id")).write.mode("errorifexists").parquet(path + "/refused")
    fold = spark.read.parquet(path + "/fold")
    refused = spark.read.parquet(path + "/refused")
    changes, stock = _changes(fold)
    ledger = (t.ledger.join(changes.select("id"), "id", "left_anti")
              .unionByName(changes))
    return _result(spark, ledger, merge_items(t.items, stock), fold, refused, path)


def _changes(fold: DataFrame) -> tuple[DataFrame, DataFrame]:
    changes = fold.where(F.col("kind") == "l").select(
        *[F.col("l_" + c).alias(c) for c in schemas.LEDGER_COLUMNS])
    stock = fold.where(F.col("kind") == "i").select(
        F.col("item_key").alias("id"), F.col("i_qty").alias("qty_available"),
        F.col("i_project").alias("project_id"))
    return changes, stock


def _result(spark: SparkSession, ledger: DataFrame, items: DataFrame, fold: DataFrame,
            refused: DataFrame, path: str) -> CustodyResult:
    outcomes = fold.where(F.col("kind") == "o").select(
        "seq", "ok", "error", F.col("item_key").alias("item_id"), "qty", "qty_available",
        "transaction_id", "source", "remainder", "project_id", "tx_id")
    none = {c: F.lit(None).cast(outcomes.schema[c].dataType) for c in OUTCOME_COLUMNS}
    refused_out = refused.select(*[refused[c] if c in refused.columns else none[c].alias(c)
                                   for c in OUTCOME_COLUMNS])
    outcomes = outcomes.unionByName(refused_out)
    changes, stock = _changes(fold)
    alerts = fold.where(F.col("kind") == "a").select(
        F.col("item_key").alias("item_id"), "seq", "ts", "qty_available",
        F.col("i_threshold").alias("low_stock_threshold"), "alert")
    return CustodyResult(outcomes, changes, stock, alerts, ledger, items, path)


def overlay(base: Tables, changes: DataFrame, stock: DataFrame) -> Tables:
    """Stored tables with changed ledger rows and item stock replaced by id.

    ``changes`` and ``stock`` may hold several versions of a row, each with a
    ``version``; the highest wins. Only the change sets are aggregated; the
    stored tables are anti-joined against the changed ids.
    """
    latest = (changes.groupBy("id")
              .agg(F.max_by(F.struct(*schemas.LEDGER_COLUMNS), "version").alias("r"))
              .select("r.*"))
    items = (stock.groupBy("id")
             .agg(F.max_by(F.struct("qty_available", "project_id"), "version").alias("r"))
             .select("id", "r.qty_available", "r.project_id"))
    ledger = base.ledger.join(latest.select("id"), "id", "left_anti").unionByName(latest)
    return base.replace(ledger=ledger, items=merge_items(base.items, items))


def apply_in_ranges(spark: SparkSession, t: Tables, commands: DataFrame,
                    max_per_item: int = 10_000_000, authorize: bool = True,
                    legacy_fallback: bool = True, path: str | None = None,
                    strict: bool = True, base_id: int | None = None) -> CustodyResult:
    """Apply a command log in consecutive ``seq`` ranges when one item is too busy for one task.

    The busiest item's command count decides the number of ranges, so no
    item's group holds more than about ``max_per_item`` commands. Ranges run
    one after the other, each against the tables overlaid with the changes of
    the ranges before it, so the outcome equals a single pass. Only the range
    boundaries (approximate quantiles of ``seq``) reach the driver.
    """
    path = path or work_path(spark, "custody-ranges")
    cmds = commands.dropDuplicates(["seq"])
    # Undos without an item belong to the items of the rows they name, not together.
    busiest = cmds.where("item_id is not null").groupBy("item_id").count().agg(F.max("count")).first()[0] or 0
    ranges = max(1, -(-busiest // max_per_item))
    if ranges == 1:
        return apply_commands(spark, t, cmds, authorize, legacy_fallback, base_id=base_id,
                              path=path + "/r0", strict=strict)
    cuts = cmds.approxQuantile("seq", [i / ranges for i in range(1, ranges)], 0.001)
    bounds = [None] + sorted(set(cuts)) + [None]
    if base_id is None:
        base_id = t.ledger.agg(F.max("id")).first()[0] or 0
    current = t
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        part = cmds
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        res = apply_commands(spark, current, part, authorize, legacy_fallback, base_id=base_id,
                             path=f"{path}/r{i}", strict=strict)
        res.changes.withColumn("version", F.lit(i)).write.mode("errorifexists").parquet(
            f"{path}/changes/r={i}")
        res.stock.withColumn("version", F.lit(i)).write.mode("errorifexists").parquet(
            f"{path}/stock/r={i}")
        current = overlay(t, spark.read.parquet(f"{path}/changes"),
                          spark.read.parquet(f"{path}/stock"))
    fold = spark.read.parquet(f"{path}/r*/fold")
    refused = spark.read.parquet(f"{path}/r*/refused")
    res = _result(spark, current.ledger, current.items, fold, refused, path)
    # A row changed in several ranges is reported once, in its last version.
    last = overlay(t.replace(ledger=t.ledger.limit(0), items=t.items.limit(0)),
                   spark.read.parquet(f"{path}/changes"), spark.read.parquet(f"{path}/stock"))
    stock = (spark.read.parquet(f"{path}/stock").groupBy("id")
             .agg(F.max_by(F.struct("qty_available", "project_id"), "version").alias("r"))
             .select("id", "r.qty_available", "r.project_id"))
    return CustodyResult(res.outcomes, last.ledger, stock, res.alerts, res.ledger, res.items, path)


def merge_items(items: DataFrame, stock: DataFrame) -> DataFrame:
    """Items with new stock and project ids for the touched rows."""
    s = stock.select("id", F.col("qty_available").alias("_q"), F.col("project_id").alias("_p"),
                     F.lit(True).alias("_hit"))
    merged = items.join(s, "id", "left")
    return merged.select(*[
        F.when(F.col("_hit"), F.col("_q")).otherwise(F.col("qty_available")).alias(c)
        if c == "qty_available" else
        F.when(F.col("_hit"), F.col("_p")).otherwise(F.col("project_id")).alias(c)
        if c == "project_id" else F.col(c) for c in schemas.ITEM_COLUMNS])
