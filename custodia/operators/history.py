"""Custody history, holdings and loan lookups over the ledger.

The ledger is the largest table. Names for sparse references (canceller,
recipient, transfer sender) are joined only onto the rows that carry some
reference, and the rest are unioned back untouched, so the bulk of the
ledger never enters those joins and its NULL keys never pile into one
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.text import contains_ignoring_case
from custodia.session import saved
from custodia.sources.tables import Tables

HISTORY_COLUMNS = [
    "id", "user_id", "item_id", "item", "user", "action", "qty", "status", "created_at",
    "cancelled_at", "cancelled_by_name", "to_user_id", "to_user_name", "source_tx_id",
    "from_user_name",
]


def open_loans(ledger: DataFrame) -> DataFrame:
    """Open loans: borrow rows that are active and not undone."""
    return ledger.where((F.col("action") == "borrow") & (F.col("status") == "active")
                        & F.col("cancelled_at").isNull())


def _names(users: DataFrame, key: str, out: str) -> DataFrame:
    return users.select(F.col("id").alias(key), F.col("full_name").alias(out))


def _base_history(t: Tables) -> DataFrame:
    """Ledger rows whose item and actor exist, with the item description and actor name."""
    items = t.items.select(F.col("id").alias("item_id"), F.col("description").alias("item"))
    return (t.ledger.join(items, "item_id", "inner")
            .join(_names(t.users, "user_id", "user"), "user_id", "inner"))


def _attach_names(t: Tables, rows: DataFrame, bounded: bool = False) -> DataFrame:
    """Canceller, recipient and transfer-sender names for history rows.

    ``from_user_name`` is set on a recipient's borrow row whose source is a
    transfer made to that user; the sender's own remainder gets NULL. With
    ``bounded`` the rows are a page of known small size, and only the users
    and transfers it names are picked out (with the page broadcast).
    """
    users, ledger = t.users, t.ledger
    if bounded:
        keys = F.broadcast(rows.select(F.explode(F.array("cancelled_by", "to_user_id")).alias("id"))
                           .where(F.col("id").isNotNull()).distinct())
        sources = F.broadcast(rows.select(F.col("source_tx_id").alias("id"))
                              .where(F.col("id").isNotNull()).distinct())
        ledger = F.broadcast(ledger.join(sources, "id", "left_semi"))
        senders = F.broadcast(ledger.select(F.col("user_id").alias("id")).distinct())
        users = F.broadcast(users.join(keys.unionByName(senders), "id", "left_semi"))

    transfers = (ledger.where(F.col("action") == "transfer")
                 .select(F.col("id").alias("source_tx_id"), F.col("user_id").alias("_sender"),
                         F.col("to_user_id").alias("_recipient")))
    senders = (transfers.join(_names(users, "_sender", "from_user_name"), "_sender", "inner")
               .select("source_tx_id", "_recipient", "from_user_name"))
    is_received = (F.col("action") == "borrow") & F.col("source_tx_id").isNotNull()
    # One split: only rows with some reference take part in the lookups, the rest
    # (most of the ledger) get NULL names without any join.
    # A missing reference gets a filler of its own that matches nothing, so NULLs spread
    # over all partitions.
    def named(df: DataFrame, names: DataFrame, key: str) -> DataFrame:
        filled = df.withColumn("_key", F.coalesce(F.col(key), -1 - F.col("id")))
        return filled.join(names.withColumnRenamed(key, "_key"), "_key", "left").drop("_key")

    needs = F.col("cancelled_by").isNotNull() | F.col("to_user_id").isNotNull() | is_received
    looked = named(rows.where(needs), _names(users, "cancelled_by", "cancelled_by_name"), "cancelled_by")
    looked = named(looked, _names(users, "to_user_id", "to_user_name"), "to_user_id")
    looked = (named(looked, senders, "source_tx_id")
              .withColumn("from_user_name",
                          F.when(is_received & (F.col("_recipient") == F.col("user_id")),
                                 F.col("from_user_name"))))
    plain = rows.where(~needs).select(
        "*", *[F.lit(None).cast("string").alias(c)
               for c in ("cancelled_by_name", "to_user_name", "from_user_name")])
    return looked.select(*HISTORY_COLUMNS).unionByName(plain.select(*HISTORY_COLUMNS))


def ledger_history(t: Tables) -> DataFrame:
    """Every ledger row whose item and actor exist, with names resolved; undone rows kept."""
    return _attach_names(t, _base_history(t))


def scope_history(history: DataFrame, viewer_id: int, viewer_role: str,
                  user_id: int | None = None) -> DataFrame:
    """Employees see only their own rows; managers and admins see all, or one chosen user."""
    if viewer_role not in ("admin", "manager"):
        return history.where(F.col("user_id") == F.lit(viewer_id))
    if user_id is not None:
        return history.where(F.col("user_id") == F.lit(user_id))
    return history


def filter_history(history: DataFrame, item_id: int | None = None, search: str | None = None,
                   action: str | None = None) -> DataFrame:
    out = history
    if item_id is not None:
        out = out.where(F.col("item_id") == F.lit(item_id))
    if search:
        out = out.where(contains_ignoring_case("item", search))
    if action:
        out = out.where(F.col("action") == action)
    return out


def history_page(t: Tables, viewer_id: int, viewer_role: str, user_id: int | None = None,
                 item_id: int | None = None, search: str | None = None,
                 action: str | None = None, page: int = 1, limit: int = 50) -> DataFrame:
    """Scoped, filtered history page, newest first, with the total of matching rows."""
    from custodia.operators.catalog import take_page, with_total

    visible = filter_history(scope_history(_base_history(t), viewer_id, viewer_role, user_id),
                             item_id, search, action)
    # The page (at most ``limit`` rows) is saved once: the name lookups below
    # read it several times and must not repeat the top-k.
    rows = saved(take_page(visible, [F.col("created_at").desc(), F.col("id").desc()], page,
                           limit))
    # Names that filters never use are looked up for the page rows only.
    return with_total(_attach_names(t, rows, bounded=True), visible)


def history_export_rows(t: Tables, viewer_id: int, viewer_role: str,
                        user_id: int | None = None, item_id: int | None = None,
                        search: str | None = None, action: str | None = None) -> DataFrame:
    """Visible history for export, newest first, time as ISO text with milliseconds."""
    visible = filter_history(scope_history(_base_history(t), viewer_id, viewer_role, user_id),
                             item_id, search, action)
    return (visible.select(
        "id", F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("created_at"),
        "item", "user", "action", "qty", "status", F.col("created_at").alias("_t"))
        .orderBy(F.col("_t").desc(), F.col("id").desc()).drop("_t"))


def loan_holdings(t: Tables, user_ids: DataFrame | None = None) -> DataFrame:
    """One row per open loan of the listed users (all when None), with item and location."""
    loans = open_loans(t.ledger)
    if user_ids is not None:
        loans = loans.join(user_ids.select(F.col("id").cast("bigint").alias("user_id")),
                           "user_id", "left_semi")
    items = t.items.select(F.col("id").alias("item_id"), F.col("description").alias("item"),
                           "location_id")
    loc = F.broadcast(t.locations.select(F.col("id").alias("location_id"),
                                         F.col("name").alias("location")))
    return (loans.join(items, "item_id").join(loc, "location_id")
            .select("id", "user_id", "item_id", "item", "location", "qty",
                    F.col("created_at").alias("since")))


def resolve_open_loans(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored open loan each request would act on.

    ``requests`` has ``seq``, ``item_id``, ``user_id`` and ``borrow_id``. A
    named loan must be open and belong to the same item and user. Without a
    name, the user's newest open loan on the item is taken (latest
    ``created_at``, then highest id), looked up for requesting pairs only.
    """
    loans = open_loans(ledger).select(F.col("id").alias("loan_id"), "item_id", "user_id",
                                      F.col("qty").alias("loan_qty"), "created_at")
    named_req = requests.where(F.col("borrow_id").isNotNull())
    named = (named_req.join(loans, (named_req["borrow_id"] == loans["loan_id"])
                            & (named_req["item_id"] == loans["item_id"])
                            & (named_req["user_id"] == loans["user_id"]), "left")
             .select(named_req["seq"], "loan_id", "loan_qty"))

    free_req = requests.where(F.col("borrow_id").isNull())
    pairs = free_req.select("item_id", "user_id").distinct()
    # Newest open loan per pair as a max over a (time, id) struct: it
    # aggregates map-side before the shuffle, unlike a ranking window.
    newest = (loans.join(pairs, ["item_id", "user_id"], "left_semi")
              .groupBy("item_id", "user_id")
              .agg(F.max(F.struct("created_at", "loan_id", "loan_qty")).alias("_n"))
              .select("item_id", "user_id", "_n.loan_id", "_n.loan_qty"))
    free = free_req.join(newest, ["item_id", "user_id"], "left").select("seq", "loan_id", "loan_qty")
    return named.unionByName(free)
