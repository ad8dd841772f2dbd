"""Carries out the commands of each item one after the other, as rows stream by.

A task gets its items one by one: first what later undos name, then the stored ledger rows that
the commands can touch, the item itself, and its commands by ``seq``. Only ledger rows that a later command may
still read or change stay in memory; all others are given out as soon as they are final. So an
item with a large part of all commands takes room for its open loans, not for its commands.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import types as T

from custodia import schemas

#: What a command needs while it is carried out. NULL in the rows of other kinds, as are the other structs.
COMMAND = T.StructType([T.StructField(n, t) for n, t in [
    ("item_id", schemas.LONG), ("ts", schemas.TS), ("user_id", schemas.LONG), ("action", schemas.STR),
    ("qty", schemas.INT), ("notes", schemas.STR), ("borrow_id", schemas.LONG), ("to_user_id", schemas.LONG),
    ("project_id", schemas.LONG), ("tx_id", schemas.LONG), ("eff_role", schemas.STR),
    ("recipient_known", schemas.BOOL), ("project_status", schemas.STR)]])
ITEM = T.StructType([T.StructField(n, t) for n, t in [
    ("qty_available", schemas.INT), ("project_id", schemas.LONG), ("low_stock_threshold", schemas.INT)]])
#: A row that an undo names, whose row it is, and whether the undo may look for a closed loan of that user.
UNDONE = T.StructType([T.StructField("id", schemas.LONG), T.StructField("user_id", schemas.LONG),
                       T.StructField("seeks_loan", schemas.BOOL)])

#: Kinds of input rows, in the order in which an item's rows must come.
KINDS = {"undone": UNDONE, "ledger": schemas.LEDGER, "item": ITEM, "command": COMMAND}

FOLD_OUTPUT = T.StructType([T.StructField(n, t, True) for n, t in [
    ("kind", schemas.STR), ("item_key", schemas.LONG),
    ("seq", schemas.LONG), ("ok", schemas.BOOL), ("error", schemas.STR),
    ("qty", schemas.INT), ("qty_available", schemas.INT), ("transaction_id", schemas.LONG),
    ("source", schemas.STR), ("remainder", schemas.INT), ("project_id", schemas.LONG),
    ("tx_id", schemas.LONG), ("alert", schemas.STR), ("ts", schemas.TS),
    ("i_qty", schemas.INT), ("i_project", schemas.LONG), ("i_threshold", schemas.INT),
] + [("l_" + f.name, f.dataType) for f in schemas.LEDGER.fields]])

#: Columns of each kind of output row: outcomes, alerts, items and ledger rows. The others are NULL.
_GIVEN = {
    "o": ["item_key", "seq", "ok", "error", "qty", "qty_available", "transaction_id", "source", "remainder",
          "project_id", "tx_id"],
    "a": ["item_key", "seq", "ts", "qty_available", "i_threshold", "alert"],
    "i": ["item_key", "i_qty", "i_project", "i_threshold"],
    "l": ["item_key", *["l_" + c for c in schemas.LEDGER_COLUMNS]],
}
_ARROW = {schemas.STR: pa.string(), schemas.LONG: pa.int64(), schemas.INT: pa.int32(), schemas.BOOL: pa.bool_(),
          schemas.TS: pa.timestamp("us")}
_BATCH = 10_000


class _Output:
    """Rows to give out, by kind."""

    def __init__(self):
        self.rows: dict[str, list[tuple]] = {kind: [] for kind in _GIVEN}

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        """Hand over each kind of which there are at least so many rows."""
        for kind, rows in self.rows.items():
            if len(rows) >= least:
                given = dict(zip(_GIVEN[kind], zip(*rows)), kind=[kind] * len(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(given[f.name], _ARROW[f.dataType]) if f.name in given
                     else pa.nulls(len(rows), _ARROW[f.dataType]) for f in FOLD_OUTPUT.fields], FOLD_OUTPUT.names)
                self.rows[kind] = []


class _Row:
    """A ledger row that a command may still read or change."""

    __slots__ = (*schemas.LEDGER_COLUMNS, "changed")

    def __init__(self, id, item_id, user_id, project_id, action, created_at, status, qty, notes=None,
                 cancelled_at=None, cancelled_by=None, to_user_id=None, source_tx_id=None, changed=True):
        self.id, self.item_id, self.user_id, self.project_id = id, item_id, user_id, project_id
        self.action, self.created_at, self.status, self.qty, self.notes = action, created_at, status, qty, notes
        self.cancelled_at, self.cancelled_by = cancelled_at, cancelled_by
        self.to_user_id, self.source_tx_id, self.changed = to_user_id, source_tx_id, changed


class _Item:
    """One item's stock, project and open ledger rows while its commands are carried out."""

    def __init__(self, key: int, base_id: int, legacy_fallback: bool, out: _Output):
        self.key, self.base_id, self.legacy_fallback, self.out = key, base_id, legacy_fallback, out.rows
        self.exists, self.stock, self.project, self.threshold = False, None, None, None
        self.was_low, self.item_changed = None, False
        self.rows: dict[int, _Row] = {}
        # Ids that undos name, users whose closed loans undos may look for, the rows that the named ones came from
        # and those that came from them.
        self.undone: set[int] = set()
        self.undone_users: set[int] = set()
        self.sources: set[int] = set()
        self.children: dict[int, list[_Row]] = {}
        # Loans by holder and status, newest first; an entry counts only while its row still is such a loan.
        self.loans: dict[tuple, list[tuple]] = {}

    def name_undone(self, row_id, user, seeks_loan):
        self.undone.add(row_id)
        if seeks_loan:
            self.undone_users.add(user)

    def set_item(self, stock, project, threshold):
        self.exists, self.stock, self.project, self.threshold = True, stock, project, threshold
        self.was_low = self.low()

    def low(self):
        return None if self.stock is None else self.stock <= (self.threshold or 0)

    # ------------------------------------------------------------ ledger rows

    def hold(self, row: _Row):
        self.rows[row.id] = row
        if row.source_tx_id is not None:
            if row.source_tx_id in self.undone:
                self.children.setdefault(row.source_tx_id, []).append(row)
            if row.id in self.undone:
                self.sources.add(row.source_tx_id)
        self.list_loan(row)

    def is_loan(self, row: _Row, user, status) -> bool:
        return (row.status == status and row.user_id == user and row.action == "borrow"
                and row.cancelled_at is None and row.item_id == self.key)

    def list_loan(self, row: _Row):
        # Closed loans are looked up only by undos of rows that don't name their loan.
        if self.is_loan(row, row.user_id, row.status) and (row.status == "active" or row.user_id in self.undone_users):
            age = float("inf") if row.created_at is None else -row.created_at
            heapq.heappush(self.loans.setdefault((row.user_id, row.status), []), (age, -row.id))

    def newest(self, user, status) -> _Row | None:
        listed = self.loans.get((user, status))
        while listed:
            row = self.rows.get(-listed[0][1])
            if row is not None and self.is_loan(row, user, status):
                return row
            heapq.heappop(listed)
        self.loans.pop((user, status), None)
        return None

    def find_loan(self, user, borrow_id) -> _Row | None:
        if borrow_id is None:
            return self.newest(user, "active")
        row = self.rows.get(borrow_id)
        return row if row is not None and self.is_loan(row, user, "active") else None

    def give_out(self, row: _Row):
        self.out["l"].append((self.key, row.id, row.item_id, row.user_id, row.project_id, row.action, row.created_at,
                              row.status, row.qty, row.notes, row.cancelled_at, row.cancelled_by, row.to_user_id,
                              row.source_tx_id))

    def add(self, seq, slot, user, action, ts, status, qty, **more) -> int:
        row = _Row(self.base_id + 3 * (seq - 1) + slot, self.key, user, more.pop("project_id", None), action, ts,
                   status, qty, **more)
        if action == "borrow" or row.id in self.undone:
            self.hold(row)
        else:
            self.give_out(row)
        return row.id

    def close(self, loan: _Row, status: str):
        """Close a loan; unless an undo may come back to it, it is final."""
        loan.status, loan.changed = status, True
        if (loan.id in self.undone or loan.id in self.sources or loan.source_tx_id in self.undone
                or loan.user_id in self.undone_users):
            self.list_loan(loan)
        else:
            del self.rows[loan.id]
            self.give_out(loan)

    # ------------------------------------------------------------ commands

    def apply(self, seq, item_id, ts, user, action, q, notes, borrow_id, to_user, project_id, tx_id, role,
              recipient_known, project_status):
        before, error = self.stock, None
        written = source = remainder = project = None
        if action in ("take", "borrow"):
            error = self.short_of(q)
            if error is None:
                self.stock -= q
                written = self.add(seq, 1, user, action, ts, "active", q, notes=notes)
        elif action in ("return", "breakdown", "transfer"):
            if action == "transfer" and to_user == user:
                error = "SELF_TRANSFER"
            elif action == "transfer" and not recipient_known:
                error = "NOT_FOUND"
            else:
                loan = self.find_loan(user, borrow_id)
                if loan is not None:
                    if q > loan.qty:
                        error = "EXCEEDS_LOAN"
                    else:
                        written, remainder = self.use_loan(seq, loan, user, action, ts, q, notes, to_user)
                        source = "borrow" if action == "breakdown" else None
                elif action != "breakdown":
                    error = "NO_LOAN"
                else:
                    error = self.short_of(q)
                    if error is None:
                        self.stock -= q
                        written = self.add(seq, 1, user, action, ts, "broken", q, notes=notes)
                        source = "stock"
        elif action == "assign_to_project":
            if project_id is None or project_status is None:
                error = "NOT_FOUND"
            elif project_status == "completed":
                error = "PROJECT_COMPLETED"
            elif not self.exists:
                error = "NOT_FOUND"
            elif self.project == project_id:
                error = "ALREADY_ASSIGNED"
            else:
                project = self.project = project_id
        elif action == "release_from_project":
            if not self.exists:
                error = "NOT_FOUND"
            elif self.project is None:
                error = "NOT_ASSIGNED"
            else:
                project, self.project = self.project, None
        elif action == "undo":
            error, q = self.undo(tx_id, user, ts, role), None
        else:
            error = "INVALID"
        if project is not None:
            self.item_changed = True
            written = self.add(seq, 1, user, action, ts, "active", 1, notes=notes, project_id=project)

        if self.stock != before:
            self.item_changed = True
            low = self.low()
            if low != self.was_low:
                self.out["a"].append((self.key, seq, ts, self.stock, self.threshold, "low" if low else "recovered"))
                self.was_low = low
        # An undo of an unknown row has no item but the one it was sent with.
        key = item_id if action == "undo" and error == "NOT_FOUND" else self.key
        self.out["o"].append((key, seq, error is None, error, q, self.stock if error is None and self.exists else None,
                              written, source, remainder, project, tx_id))

    def short_of(self, q) -> str | None:
        if not self.exists:
            return "NOT_FOUND"
        return "INSUFFICIENT_STOCK" if self.stock is None or self.stock < q else None

    def use_loan(self, seq, loan: _Row, user, action, ts, q, notes, to_user) -> tuple[int, int | None]:
        """Return, break or hand on ``q`` units of a loan; the rest becomes a loan of its own."""
        status = {"return": "returned", "breakdown": "broken", "transfer": "transferred"}[action]
        held = loan.qty
        handed_on = action == "transfer"
        written = self.add(seq, 1, user, action, ts, status, q, notes=notes, source_tx_id=loan.id,
                           to_user_id=to_user if handed_on else None)
        self.close(loan, status)
        if action == "return" and self.stock is not None:
            self.stock += q
        if handed_on:
            self.add(seq, 2, to_user, "borrow", ts, "active", q, source_tx_id=written)
        if q == held:
            return written, None
        self.add(seq, 3 if handed_on else 2, user, "borrow", ts, "active", held - q, source_tx_id=written)
        return written, held - q

    def undo(self, tx_id, actor, ts, role) -> str | None:
        """Undo the row ``tx_id``; returns why not, or None."""
        row = self.rows.get(tx_id)
        if row is None:
            return "NOT_FOUND"
        if row.user_id != actor and role != "admin":
            return "FORBIDDEN"
        if row.cancelled_at is not None:
            return "ALREADY_UNDONE"
        back = 0
        if row.action == "take":
            back = row.qty
        elif row.action == "borrow":
            if row.source_tx_id is not None:
                return "DERIVED_LOAN"
            if row.status != "active":
                return "LOAN_CLOSED"
            back = row.qty
        elif row.action in ("return", "breakdown", "transfer"):
            if row.action == "return":
                if self.stock is None or self.stock < row.qty:
                    return "INSUFFICIENT_STOCK"
                back = -row.qty
            loan = self.rows.get(row.source_tx_id)
            if row.source_tx_id is None:
                if row.action == "return":
                    loan = self.newest(row.user_id, "returned")
                elif row.action == "breakdown" and self.legacy_fallback:
                    loan = self.newest(row.user_id, "broken")
            if row.action == "breakdown" and row.source_tx_id is None and loan is None:
                back = row.qty
            else:
                following = self.children.get(tx_id, [])
                if any(r.status != "active" or r.cancelled_at is not None for r in following):
                    return "CHILD_MOVED"
                if loan is not None:
                    loan.status, loan.changed = "active", True
                    self.list_loan(loan)
                for r in following:
                    r.cancelled_at, r.cancelled_by, r.changed = ts, actor, True
        else:
            return "NOT_UNDOABLE"
        row.cancelled_at, row.cancelled_by, row.changed = ts, actor, True
        if self.stock is not None:
            self.stock += back
        return None

    def finish(self) -> Iterator[None]:
        """Give out the item and its remaining rows, with a stop after each batch of them."""
        if self.exists and self.item_changed:
            self.out["i"].append((self.key, self.stock, self.project, self.threshold))
        for row in self.rows.values():
            if row.changed:
                self.give_out(row)
                if len(self.out["l"]) >= _BATCH:
                    yield


def _values(column: pa.Array) -> list:
    """A column's values, times as microseconds."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    if column.null_count == len(column):
        return [None] * len(column)
    return column.to_pylist()


def make_fold(base_id: int, legacy_fallback: bool = True):
    """A function over a task's record batches, whose rows are ordered by item, kind and ``seq``.

    New ledger ids start above ``base_id``; ``legacy_fallback`` lets the undo of a breakdown without a loan
    reopen the user's newest broken loan.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, item = _Output(), None
        for batch in batches:
            parts = {kind: zip(*map(_values, batch.column(kind).flatten())) for kind in KINDS}
            for key, order, seq, undone, ledger, stored, command in zip(
                    *(batch.column(c).to_pylist() for c in ("item_key", "kind", "seq")), *parts.values()):
                if item is None or key != item.key:
                    if item is not None:
                        for _ in item.finish():
                            yield from out.batches(_BATCH)
                    item = _Item(key, base_id, legacy_fallback, out)
                if order == 3:
                    item.apply(seq, *command)
                elif order == 2:
                    item.set_item(*stored)
                elif order == 1:
                    row = _Row(*ledger, changed=False)
                    row.action, row.status = (v and sys.intern(v) for v in (row.action, row.status))
                    item.hold(row)
                else:
                    item.name_undone(*undone)
            yield from out.batches(_BATCH)
        if item is not None:
            for _ in item.finish():
                yield from out.batches(_BATCH)
        yield from out.batches()

    return fold
