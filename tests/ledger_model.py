"""The custody rules applied one command at a time to plain dicts, to compare the jobs with."""

from __future__ import annotations

ACTIONS = {"take", "borrow", "return", "breakdown", "transfer", "assign_to_project", "release_from_project", "undo"}
CLOSED = {"return": "returned", "breakdown": "broken", "transfer": "transferred"}


class Refused(Exception):
    pass


def need(condition, error):
    if not condition:
        raise Refused(error)


class Model:
    def __init__(self, items, ledger, users, projects):
        """Rows as dicts by id; ``users`` and ``projects`` map ids to roles and statuses."""
        self.items, self.rows, self.users, self.projects = items, ledger, users, projects
        self.base = max(ledger, default=0)
        self.by_item, self.children = {}, {}
        for row in ledger.values():
            self.index(row)

    def index(self, row):
        self.by_item.setdefault(row["item_id"], []).append(row)
        self.children.setdefault(row["source_tx_id"], []).append(row)

    def write(self, c, slot, item, **fields):
        row = dict.fromkeys(("source_tx_id", "cancelled_at", "to_user_id", "project_id"))
        row |= dict(id=self.base + 3 * (c["seq"] - 1) + slot, item_id=item, created_at=c["ts"], status="active") | fields
        self.rows[row["id"]] = row
        self.index(row)
        return row["id"]

    def loans(self, item, user, status):
        return [r for r in self.by_item.get(item, []) if r["action"] == "borrow" and r["user_id"] == user
                and r["status"] == status and r["cancelled_at"] is None]

    def take_stock(self, item, qty):
        need(item in self.items, "NOT_FOUND")
        stock = self.items[item]["qty_available"]
        need(stock is not None and stock >= qty, "INSUFFICIENT_STOCK")
        self.items[item]["qty_available"] -= qty

    def give_stock(self, item, qty):
        if item in self.items and self.items[item]["qty_available"] is not None:
            self.items[item]["qty_available"] += qty

    def run(self, c):
        """(ok, error, id of the first row written)."""
        try:
            return True, None, self.carry_out(c)
        except Refused as refusal:
            return False, str(refusal), None

    def carry_out(self, c):
        action, item, user, qty = c["action"], c["item_id"], c["user_id"], 1 if c["qty"] is None else c["qty"]
        need(action in ACTIONS and qty >= 1 and (c["borrow_id"] is None or c["borrow_id"] >= 1), "INVALID")
        need(c["tx_id"] is not None if action == "undo" else item is not None, "INVALID")
        need(action != "transfer" or (c["to_user_id"] or 0) >= 1, "INVALID")
        need(action != "assign_to_project" or (c["project_id"] or 0) >= 1, "INVALID")
        role = self.users.get(user) if c["role"] is None else c["role"]
        need("project" not in action or role in ("admin", "manager"), "FORBIDDEN")
        if action == "undo":
            return self.undo(c, role)
        if action in ("take", "borrow"):
            self.take_stock(item, qty)
            return self.write(c, 1, item, action=action, user_id=user, qty=qty)
        if action == "assign_to_project":
            status = self.projects.get(c["project_id"])
            need(status, "NOT_FOUND")
            need(status != "completed", "PROJECT_COMPLETED")
            need(item in self.items, "NOT_FOUND")
            need(self.items[item]["project_id"] != c["project_id"], "ALREADY_ASSIGNED")
            self.items[item]["project_id"] = c["project_id"]
            return self.write(c, 1, item, action=action, user_id=user, qty=1, project_id=c["project_id"])
        if action == "release_from_project":
            need(item in self.items, "NOT_FOUND")
            project, self.items[item]["project_id"] = self.items[item]["project_id"], None
            need(project is not None, "NOT_ASSIGNED")
            return self.write(c, 1, item, action=action, user_id=user, qty=1, project_id=project)
        if action == "transfer":
            need(c["to_user_id"] != user, "SELF_TRANSFER")
            need(c["to_user_id"] in self.users, "NOT_FOUND")
        found = [r for r in self.loans(item, user, "active") if c["borrow_id"] in (None, r["id"])]
        loan = max(found, key=lambda r: (r["created_at"], r["id"]), default=None)
        if loan is None and action == "breakdown":
            self.take_stock(item, qty)
            return self.write(c, 1, item, action=action, user_id=user, qty=qty, status="broken")
        need(loan, "NO_LOAN")
        need(qty <= loan["qty"], "EXCEEDS_LOAN")
        loan["status"] = CLOSED[action]
        event = self.write(c, 1, item, action=action, user_id=user, qty=qty, status=CLOSED[action], source_tx_id=loan["id"], to_user_id=c["to_user_id"])
        if action == "return":
            self.give_stock(item, qty)
        if action == "transfer":
            self.write(c, 2, item, action="borrow", user_id=c["to_user_id"], qty=qty, source_tx_id=event)
        if qty < loan["qty"]:
            self.write(c, 3 if action == "transfer" else 2, item, action="borrow", user_id=user, qty=loan["qty"] - qty, source_tx_id=event)
        return event

    def undo(self, c, role):
        row = self.rows.get(c["tx_id"])
        need(row, "NOT_FOUND")
        need(row["user_id"] == c["user_id"] or role == "admin", "FORBIDDEN")
        need(row["cancelled_at"] is None, "ALREADY_UNDONE")
        kind, item, qty = row["action"], row["item_id"], row["qty"]
        need(kind in ACTIONS and "project" not in kind, "NOT_UNDOABLE")
        if kind == "borrow":
            need(row["source_tx_id"] is None, "DERIVED_LOAN")
            need(row["status"] == "active", "LOAN_CLOSED")
        stock = self.items.get(item, {}).get("qty_available")
        if kind == "return":
            need(stock is not None and stock >= qty, "INSUFFICIENT_STOCK")
        loan = self.rows.get(row["source_tx_id"])
        if kind in ("return", "breakdown") and row["source_tx_id"] is None:
            loan = max(self.loans(item, row["user_id"], CLOSED[kind]), key=lambda r: (r["created_at"], r["id"]), default=None)
        if kind in CLOSED and not (kind == "breakdown" and loan is None and row["source_tx_id"] is None):
            after = self.children.get(row["id"], [])
            need(all(r["status"] == "active" and r["cancelled_at"] is None for r in after), "CHILD_MOVED")
            if loan:
                loan["status"] = "active"
            for r in after:
                r["cancelled_at"] = c["ts"]
            self.give_stock(item, -qty if kind == "return" else 0)
        else:
            self.give_stock(item, qty)
        row["cancelled_at"] = c["ts"]
        return None
