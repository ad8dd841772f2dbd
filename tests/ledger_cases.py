"""Small hand-built tables for ledger tests. Names and addresses are made up."""

from __future__ import annotations

import datetime as dt

from custodia import schemas
from custodia.sources.tables import Tables

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def item_row(id_, qty, threshold=None, project_id=None, location_id=1, description=None):
    row = {c: None for c in schemas.ITEM_COLUMNS}
    row.update(id=id_, description=description or f"Item {id_}", location_id=location_id,
               qty_available=qty, qty_found=qty, low_stock_threshold=threshold,
               project_id=project_id)
    return tuple(row[c] for c in schemas.ITEM_COLUMNS)


def ledger_row(**fields):
    row = {c: None for c in schemas.LEDGER_COLUMNS}
    row.update(fields)
    return tuple(row[c] for c in schemas.LEDGER_COLUMNS)


def command(seq, user_id, action, item_id=None, qty=None, **fields):
    row = {c: None for c in schemas.COMMAND_COLUMNS}
    row.update(seq=seq, ts=T0 + dt.timedelta(minutes=seq), user_id=user_id, action=action,
               item_id=item_id, qty=qty, **fields)
    return tuple(row[c] for c in schemas.COMMAND_COLUMNS)


def tables(spark, items, ledger=(), projects=()):
    users = spark.createDataFrame([
        (1, "admin@example.com", "Ada Admin", "admin", None),
        (2, "manager@example.com", "Max Manager", "manager", None),
        (3, "employee@example.com", "Eve Employee", "employee", None),
        (4, "other@example.com", "Otto Other", "employee", None),
    ], schemas.USERS)
    locations = spark.createDataFrame([(1, "Lab 01"), (2, "Storage Room")], schemas.LOCATIONS)
    categories = spark.createDataFrame([(1, "Tools")], schemas.CATEGORIES)
    return Tables(
        users=users, locations=locations, categories=categories,
        projects=spark.createDataFrame(list(projects), schemas.PROJECTS),
        items=spark.createDataFrame(list(items), schemas.ITEMS),
        ledger=spark.createDataFrame(list(ledger), schemas.LEDGER),
    )


def commands(spark, rows):
    return spark.createDataFrame(list(rows), schemas.COMMANDS)
