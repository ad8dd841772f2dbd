"""Declared schemas of the stored tables and of the request inputs.

Every table is read with one of these schemas; nothing is inferred from the
files. Ids are 64-bit, quantities 32-bit, timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct([
    ("id", LONG), ("email", STR), ("full_name", STR), ("user_role", STR), ("external_sub", STR),
])

LOCATIONS = _struct([("id", LONG), ("name", STR)])

CATEGORIES = _struct([("id", LONG), ("name", STR)])

PROJECTS = _struct([("id", LONG), ("name", STR), ("status", STR), ("created_by", LONG)])

# The twelve columns an item had before equipment details existed.
ITEM_CORE_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", LONG), ("part_id", STR), ("description", STR), ("category_id", LONG),
    ("location_id", LONG), ("sub_location", STR), ("qty_found", INT), ("qty_needed", INT),
    ("notes", STR), ("qty_available", INT), ("low_stock_threshold", INT), ("project_id", LONG),
]

# The twenty equipment detail columns, in stored (and export) order.
EQUIPMENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("serial_number", STR), ("manufacturer", STR), ("manufacturer_contact", STR), ("owner", STR),
    ("device_status", STR), ("label_printed", BOOL), ("calibration_required", BOOL),
    ("calibration_method", STR), ("maintenance_next", DATE), ("maintenance_last", DATE),
    ("maintenance_freq_months", INT), ("calibration_alert_value", INT),
    ("calibration_alert_unit", STR), ("service_provider", STR), ("service_provider_contact", STR),
    ("training_required", BOOL), ("training_material", STR), ("trainer", STR),
    ("date_of_purchase", DATE), ("date_in_service", DATE),
]

ITEMS_CORE = _struct(ITEM_CORE_FIELDS)
ITEMS = _struct(ITEM_CORE_FIELDS + EQUIPMENT_FIELDS)
ITEM_COLUMNS = [n for n, _ in ITEM_CORE_FIELDS + EQUIPMENT_FIELDS]
EQUIPMENT_COLUMNS = [n for n, _ in EQUIPMENT_FIELDS]

LEDGER = _struct([
    ("id", LONG), ("item_id", LONG), ("user_id", LONG), ("project_id", LONG), ("action", STR),
    ("created_at", TS), ("status", STR), ("qty", INT), ("notes", STR), ("cancelled_at", TS),
    ("cancelled_by", LONG), ("to_user_id", LONG), ("source_tx_id", LONG),
])
LEDGER_COLUMNS = LEDGER.fieldNames()

COMMANDS = _struct([
    ("seq", LONG), ("ts", TS), ("user_id", LONG), ("role", STR), ("action", STR),
    ("item_id", LONG), ("qty", INT), ("notes", STR), ("borrow_id", LONG), ("to_user_id", LONG),
    ("project_id", LONG), ("tx_id", LONG),
])
COMMAND_COLUMNS = COMMANDS.fieldNames()
# A later log, whose undos may name an earlier command instead of a ledger row.
FOLLOWUP_COMMANDS = _struct([(f.name, f.dataType) for f in COMMANDS] + [("undo_seq", LONG)])

# Import fields as they appear in an uploaded CSV, all text.
IMPORT_FIELDS = [
    "description", "location", "part_id", "category", "project", "sub_location", "qty_found",
    "qty_needed", "qty_available", "low_stock_threshold", "notes",
] + EQUIPMENT_COLUMNS

IMPORT_ROWS = _struct([("file_name", STR), ("row_no", INT)] + [(f, STR) for f in IMPORT_FIELDS])

CLAIMS = _struct([
    ("seq", LONG), ("sub", STR), ("token_use", STR), ("client_id", STR), ("aud", STR),
    ("username", STR), ("provider_username", STR), ("email", STR), ("name", STR),
    ("groups", T.ArrayType(STR)),
])

SHEET_ROWS = _struct([
    ("row_no", LONG), ("part_id", STR), ("description", STR), ("category", STR),
    ("location", STR), ("sub_location", STR), ("qty_found", T.DoubleType()),
    ("qty_needed", T.DoubleType()), ("notes", STR),
])

# Stored tables by file name. The item master is stored as "equipment".
STORED = {
    "users": USERS,
    "locations": LOCATIONS,
    "categories": CATEGORIES,
    "projects": PROJECTS,
    "equipment": ITEMS,
    "item_transactions": LEDGER,
}

INPUTS = {
    "commands": COMMANDS,
    "followup_commands": FOLLOWUP_COMMANDS,
    "import_rows": IMPORT_ROWS,
    "identity_claims": CLAIMS,
    "sheet_rows": SHEET_ROWS,
}

# Allowed values of the enumerated columns.
USER_ROLES = ["admin", "manager", "employee"]
PROJECT_STATUSES = ["active", "completed"]
LEDGER_ACTIONS = [
    "take", "borrow", "return", "assign_to_project", "release_from_project", "breakdown",
    "transfer",
]
LEDGER_STATUSES = ["active", "returned", "broken", "transferred"]
COMMAND_ACTIONS = LEDGER_ACTIONS + ["undo"]
