"""Typed parsing of uploaded text cells.

Each parser returns a pair of Columns: the typed value (NULL when blank or
invalid) and an ``ok`` flag that is false only for a non-blank cell that does
not parse. Cells are expected to be trimmed already (see ``clean_text``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional fraction, or a
# bare fraction, then an optional exponent.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
HEX_NUMERAL = r"^0[xX][0-9a-fA-F]+$"
OCTAL_NUMERAL = r"^0[oO][0-7]+$"
BINARY_NUMERAL = r"^0[bB][01]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Accepted flag spellings, compared lower-cased.
TRUE_WORDS = ["yes", "true", "1", "y"]
FALSE_WORDS = ["no", "false", "0", "n"]

# Accepted lead-time units.
ALERT_UNITS = ["days", "months"]


def _radix(cell: Column, pattern: str, base: int) -> Column:
    """Value of a prefixed integer of any length, as a double."""
    digits = F.regexp_extract_all(F.lower(F.substring(cell, 3, 1 << 30)), F.lit("(.)"), F.lit(1))
    value = F.aggregate(digits, F.lit(0.0), lambda sum_, d: sum_ * base + F.instr(F.lit("0123456789abcdef"), d) - 1)
    return F.when(cell.rlike(pattern), value)


def count_number(cell: Column) -> Column:
    """The numeric value of a count cell as a double, or NULL when it is no numeral."""
    as_double = F.when(cell.rlike(DECIMAL_NUMERAL), cell.try_cast("double"))
    return F.coalesce(as_double, _radix(cell, HEX_NUMERAL, 16), _radix(cell, OCTAL_NUMERAL, 8),
                      _radix(cell, BINARY_NUMERAL, 2))


def count_from_number(cell: Column, value: Column) -> tuple[Column, Column]:
    """(bigint value, ok) from a cell and its ``count_number``: a whole number >= 0.

    A number that is too large to store is valid, but has no value.
    """
    whole = F.coalesce(value.isNotNull() & (value >= 0) & (value != float("inf"))
                       & (value % 1 == 0), F.lit(False))
    ok = cell.isNull() | whole
    typed = F.when(cell.isNotNull() & whole, value.try_cast("bigint"))
    return typed, ok


def parse_count(cell: Column) -> tuple[Column, Column]:
    """A whole number >= 0 written as a decimal numeral or a 0x, 0o or 0b integer.

    ``5.0``, ``1e3``, ``0x10`` and ``+5`` pass; ``-3``, ``3.5`` and ``abc``
    fail. Returns (bigint value, ok). For many cells at once, compute
    ``count_number`` in its own projection first and use ``count_from_number``.
    """
    return count_from_number(cell, count_number(cell))


def parse_flag(cell: Column) -> tuple[Column, Column]:
    """yes/true/1/y or no/false/0/n in any case; blank is NULL."""
    low = F.lower(cell)
    typed = F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))
    ok = cell.isNull() | low.isin(TRUE_WORDS + FALSE_WORDS)
    return typed, ok


def parse_date(cell: Column) -> tuple[Column, Column]:
    """Exactly YYYY-MM-DD; an impossible calendar date passes the shape check with a NULL value."""
    ok = cell.isNull() | cell.rlike(ISO_DATE)
    # Year 0000 does not exist in the calendar the dates are stored in.
    typed = F.when(cell.rlike(ISO_DATE) & ~cell.startswith("0000"), cell.try_cast("date"))
    return typed, ok


def parse_alert_unit(cell: Column) -> tuple[Column, Column]:
    """Lower-cased days or months; blank is NULL."""
    low = F.lower(cell)
    ok = cell.isNull() | low.isin(ALERT_UNITS)
    return F.when(low.isin(ALERT_UNITS), low), ok


def opening_stock(available: Column, found: Column) -> Column:
    """Stock of a new item: available, else found, else 0."""
    return F.coalesce(available, found, F.lit(0))
