"""Column functions checked against plain Python versions of the same rules."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from custodia.functions import alerts

# Cells as they arrive in uploads, including odd ones.
COUNT_CELLS = ["5", " 7 ", "5.0", "1e3", "0x10", "0o17", "0b101", "+5", "-3", "3.5", "abc", "1_0",
               "2147483648", "", None, " 12　", "﻿4", ".5", "5.", "-0", "1e-2", "0x",
               "Infinity", "NaN", "00012"]


def python_count(cell):
    if cell is None:
        return None, True
    s = re.sub(r"^[\t\n\x0b\f\r\s   -     　﻿]+|"
               r"[\t\n\x0b\f\r\s   -     　﻿]+$", "", cell)
    if s == "":
        return None, True
    v = None
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        v = float(s)
    else:
        for prefix, base in (("0x", 16), ("0o", 8), ("0b", 2)):
            if s[:2].lower() == prefix and len(s) > 2:
                try:
                    v = float(int(s[2:], base))
                except ValueError:
                    v = None
    if v is None or math.isinf(v) or v < 0 or v != math.floor(v):
        return None, False
    return int(v), True


@pytest.mark.parametrize("unit,value,next_date,expected", [
    ("months", 1, dt.date(2026, 3, 31), True),    # 28 Feb is on as_of
    ("months", 1, dt.date(2026, 4, 1), False),
    ("days", 10, dt.date(2026, 3, 10), True),
    (None, 10, dt.date(2026, 3, 10), True),
    ("days", -5, dt.date(2026, 2, 25), False),    # a negative lead moves the date later
    ("days", None, dt.date(2026, 1, 1), False),
    ("days", 3, None, False),
])
def test_calibration_due(spark, unit, value, next_date, expected):
    df = spark.createDataFrame([(next_date, value, unit)],
                               "maintenance_next date, calibration_alert_value int, calibration_alert_unit string")
    assert df.select(alerts.calibration_due("2026-02-28").alias("d")).first().d is expected


def test_low_stock_flag(spark):
    df = spark.createDataFrame([(3, 5), (5, 5), (6, 5), (0, None), (1, None), (None, 5)],
                               "qty_available int, low_stock_threshold int")
    assert [r.f for r in df.select(alerts.low_stock().alias("f")).collect()] == [
        True, True, False, True, False, None]


def test_large_and_prefixed_counts(spark):
    from pyspark.sql import functions as F

    from custodia.functions.parsing import parse_count

    cells = ["1e19", "1e30", "0x" + "f" * 20, "0x10", "0o17", "0b101", "7.5", "1e400", "5.0"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    value, ok = parse_count(F.col("cell"))
    got = [(r.v, r.ok) for r in df.select(value.alias("v"), ok.alias("ok")).collect()]
    assert got == [(None, True), (None, True), (None, True), (16, True), (15, True), (5, True), (None, False), (None, False), (5, True)]
