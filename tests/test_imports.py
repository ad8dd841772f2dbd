"""Upload reading, row checks, matching and the upsert, on small made-up uploads."""

import os

from pyspark.sql import functions as F

from custodia import schemas
from custodia.operators import imports
from custodia.plans import imports as jobs
from custodia.sources.csv_files import read_item_csv
from ledger_cases import item_row, tables
from oracle import assert_same


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_read_binds_by_header(spark, scratch_dir):
    up = os.path.join(scratch_dir, "uploads")
    _write(up, "a/one.csv",
           " Description ,LOCATION,qty_found,unknown,qty_found\r\n"
           "Scope, Lab 01 ,1,x,2\r\n"
           "\"Probe, long\",\"Lab \"\"B\"\"\",3\r\n"
           " , ,\r\n"
           "\"multi\nline\",Lab 01,,z,9\r\n")
    _write(up, "b/two.csv", "location,description\nStore,Cable\n")
    _write(up, "c/empty.csv", "description,location\r\n")
    rows, report = read_item_csv(spark, up)
    got = {(r.file_name, r.row_no): (r.description, r.location, r.qty_found)
           for r in rows.collect()}
    assert got == {
        ("a/one.csv", 2): ("Scope", "Lab 01", "2"),
        ("a/one.csv", 3): ("Probe, long", 'Lab "B"', None),
        ("a/one.csv", 4): ("multi\nline", "Lab 01", "9"),
        ("b/two.csv", 2): ("Cable", "Store", None),
    }
    assert [r.file_name for r in report.collect()] == ["c/empty.csv"]


def _rows(spark, records):
    full = []
    for i, rec in enumerate(records):
        row = {c: None for c in schemas.IMPORT_ROWS.fieldNames()}
        row.update(file_name="f.csv", row_no=i + 2, **rec)
        full.append(tuple(row[c] for c in schemas.IMPORT_ROWS.fieldNames()))
    return spark.createDataFrame(full, schemas.IMPORT_ROWS)


def test_first_failing_field_in_check_order(spark):
    raw = _rows(spark, [
        {"description": " ", "location": "", "qty_found": "abc"},
        {"description": "A", "location": "L", "qty_found": "-3", "label_printed": "maybe"},
        {"description": "A", "location": "L", "label_printed": "maybe", "maintenance_next": "31-01-2026"},
        {"description": "A", "location": "L", "maintenance_next": "31-01-2026"},
        {"description": "A", "location": "L", "calibration_alert_unit": "Weeks"},
        {"description": "A", "location": "L", "label_printed": "Yes", "maintenance_next": "2026-01-31",
         "maintenance_freq_months": "30", "calibration_alert_unit": "days", "qty_found": " 7 "},
    ])
    got = [(r.row_no, r.error_field, r.qty_found) for r in
           imports.validate_import_rows(raw).orderBy("row_no").collect()]
    assert got == [(2, "description", None), (3, "qty_found", None), (4, "label_printed", None),
                   (5, "maintenance_next", None), (6, "calibration_alert_unit", None), (7, None, 7)]


def test_matching_against_sql(spark, odd):
    assert_same(jobs.import_row_matching(spark, odd), jobs.IMPORT_ROW_MATCHING_SQL, odd)


def test_upsert_sees_earlier_rows(spark):
    t = tables(spark, [item_row(1, 5, description="Scope"), item_row(2, 5, description="Twin"),
                       item_row(3, 5, description="Twin")])
    t = t.replace(items=t.items.withColumn("part_id", F.when(F.col("id") == 1, "P-1")))
    raw = _rows(spark, [
        {"description": "New thing", "location": "Lab 01", "qty_found": "4"},
        {"description": "New thing", "location": "Lab 01", "qty_found": "6"},   # updates the row above
        {"description": "Renamed", "location": "Lab 01", "part_id": "P-1"},     # by code
        {"description": "Scope", "location": "Lab 01"},                          # name gone: insert
        {"description": "Twin", "location": "Annex"},                             # two items
        {"description": "Dated", "location": "Lab 01", "maintenance_next": "2026-02-30"},
        {"description": "Many", "location": "Lab 01", "qty_found": "99999999999999999999"},
        {"description": "Some", "location": "Lab 01", "maintenance_freq_months": "2147483648"},
    ])
    outcomes, report, new = imports.import_items(spark, t, raw, user_id=1)
    got = {r.row_no: (r.outcome, r.error) for r in outcomes.collect()}
    assert got[2][0] == "created" and got[3][0] == "updated"
    assert got[4][0] == "updated" and got[5][0] == "created"
    assert got[6] == ("error", "AMBIGUOUS") and got[7] == ("error", "maintenance_next")
    assert got[8] == ("error", "qty_found") and got[9] == ("error", "maintenance_freq_months")
    items = {r.id: r for r in new.items.collect()}
    assert items[1].description == "Renamed" and items[1].part_id == "P-1"
    created = [r for r in items.values() if r.description == "New thing"]
    assert len(created) == 1 and created[0].qty_available == 6
    # Names are resolved before matching, so the ambiguous row still adds its location.
    assert "Annex" in {r.name for r in new.locations.collect()}
    rep = report.first()
    assert (rep.created, rep.updated, rep.total) == (2, 2, 8)


def test_new_names_get_distinct_ids_after_a_very_long_file(spark):
    # Made-up uploads: the first file's row number is as high as in a file of ten million rows.
    names = spark.createDataFrame(
        [("location", "Attic", ("a.csv", 10_000_002)), ("location", "Cellar", ("b.csv", 2)), ("location", "Lab 01", ("b.csv", 3))],
        "kind string, name string, _first struct<file_name:string, row_no:int>")
    resolved = imports.resolve_dimensions(tables(spark, [item_row(1, 5)]), names)[0]
    ids = {r.name: r.id for r in resolved.collect()}
    assert ids["Lab 01"] == 1 and 2 < ids["Attic"] < ids["Cellar"]
