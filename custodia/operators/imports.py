"""Bulk item import: typing and checking uploaded rows, matching them to the catalogue,
resolving dimension names, and the one-off legacy sheet load.

Everything here is a column expression or an aggregate-then-join, so a file's
rows are checked in parallel and the catalogue is reduced to one row per code
and per description before it meets the uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia import schemas
from custodia.functions import parsing
from custodia.functions.text import clean_text
from custodia.operators.upload_matching import match_in_order
from custodia.sources.tables import Tables

CORE_COUNTS = ["qty_found", "qty_needed", "qty_available", "low_stock_threshold"]
EXTRA_COUNTS = ["maintenance_freq_months", "calibration_alert_value"]
FLAG_FIELDS = ["label_printed", "calibration_required", "training_required"]
DATE_FIELDS = ["maintenance_next", "maintenance_last", "date_of_purchase", "date_in_service"]
# Fields checked in this order; the first failure is the row's error.
CHECK_ORDER = (["description", "location"] + CORE_COUNTS + EXTRA_COUNTS + FLAG_FIELDS
               + DATE_FIELDS + ["calibration_alert_unit"])

# Import columns copied as text onto an item.
TEXT_FIELDS = ["sub_location", "notes", "serial_number", "manufacturer", "manufacturer_contact",
               "owner", "device_status", "calibration_method", "service_provider",
               "service_provider_contact", "training_material", "trainer"]


def typed_import_rows(raw: DataFrame) -> DataFrame:
    """Trim every import cell and type it; add ``error_field`` (first failing check, or NULL).

    Adds ``c_<field>`` for the trimmed text of every import field and typed
    columns ``t_<field>`` for counts, flags, dates and the unit. The work is
    staged as successive projections (trim, then numerals, then checks) so
    each regular expression runs once per cell.
    """
    cleaned = raw.select(*[c for c in raw.columns if c not in schemas.IMPORT_FIELDS],
                         *[clean_text(F.col(f)).alias("c_" + f) for f in schemas.IMPORT_FIELDS])
    counts = CORE_COUNTS + EXTRA_COUNTS
    numbered = cleaned.select("*", *[parsing.count_number(F.col("c_" + f)).alias("n_" + f)
                                     for f in counts])
    checks: list[tuple[str, Column]] = [
        ("description", F.col("c_description").isNotNull()),
        ("location", F.col("c_location").isNotNull()),
    ]
    typed = []
    for f in counts:
        value, ok = parsing.count_from_number(F.col("c_" + f), F.col("n_" + f))
        typed.append(value.alias("t_" + f))
        checks.append((f, ok))
    for f in FLAG_FIELDS:
        value, ok = parsing.parse_flag(F.col("c_" + f))
        typed.append(value.alias("t_" + f))
        checks.append((f, ok))
    for f in DATE_FIELDS:
        value, ok = parsing.parse_date(F.col("c_" + f))
        typed.append(value.alias("t_" + f))
        checks.append((f, ok))
    value, ok = parsing.parse_alert_unit(F.col("c_calibration_alert_unit"))
    typed.append(value.alias("t_calibration_alert_unit"))
    checks.append(("calibration_alert_unit", ok))
    flagged = numbered.select("*", *typed, *[ok.alias("ok_" + name) for name, ok in checks])
    error = F.lit(None).cast("string")
    for name, _ in reversed(checks):
        error = F.when(~F.col("ok_" + name), F.lit(name)).otherwise(error)
    return flagged.select(*[c for c in flagged.columns if not c.startswith(("ok_", "n_"))],
                          error.alias("error_field"))


def validate_import_rows(raw: DataFrame) -> DataFrame:
    """One row per import row: its first failing field and the four typed core counts."""
    typed = typed_import_rows(raw)
    return typed.select("file_name", "row_no", "error_field",
                        *[F.col("t_" + f).alias(f) for f in CORE_COUNTS])


def match_import_rows(items: DataFrame, raw: DataFrame) -> DataFrame:
    """Update, insert or ambiguous for each import row with a description and a location.

    A code equal to some stored ``part_id`` updates the lowest such id.
    Otherwise the trimmed description is compared exactly with stored
    descriptions: one hit updates it, none inserts, several are ambiguous.
    """
    rows = (raw.select("file_name", "row_no", clean_text(F.col("description")).alias("_desc"),
                       clean_text(F.col("location")).alias("_loc"),
                       clean_text(F.col("part_id")).alias("_code"))
            .where(F.col("_desc").isNotNull() & F.col("_loc").isNotNull()))
    by_code = (items.where(F.col("part_id").isNotNull()).groupBy(F.col("part_id").alias("_code"))
               .agg(F.min("id").alias("_code_id")))
    by_desc = (items.groupBy(F.col("description").alias("_desc"))
               .agg(F.count(F.lit(1)).alias("_hits"), F.min("id").alias("_desc_id")))
    joined = rows.join(by_code, "_code", "left").join(by_desc, "_desc", "left")
    match = (F.when(F.col("_code_id").isNotNull(), F.lit("update"))
             .when(F.col("_hits").isNull(), F.lit("insert"))
             .when(F.col("_hits") == 1, F.lit("update"))
             .otherwise(F.lit("ambiguous")))
    item_id = F.coalesce(F.col("_code_id"), F.when(F.col("_hits") == 1, F.col("_desc_id")))
    return joined.select("file_name", "row_no", match.alias("match"), item_id.alias("item_id"))


def dimension_names(raw: DataFrame) -> DataFrame:
    """(kind, name) named by import rows that pass the core checks, with first file position.

    A row passes when description and location are present and the four core
    counts are blank or valid.
    """
    cells = ["description", "location", "category", "project"] + CORE_COUNTS
    cleaned = raw.select("file_name", "row_no", *[clean_text(F.col(c)).alias("c_" + c)
                                                  for c in cells])
    numbered = cleaned.select("*", *[parsing.count_number(F.col("c_" + f)).alias("n_" + f)
                                     for f in CORE_COUNTS])
    ok = F.col("c_description").isNotNull() & F.col("c_location").isNotNull()
    for f in CORE_COUNTS:
        ok = ok & parsing.count_from_number(F.col("c_" + f), F.col("n_" + f))[1]
    named = numbered.where(ok).select(
        F.struct("file_name", "row_no").alias("_first"),
        F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col("c_" + kind).alias("name"))
                            for kind in ("location", "category", "project")])).alias("_d"))
    return (named.where(F.col("_d.name").isNotNull())
            .groupBy(F.col("_d.kind").alias("kind"), F.col("_d.name").alias("name"))
            .agg(F.min("_first").alias("_first")))


def _rows_before(rows: DataFrame) -> DataFrame:
    """Per upload file, how many row numbers the files before it take up (``_before``).

    Added to a row's own number, this numbers the rows of all files without
    collisions. Only one row per file enters the window.
    """
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy("file_name").agg(F.max("row_no").cast("bigint").alias("_rows")).select(
        "file_name", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))


def resolve_dimensions(t: Tables, names: DataFrame, user_id: int = 1):
    """Find or create each (kind, name): stored names match exactly; a new name gets a new id.

    Returns (resolved, new_locations, new_categories, new_projects). New ids
    lie above the highest stored id of the kind and follow each name's first
    position among the uploads. A project name held by several
    projects resolves to the lowest id. New projects are active and record
    ``user_id`` as creator.
    """
    stored = (t.locations.select(F.lit("location").alias("kind"), "name", "id")
              .unionByName(t.categories.select(F.lit("category").alias("kind"), "name", "id"))
              .unionByName(t.projects.select(F.lit("project").alias("kind"), "name", "id"))
              .groupBy("kind", "name").agg(F.min("id").alias("id")))
    tops = (t.locations.select(F.lit("location").alias("kind"), "id")
            .unionByName(t.categories.select(F.lit("category").alias("kind"), "id"))
            .unionByName(t.projects.select(F.lit("project").alias("kind"), "id"))
            .groupBy("kind").agg(F.max("id").alias("_top")))
    joined = names.join(stored, ["kind", "name"], "left")
    new = joined.where(F.col("id").isNull()).drop("id")
    # A new name's id comes from the upload row that first names it; a row names at
    # most one name of each kind, so ids are new and distinct.
    files = _rows_before(names.select("_first.file_name", "_first.row_no"))
    new = (new.join(tops, "kind", "left")
           .join(files, F.col("_first.file_name") == files["file_name"])
           .withColumn("id", F.coalesce(F.col("_top"), F.lit(0))
                       + F.col("_before") + F.col("_first.row_no"))
           .select("kind", "name", "id", F.lit(True).alias("created")))
    found = joined.where(F.col("id").isNotNull()).select("kind", "name", "id",
                                                          F.lit(False).alias("created"))
    resolved = found.unionByName(new)
    new_locations = new.where(F.col("kind") == "location").select("id", "name")
    new_categories = new.where(F.col("kind") == "category").select("id", "name")
    new_projects = new.where(F.col("kind") == "project").select(
        "id", "name", F.lit("active").alias("status"), F.lit(user_id).cast("bigint").alias("created_by"))
    return resolved, new_locations, new_categories, new_projects


# ---------------------------------------------------------------- legacy sheet

def _sheet_text(col: str) -> Column:
    t = clean_text(F.col(col))
    return F.when(F.lower(t) != "nan", t)


def _sheet_qty(col: str) -> Column:
    c = F.col(col)
    return F.when(c.isNotNull() & ~F.isnan(c) & (c != 0), c.try_cast("int"))


def load_legacy_sheet(t: Tables, sheet: DataFrame):
    """Clean legacy spreadsheet rows and split them into loaded and skipped ones.

    Text cells that are NULL, blank or 'nan' become NULL; quantities that are
    NULL, NaN, 0 or too large to store become NULL. A row is skipped for its location when the
    cleaned location is not a stored name, else for a missing description.
    Returns (report, new_categories, new_items): the report has one row per
    sheet row; new categories are the sorted distinct cleaned categories of
    all rows that are not stored yet; new items get ids above the stored ones.
    """
    clean = sheet.select(
        "row_no", *[_sheet_text(c).alias(c) for c in
                    ("part_id", "description", "category", "location", "sub_location", "notes")],
        _sheet_qty("qty_found").alias("qty_found"), _sheet_qty("qty_needed").alias("qty_needed"))
    loc = F.broadcast(t.locations.select(F.col("name").alias("location"),
                                         F.col("id").alias("location_id")))
    located = clean.join(loc, "location", "left")
    skip = (F.when(F.col("location_id").isNull(), F.lit("location"))
            .when(F.col("description").isNull(), F.lit("description")))
    loaded_cols = ["part_id", "description", "category", "location_id", "sub_location",
                   "qty_found", "qty_needed", "notes"]
    report = located.select(
        "row_no", skip.alias("skip_reason"),
        *[F.when(skip.isNull(), F.col(c)).alias(c) for c in loaded_cols],
        F.when(skip.isNull(), F.col("qty_found")).alias("qty_available"))

    top_cat = t.categories.agg(F.max("id").alias("_top"))
    wanted = (clean.where(F.col("category").isNotNull()).select(F.col("category").alias("name"))
              .distinct().join(t.categories.select("name"), "name", "left_anti"))
    new_categories = (wanted.crossJoin(F.broadcast(top_cat))
                      .withColumn("id", F.coalesce("_top", F.lit(0)) + F.row_number().over(
                          Window.orderBy("name")))
                      .select("id", "name"))
    cats = t.categories.select("id", "name").unionByName(new_categories)

    top_item = t.items.agg(F.max("id").alias("_top"))
    loaded = (report.where(F.col("skip_reason").isNull())
              .join(cats.select(F.col("name").alias("category"), F.col("id").alias("category_id")),
                    "category", "left")
              .crossJoin(F.broadcast(top_item))
              .withColumn("id", F.coalesce("_top", F.lit(0)) + F.col("row_no")))
    new_items = loaded.select(*[
        F.col(n).cast(dt).alias(n) if n in loaded.columns else F.lit(None).cast(dt).alias(n)
        for n, dt in schemas.ITEM_CORE_FIELDS + schemas.EQUIPMENT_FIELDS])
    return report, new_categories, new_items


# ---------------------------------------------------------------- upsert

# Limits past which a typed value cannot be stored: the value is refused at write.
INT_MAX = 2_147_483_647
TEXT_LIMITS = {"part_id": 100, "device_status": 100, "calibration_alert_unit": 10,
               "sub_location": 255, "serial_number": 255, "manufacturer": 255, "owner": 255,
               "service_provider": 255, "trainer": 255}

def _write_error(typed: DataFrame) -> Column:
    """The first field whose typed value cannot be stored (impossible date, oversize number
    or overlong text), else NULL."""
    err = F.lit(None).cast("string")
    checks = []
    for f in CORE_COUNTS + EXTRA_COUNTS:
        # A number beyond 64 bits is valid too, but has no typed value at all.
        checks.append((f, (F.col("t_" + f) > INT_MAX) | (F.col("c_" + f).isNotNull() & F.col("t_" + f).isNull())))
    for f in DATE_FIELDS:
        checks.append((f, F.col("c_" + f).isNotNull() & F.col("t_" + f).isNull()))
    for f, n in TEXT_LIMITS.items():
        checks.append((f, F.length("c_" + f) > n))
    for name, bad in reversed(checks):
        err = F.when(F.coalesce(bad, F.lit(False)), F.lit(name)).otherwise(err)
    return err


def import_items(spark, t: Tables, raw: DataFrame, user_id: int = 1, path: str | None = None):
    """Validated upsert of uploaded rows in file order (file name, then row number).

    Rows failing a check are reported and the rest proceed. Locations,
    categories and projects named by rows passing the core checks are found
    or created first. Each row then updates the item with its code (lowest
    id), else the one item with its description, inserts a new item when
    none has it, or is AMBIGUOUS. An update overwrites every field, so a
    blank cell clears it; only ``part_id`` and ``project_id`` survive a
    blank. Stock is qty_available, else qty_found, else 0. No ledger rows.

    Rows interact only through codes, descriptions and the items holding
    them; ``upload_matching`` follows each of these in file order. Returns
    (outcomes, report, new_tables).
    """
    from custodia.session import work_path

    path = path or work_path(spark, "import_items")
    typed = typed_import_rows(raw).withColumn("write_error", F.lit(None).cast("string"))
    typed = typed.withColumn("write_error", _write_error(typed))
    typed.write.mode("errorifexists").parquet(path + "/typed")
    typed = spark.read.parquet(path + "/typed")

    # Names of rows that pass the core checks, taken from the typed rows.
    core = ["description", "location"] + CORE_COUNTS
    passed = typed.where(F.col("error_field").isNull() | ~F.col("error_field").isin(core))
    names = (passed.select(F.struct("file_name", "row_no").alias("_first"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col("c_" + k).alias("name"))
        for k in ("location", "category", "project")])).alias("_d"))
        .where(F.col("_d.name").isNotNull())
        .groupBy(F.col("_d.kind").alias("kind"), F.col("_d.name").alias("name"))
        .agg(F.min("_first").alias("_first")))
    resolved, new_loc, new_cat, new_proj = resolve_dimensions(t, names, user_id)
    resolved.write.mode("errorifexists").parquet(path + "/resolved")
    resolved = spark.read.parquet(path + "/resolved")

    good = typed.where(F.col("error_field").isNull())
    files = _rows_before(good)
    top = t.items.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    rows = (good.join(files, "file_name").crossJoin(F.broadcast(top))
            .select("file_name", "row_no", F.col("c_part_id").alias("code"),
                    F.col("c_description").alias("desc"), "write_error",
                    (F.col("_top") + F.col("_before") + F.col("row_no")).alias("new_id")))
    codes = rows.where(F.col("code").isNotNull()).select(F.col("code").alias("part_id")).distinct()
    descs = rows.select(F.col("desc").alias("description")).distinct()
    reach = (t.items.join(codes, "part_id", "left_semi")
             .unionByName(t.items.join(descs, "description", "left_semi"))
             .select(F.col("id").alias("item_id"), F.col("part_id").alias("code"),
                     F.col("description").alias("desc")).distinct())
    folded = match_in_order(rows, reach)
    folded.write.mode("errorifexists").parquet(path + "/fold")
    folded = spark.read.parquet(path + "/fold")

    refused = typed.where(F.col("error_field").isNotNull()).select(
        "file_name", "row_no", F.lit("error").alias("outcome"), F.lit(None).cast("bigint").alias("item_id"),
        F.col("error_field").alias("error"))
    outcomes = folded.unionByName(refused)
    report = outcomes.groupBy("file_name").agg(
        F.count_if(F.col("outcome") == "created").alias("created"),
        F.count_if(F.col("outcome") == "updated").alias("updated"),
        F.count(F.lit(1)).alias("total"),
        F.sort_array(F.collect_list(F.when(F.col("outcome") == "error",
                                           F.struct("row_no", "error")))).alias("errors"))

    # Final values: the last successful row per item sets every field.
    done = outcomes.where(F.col("outcome").isin("created", "updated")).select("file_name", "row_no", "item_id")
    vals = typed.join(done, ["file_name", "row_no"])
    ids = {k: resolved.where(F.col("kind") == k).select(F.col("name").alias("_n_" + k), F.col("id").alias("_id_" + k))
           for k in ("location", "category", "project")}
    vals = (vals.join(ids["location"], vals["c_location"] == ids["location"]["_n_location"], "left")
            .join(ids["category"], vals["c_category"] == ids["category"]["_n_category"], "left")
            .join(ids["project"], vals["c_project"] == ids["project"]["_n_project"], "left"))
    order = F.struct("file_name", "row_no")
    field_values = {
        "description": F.col("c_description"), "location_id": F.col("_id_location"),
        "category_id": F.col("_id_category"),
        "qty_available": F.coalesce("t_qty_available", "t_qty_found", F.lit(0)).cast("int"),
        "qty_found": F.col("t_qty_found").cast("int"), "qty_needed": F.col("t_qty_needed").cast("int"),
        "low_stock_threshold": F.col("t_low_stock_threshold").cast("int"),
        "maintenance_freq_months": F.col("t_maintenance_freq_months").cast("int"),
        "calibration_alert_value": F.col("t_calibration_alert_value").cast("int"),
        "calibration_alert_unit": F.col("t_calibration_alert_unit"),
    }
    for f in TEXT_FIELDS:
        field_values[f] = F.col("c_" + f)
    for f in FLAG_FIELDS + DATE_FIELDS:
        field_values[f] = F.col("t_" + f)
    last = vals.groupBy("item_id").agg(
        F.max_by(F.struct(*[v.alias(k) for k, v in field_values.items()]), order).alias("v"),
        F.max_by(F.col("c_part_id"), F.when(F.col("c_part_id").isNotNull(), order)).alias("_code"),
        F.max_by(F.col("_id_project"), F.when(F.col("_id_project").isNotNull(), order)).alias("_proj"))
    merged = t.items.join(last.withColumnRenamed("item_id", "id"), "id", "full")
    cols = []
    for name, dtype in schemas.ITEM_CORE_FIELDS + schemas.EQUIPMENT_FIELDS:
        if name == "id":
            cols.append(F.col("id"))
        elif name == "part_id":
            cols.append(F.coalesce("_code", "part_id").alias(name))
        elif name == "project_id":
            cols.append(F.coalesce("_proj", "project_id").alias(name))
        elif name in field_values:
            cols.append(F.when(F.col("v").isNotNull(), F.col("v." + name)).otherwise(F.col(name))
                        .cast(dtype).alias(name))
        else:
            cols.append(F.col(name))
    new_items = merged.select(*cols)
    new_tables = t.replace(
        items=new_items,
        locations=t.locations.unionByName(new_loc),
        categories=t.categories.unionByName(new_cat),
        projects=t.projects.unionByName(new_proj))
    return outcomes, report, new_tables
