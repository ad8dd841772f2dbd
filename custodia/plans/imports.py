"""Bulk exchange jobs: import checks, dimension resolution, exports, legacy load, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia import schemas
from custodia.operators import audit, catalog, history, imports
from custodia.session import work_path
from custodia.sources.csv_files import write_csv
from custodia.sources.tables import read_table, scan_tables, snapshot_counts

_TRIM_SQL = r"regexp_replace({c}, '^[\t\n\x0B\f\r\p{{Z}}\x{{FEFF}}]+|[\t\n\x0B\f\r\p{{Z}}\x{{FEFF}}]+$', '', 'g')"


def _clean_sql(c: str) -> str:
    return f"nullif({_TRIM_SQL.format(c=c)}, '')"


IMPORT_ROW_MATCHING_SQL = f"""WITH r AS (
  SELECT file_name, row_no, {_clean_sql('description')} AS d, {_clean_sql('location')} AS l,
         {_clean_sql('part_id')} AS code FROM import_rows),
codes AS (SELECT part_id, min(id) AS id FROM equipment WHERE part_id IS NOT NULL GROUP BY part_id),
descs AS (SELECT description, count(*) AS n, min(id) AS id FROM equipment GROUP BY description)
SELECT r.file_name, r.row_no,
  CASE WHEN codes.id IS NOT NULL THEN 'update' WHEN descs.n IS NULL THEN 'insert'
       WHEN descs.n = 1 THEN 'update' ELSE 'ambiguous' END AS match,
  coalesce(codes.id, CASE WHEN descs.n = 1 THEN descs.id END) AS item_id
FROM r LEFT JOIN codes ON codes.part_id = r.code LEFT JOIN descs ON descs.description = r.d
WHERE r.d IS NOT NULL AND r.l IS NOT NULL"""

TABLE_SNAPSHOT_READ_SQL = """SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'projects', count(*) FROM projects
UNION ALL SELECT 'equipment', count(*) FROM equipment
UNION ALL SELECT 'item_transactions', count(*) FROM item_transactions"""


def _sheet_text_sql(c: str) -> str:
    t = _clean_sql(c)
    return f"CASE WHEN lower({t}) = 'nan' THEN NULL ELSE {t} END"


def _sheet_qty_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) OR {c} = 0 THEN NULL ELSE TRY_CAST(trunc({c}) AS INTEGER) END"


LEGACY_SHEET_LOAD_SQL = f"""WITH c AS (
  SELECT row_no, {_sheet_text_sql('part_id')} AS part_id, {_sheet_text_sql('description')} AS description,
    {_sheet_text_sql('category')} AS category, {_sheet_text_sql('location')} AS location,
    {_sheet_text_sql('sub_location')} AS sub_location, {_sheet_text_sql('notes')} AS notes,
    {_sheet_qty_sql('qty_found')} AS qty_found, {_sheet_qty_sql('qty_needed')} AS qty_needed
  FROM sheet_rows),
j AS (SELECT c.*, l.id AS location_id,
  CASE WHEN l.id IS NULL THEN 'location' WHEN c.description IS NULL THEN 'description' END AS skip
  FROM c LEFT JOIN locations l ON l.name = c.location)
SELECT row_no, skip AS skip_reason,
  CASE WHEN skip IS NULL THEN part_id END AS part_id,
  CASE WHEN skip IS NULL THEN description END AS description,
  CASE WHEN skip IS NULL THEN category END AS category,
  CASE WHEN skip IS NULL THEN location_id END AS location_id,
  CASE WHEN skip IS NULL THEN sub_location END AS sub_location,
  CASE WHEN skip IS NULL THEN qty_found END AS qty_found,
  CASE WHEN skip IS NULL THEN qty_needed END AS qty_needed,
  CASE WHEN skip IS NULL THEN notes END AS notes,
  CASE WHEN skip IS NULL THEN qty_found END AS qty_available
FROM j"""

CONSTRAINT_AUDIT_SQL = audit.CONSTRAINT_AUDIT_SQL


def import_row_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each uploaded row typed, with its first failing field in the fixed check order."""
    return imports.validate_import_rows(read_table(spark, root, "import_rows"))


def import_row_matching(spark: SparkSession, root: str) -> DataFrame:
    """Update, insert or ambiguous for each uploaded row, against the stored catalogue."""
    return imports.match_import_rows(read_table(spark, root, "equipment"),
                                     read_table(spark, root, "import_rows"))


def dimension_resolve(spark: SparkSession, root: str, user_id: int = 1,
                      out: str | None = None) -> DataFrame:
    """Find or create the locations, categories and projects the uploads name.

    New dimension rows are appended to copies of the three tables written
    under ``out`` (a new work folder by default); returns one row per
    (kind, name) with its id and whether it was created.
    """
    t = scan_tables(spark, root)
    names = imports.dimension_names(read_table(spark, root, "import_rows"))
    resolved, new_loc, new_cat, new_proj = imports.resolve_dimensions(t, names, user_id)
    out = out or work_path(spark, "dimension_resolve")
    resolved.write.mode("errorifexists").parquet(out + "/resolved")
    resolved = spark.read.parquet(out + "/resolved")
    new = resolved.where(F.col("created"))
    t.locations.unionByName(new.where(F.col("kind") == "location").select("id", "name")) \
        .write.mode("errorifexists").parquet(out + "/locations.parquet")
    t.categories.unionByName(new.where(F.col("kind") == "category").select("id", "name")) \
        .write.mode("errorifexists").parquet(out + "/categories.parquet")
    t.projects.unionByName(new.where(F.col("kind") == "project").select(
        "id", "name", F.lit("active").alias("status"),
        F.lit(user_id).cast("bigint").alias("created_by"))) \
        .write.mode("errorifexists").parquet(out + "/projects.parquet")
    return resolved


def legacy_sheet_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load legacy sheet rows: new categories and items are appended under ``out``.

    Returns one report row per sheet row with its skip reason, or the values
    loaded.
    """
    t = scan_tables(spark, root)
    report, new_categories, new_items = imports.load_legacy_sheet(
        t, read_table(spark, root, "sheet_rows"))
    out = out or work_path(spark, "legacy_sheet_load")
    t.categories.unionByName(new_categories).write.mode("errorifexists").parquet(
        out + "/categories.parquet")
    t.items.unionByName(new_items).write.mode("errorifexists").parquet(out + "/equipment.parquet")
    report.write.mode("errorifexists").parquet(out + "/report")
    return spark.read.parquet(out + "/report")


def catalog_export(spark: SparkSession, root: str, location: str | None = None,
                   search: str | None = None, out: str | None = None) -> DataFrame:
    """Write the filtered catalogue as a CSV folder in import column order, by description.

    Returns the exported rows as text.
    """
    rows = catalog.export_rows(scan_tables(spark, root), location, search)
    write_csv(rows, out or work_path(spark, "catalog_export"))
    return rows


def history_export(spark: SparkSession, root: str, viewer_id: int, viewer_role: str,
                   user_id: int | None = None, item_id: int | None = None,
                   search: str | None = None, action: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Write a viewer's scoped, filtered history as a CSV folder, newest first."""
    rows = history.history_export_rows(scan_tables(spark, root), viewer_id, viewer_role, user_id,
                                       item_id, search, action)
    write_csv(rows, out or work_path(spark, "history_export"))
    return rows


def table_snapshot_read(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the six stored tables, each read and checked against its schema."""
    return snapshot_counts(spark, root)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row breaking a key, uniqueness, not-null, value, length or reference rule."""
    return audit.constraint_violations(scan_tables(spark, root))


def csv_item_import(spark: SparkSession, root: str, user_id: int = 1,
                    out: str | None = None) -> DataFrame:
    """Validated bulk upsert of the uploaded rows in file order.

    Writes the new item, location, category and project tables and the
    per-file report under ``out``; returns one outcome row per uploaded row.
    """
    t = scan_tables(spark, root)
    out = out or work_path(spark, "csv_item_import")
    outcomes, report, new = imports.import_items(spark, t, read_table(spark, root, "import_rows"),
                                                 user_id, out + "/work")
    outcomes.write.mode("errorifexists").parquet(out + "/outcomes")
    report.write.mode("errorifexists").parquet(out + "/report")
    for name, df in new.as_dict().items():
        if name != "item_transactions":
            df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    return spark.read.parquet(out + "/outcomes")


def export_reimport_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the whole catalogue to CSV, import the files back, and list changed items.

    One row per item whose stored fields differ afterwards: id and the names
    of the changed columns (new items count as changed in every column).
    """
    from custodia.sources.csv_files import read_item_csv

    t = scan_tables(spark, root)
    out = out or work_path(spark, "export_reimport_roundtrip")
    write_csv(catalog.export_rows(t), out + "/export")
    rows, _report = read_item_csv(spark, out + "/export")
    rows = rows.withColumn("row_no", F.col("row_no").cast("int"))
    _outcomes, _rep, new = imports.import_items(spark, t, rows, 1, out + "/work")
    before = t.items.select(*[F.col(c).alias("b_" + c) for c in schemas.ITEM_COLUMNS])
    after = new.items.select(*[F.col(c).alias("a_" + c) for c in schemas.ITEM_COLUMNS])
    both = before.join(after, before["b_id"] == after["a_id"], "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col("b_" + c).eqNullSafe(F.col("a_" + c)), F.lit(c)) for c in schemas.ITEM_COLUMNS
        if c != "id"]))
    return (both.select(F.coalesce("b_id", "a_id").alias("id"), changed.alias("changed"))
            .where(F.size("changed") > 0))


CATALOG_EXPORT_SQL = """SELECT CAST(e.id AS VARCHAR) AS id, e.part_id, e.description, c.name AS category,
  l.name AS location, e.sub_location, CAST(e.qty_found AS VARCHAR) AS qty_found,
  CAST(e.qty_needed AS VARCHAR) AS qty_needed, CAST(e.qty_available AS VARCHAR) AS qty_available,
  CAST(e.low_stock_threshold AS VARCHAR) AS low_stock_threshold, p.name AS project, e.notes, """ + ", ".join(
    f"CAST(e.{c} AS VARCHAR) AS {c}" for c in schemas.EQUIPMENT_COLUMNS) + """
FROM equipment e JOIN locations l ON l.id = e.location_id
LEFT JOIN categories c ON c.id = e.category_id LEFT JOIN projects p ON p.id = e.project_id"""


def _row_checks_sql() -> str:
    """The import row checks as plain SQL, one CASE per field in the fixed check order."""
    def cell(c):
        return f"nullif({_TRIM_SQL.format(c=c)}, '')"

    def number(c):
        x = f"c_{c}"
        octal = (f"list_reduce(list_transform(string_split(substr({x}, 3), ''), "
                 f"lambda d: CAST(d AS BIGINT)), lambda a, b: a * 8 + b)")
        return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({x} AS DOUBLE) "
                f"WHEN regexp_full_match({x}, '0[xX][0-9a-fA-F]+|0[bB][01]+') "
                f"THEN CAST(TRY_CAST(lower({x}) AS BIGINT) AS DOUBLE) "
                f"WHEN regexp_full_match({x}, '0[oO][0-7]+') THEN CAST({octal} AS DOUBLE) END")

    def count_ok(c):
        n = f"n_{c}"
        return (f"(c_{c} IS NULL OR coalesce({n} >= 0 AND {n} = floor({n}) AND NOT isinf({n}), false))")

    checks = [("description", "c_description IS NOT NULL"), ("location", "c_location IS NOT NULL")]
    for f in imports.CORE_COUNTS + imports.EXTRA_COUNTS:
        checks.append((f, count_ok(f)))
    words = "'yes', 'true', '1', 'y', 'no', 'false', '0', 'n'"
    for f in imports.FLAG_FIELDS:
        checks.append((f, f"(c_{f} IS NULL OR lower(c_{f}) IN ({words}))"))
    for f in imports.DATE_FIELDS:
        checks.append((f, f"(c_{f} IS NULL OR regexp_full_match(c_{f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))"))
    checks.append(("calibration_alert_unit",
                   "(c_calibration_alert_unit IS NULL OR lower(c_calibration_alert_unit) IN ('days', 'months'))"))
    error = "CASE " + " ".join(f"WHEN NOT {ok} THEN '{name}'" for name, ok in checks) + " END"
    counts = imports.CORE_COUNTS + imports.EXTRA_COUNTS
    typed = ", ".join(
        f"CASE WHEN c_{f} IS NOT NULL AND {count_ok(f)} THEN TRY_CAST(n_{f} AS BIGINT) END AS {f}"
        for f in imports.CORE_COUNTS)
    return (f"WITH c AS (SELECT file_name, row_no, "
            + ", ".join(f"{cell(f)} AS c_{f}" for f in schemas.IMPORT_FIELDS)
            + " FROM import_rows), n AS (SELECT *, "
            + ", ".join(f"{number(f)} AS n_{f}" for f in counts)
            + f" FROM c) SELECT file_name, row_no, {error} AS error_field, {typed} FROM n")


IMPORT_ROW_VALIDATION_SQL = _row_checks_sql()
