"""Item catalogue: the joined item view, filters, pages and per-dimension counts.

Locations and categories are fixed, short lists, so they are broadcast. The
project and user tables grow with the data and are joined without a hint;
adaptive execution broadcasts them only when their measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia import schemas
from custodia.functions.alerts import calibration_due, low_stock
from custodia.functions.text import contains_ignoring_case
from custodia.session import saved
from custodia.sources.tables import Tables

CATALOG_COLUMNS = [
    "id", "part_id", "description", "category", "location", "sub_location", "qty_found",
    "qty_needed", "qty_available", "low_stock_threshold", "low_stock", "maintenance_next",
    "calibration_due", "notes", "project",
]

# Export column order, which is also the order the import accepts.
EXPORT_COLUMNS = [
    "id", "part_id", "description", "category", "location", "sub_location", "qty_found",
    "qty_needed", "qty_available", "low_stock_threshold", "project", "notes",
] + schemas.EQUIPMENT_COLUMNS


def _located(t: Tables, items: DataFrame) -> DataFrame:
    """Item rows whose location exists, with the location name."""
    loc = F.broadcast(t.locations.select(F.col("id").alias("location_id"),
                                         F.col("name").alias("location")))
    return items.join(loc, "location_id", "inner")


def _with_names(t: Tables, rows: DataFrame, bounded: bool = False) -> DataFrame:
    """Attach category and project names (NULL when unset or unmatched).

    With ``bounded`` the rows are a page of known small size: only the
    projects it names are picked out, with the page broadcast, and those are
    broadcast back, so the project table is scanned but never shuffled.
    """
    cat = F.broadcast(t.categories.select(F.col("id").alias("category_id"),
                                          F.col("name").alias("category")))
    proj = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    if bounded:
        wanted = F.broadcast(rows.select("project_id").where(F.col("project_id").isNotNull()))
        proj = F.broadcast(proj.join(wanted.distinct(), "project_id", "left_semi"))
    return rows.join(cat, "category_id", "left").join(proj, "project_id", "left")


def _named(t: Tables, items: DataFrame) -> DataFrame:
    """Attach location (inner), category and project (left) names to item rows."""
    return _with_names(t, _located(t, items))


def with_flags(items: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return (items.withColumn("low_stock", low_stock())
            .withColumn("calibration_due", calibration_due(as_of)))


def item_catalog(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Every item whose location exists, with dimension names and both alert flags."""
    return with_flags(_named(t, t.items), as_of).select(*CATALOG_COLUMNS)


def filter_items(catalog: DataFrame, location: str | None = None, search: str | None = None,
                 low_stock_only: bool = False, calibration_due_only: bool = False) -> DataFrame:
    """AND the given filters; an empty value or a switch that is off means no filter."""
    out = catalog
    if location:
        out = out.where(F.col("location") == location)
    if search:
        out = out.where(contains_ignoring_case("description", search))
    if low_stock_only:
        out = out.where(F.col("low_stock"))
    if calibration_due_only:
        out = out.where(F.col("calibration_due"))
    return out


def with_total(page: DataFrame, filtered: DataFrame) -> DataFrame:
    """Attach the count of all filtered rows to every row of a page.

    The count is a partial-then-final aggregate and the one-row result is
    broadcast; an empty window would pull every row into one partition.
    """
    total = filtered.agg(F.count(F.lit(1)).alias("total"))
    return page.crossJoin(F.broadcast(total))


def take_page(filtered: DataFrame, order: list, page: int = 1, limit: int = 50) -> DataFrame:
    """Rows (page-1)*limit+1 .. page*limit in the given order, as a top-k with offset."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit start at 1")
    return filtered.orderBy(*order).offset((page - 1) * limit).limit(limit)


def catalog_page(t: Tables, as_of: dt.date | str | None = None, location: str | None = None,
                 search: str | None = None, low_stock_only: bool = False,
                 calibration_due_only: bool = False, page: int = 1, limit: int = 50) -> DataFrame:
    """Filtered catalogue page by description (binary order), then id, with the total.

    Filters, count and top-k need only the items and their location; the
    category and project names are attached to the page rows alone.
    """
    filtered = filter_items(with_flags(_located(t, t.items), as_of), location, search,
                            low_stock_only, calibration_due_only)
    # Saved once (at most ``limit`` rows), since the name lookup reads it twice.
    rows = saved(take_page(filtered, [F.col("description"), F.col("id")], page, limit))
    named = _with_names(t, rows, bounded=True).select(*CATALOG_COLUMNS)
    return with_total(named, filtered)


def item_detail(t: Tables, ids: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """All stored columns of the listed items, plus names and flags.

    ``ids`` has one column ``id``; unknown and repeated ids are harmless
    because it is used as a semi-join filter.
    """
    chosen = t.items.join(ids.select(F.col("id").cast("bigint")), "id", "left_semi")
    named = with_flags(_named(t, chosen), as_of)
    return named.select(*schemas.ITEM_COLUMNS, "category", "location", "project", "low_stock",
                        "calibration_due")


def low_stock_count(items: DataFrame) -> DataFrame:
    return items.where(low_stock()).agg(F.count(F.lit(1)).alias("n"))


def calibration_due_count(items: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return items.where(calibration_due(as_of)).agg(F.count(F.lit(1)).alias("n"))


def _count_by(items: DataFrame, key: str, dim: DataFrame, extra: list | None = None) -> DataFrame:
    counts = items.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("item_count"), *(extra or []))
    return dim.join(counts, dim["id"] == counts[key], "left").drop(key)


def location_counts(t: Tables) -> DataFrame:
    """Every location with its number of item rows; empty ones show 0."""
    out = _count_by(t.items, "location_id", t.locations)
    return out.select("id", "name", F.coalesce("item_count", F.lit(0)).alias("item_count"))


def category_counts(t: Tables) -> DataFrame:
    """Every category with its number of item rows; uncategorised items appear nowhere."""
    out = _count_by(t.items, "category_id", t.categories)
    return out.select("id", "name", F.coalesce("item_count", F.lit(0)).alias("item_count"))


def project_summary(t: Tables) -> DataFrame:
    """Every project with status, creator name and number of assigned items."""
    out = _count_by(t.items, "project_id", t.projects)
    creators = t.users.select(F.col("id").alias("created_by"), F.col("full_name").alias("created_by_name"))
    return (out.join(creators, "created_by", "left")
            .select("id", "name", "status", "created_by_name",
                    F.coalesce("item_count", F.lit(0)).alias("item_count")))


def location_alerts(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Per location: item rows, low-stock items and calibration-due items, zeros kept."""
    extra = [F.count_if(F.coalesce(low_stock(), F.lit(False))).alias("low_stock"),
             F.count_if(calibration_due(as_of)).alias("calibration_due")]
    out = _count_by(t.items, "location_id", t.locations, extra)
    return out.select("id", "name", F.coalesce("item_count", F.lit(0)).alias("items"),
                      F.coalesce("low_stock", F.lit(0)).alias("low_stock"),
                      F.coalesce("calibration_due", F.lit(0)).alias("calibration_due"))


def project_items(t: Tables, project_ids: DataFrame | None = None) -> DataFrame:
    """Items assigned to the listed projects (all projects when None), with location names."""
    items = t.items.where(F.col("project_id").isNotNull())
    if project_ids is not None:
        items = items.join(project_ids.select(F.col("id").cast("bigint").alias("project_id")),
                           "project_id", "left_semi")
    loc = F.broadcast(t.locations.select(F.col("id").alias("location_id"),
                                         F.col("name").alias("location")))
    return items.join(loc, "location_id").select("project_id", "id", "description", "location")


def shared_values(items: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` held by two or more items, with the count and the ids ascending.

    Repeated values are found with a counting aggregate first, so id lists are
    only built for the few shared values, not for every distinct one.
    """
    keyed = items.where(F.col(key).isNotNull()).select(key, "id")
    shared = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("items")).where(F.col("items") >= 2)
    return (keyed.join(shared, key, "inner")
            .groupBy(key).agg(F.first("items").alias("items"),
                              F.sort_array(F.collect_list("id")).alias("ids")))


def shared_descriptions(items: DataFrame) -> DataFrame:
    return shared_values(items, "description").select("description", "items", "ids")


def shared_part_codes(items: DataFrame) -> DataFrame:
    return shared_values(items, "part_id").select(
        "part_id", "items", "ids", F.element_at("ids", 1).alias("chosen_id"))


def export_rows(t: Tables, location: str | None = None, search: str | None = None) -> DataFrame:
    """The unpaged catalogue in import column order, every cell as text, by description then id."""
    named = filter_items(_named(t, t.items), location, search)
    return (named.select(*[F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS],
                         F.col("description").alias("_d"), F.col("id").alias("_i"))
            .orderBy("_d", "_i").drop("_d", "_i"))


def calibration_schedule(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Items with a due date and lead time: when the alert starts and how far off the due date is.

    One row per item whose location exists and whose ``maintenance_next`` and
    ``calibration_alert_value`` are set: the alert date (due date minus the
    lead time), whether the alert is on at ``as_of``, and whole days from
    ``as_of`` to the due date (negative when overdue).
    """
    from custodia.functions.alerts import alert_date, as_date

    items = t.items.where(F.col("maintenance_next").isNotNull()
                          & F.col("calibration_alert_value").isNotNull())
    return _located(t, items).select(
        "id", "description", "location", "maintenance_next", alert_date().alias("alert_date"),
        calibration_due(as_of).alias("calibration_due"),
        F.datediff("maintenance_next", as_date(as_of)).alias("days_until_due"))
