"""Typed reads of the stored tables and request inputs.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files). The file's own schema is compared with the declared one from its
footer before any data is read: a missing declared column or a column with
another type is refused, extra columns are ignored, and the declared columns
are selected in declared order so Parquet reads only those.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia import schemas


class SchemaMismatch(ValueError):
    """A stored file does not fit its declared schema."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _same_type(found.elementType, declared.elementType)
    return type(found) is type(declared)


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch naming the table when a declared column is absent or differs."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, name: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` as ``declared``, refusing files that do not fit."""
    raw = spark.read.parquet(path)
    check_schema(name, raw.schema, declared)
    return raw.select(*[F.col(f.name).cast(f.dataType) if isinstance(f.dataType, T.ArrayType)
                        else F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table or request input by name."""
    declared = schemas.STORED.get(name) or schemas.INPUTS.get(name)
    if declared is None:
        raise KeyError(f"unknown table {name}")
    return read_declared(spark, table_path(root, name), name, declared)


@dataclass
class Tables:
    """The six stored tables of one state of the inventory."""

    users: DataFrame
    locations: DataFrame
    categories: DataFrame
    projects: DataFrame
    items: DataFrame
    ledger: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "users": self.users, "locations": self.locations, "categories": self.categories,
            "projects": self.projects, "equipment": self.items, "item_transactions": self.ledger,
        }

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {k: getattr(self, k) for k in
                  ("users", "locations", "categories", "projects", "items", "ledger")}
        values.update(changes)
        return Tables(**values)


def scan_tables(spark: SparkSession, root: str) -> Tables:
    """Typed read of the six stored tables under ``root``."""
    return Tables(
        users=read_table(spark, root, "users"),
        locations=read_table(spark, root, "locations"),
        categories=read_table(spark, root, "categories"),
        projects=read_table(spark, root, "projects"),
        items=read_table(spark, root, "equipment"),
        ledger=read_table(spark, root, "item_transactions"),
    )


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored table with its row count, after checking every schema.

    Each count is a metadata-only aggregate over the scan; the six counts are
    combined with a union so they run as one job.
    """
    tables = scan_tables(spark, root).as_dict()
    # A global aggregate yields one row even for an empty table.
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def upgrade_items(frames: list[DataFrame]) -> DataFrame:
    """Lift item rows written under older schemas to the current 32 columns.

    Columns added by later schema versions are NULL for rows that predate
    them. Columns bind by name, never by position, and nothing is inferred
    from values.
    """
    out = None
    for frame in frames:
        lifted = frame.select(*[
            (F.col(name).cast(dtype) if name in frame.columns else F.lit(None).cast(dtype)).alias(name)
            for name, dtype in schemas.ITEM_CORE_FIELDS + schemas.EQUIPMENT_FIELDS])
        out = lifted if out is None else out.unionByName(lifted)
    return out
