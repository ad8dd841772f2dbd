"""Uploaded item CSV files in, catalogue and history CSV folders out.

Reading binds columns by each file's own header, so files with different
column sets, orders or header case can share one folder. Every cell is text;
nothing is inferred. A CSV file with quoted line breaks cannot be split, so
parallelism comes from the number of files.
"""

from __future__ import annotations

import os
import re
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia import schemas
from custodia.functions.text import trim_space
from custodia.session import work_path

# Writer settings: NULL and empty both print as nothing; only a cell holding
# a comma, quote or line break is quoted, with inner quotes doubled.
CSV_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "",
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n", "quoteAll": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line in every part file, keeping row order."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_csv`` back as text columns (empty cells as NULL)."""
    return (spark.read.options(header="true", multiLine="true", quote='"', escape='"',
                               inferSchema="false", recursiveFileLookup="true")
            .csv(path))


# White space trimmed from header names, as in ``custodia.functions.text``.
_HEADER_SPACE = "[\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def _split_uploads(fields: list[str]):
    """Split whole upload files into cells bound by each file's header (runs in the tasks)."""
    import csv
    import io
    import sys

    import pandas as pd

    pattern = re.compile(f"^{_HEADER_SPACE}+|{_HEADER_SPACE}+$")

    def split(batches):
        csv.field_size_limit(sys.maxsize)
        for pdf in batches:
            out = {"file_name": [], "line_no": [], "blank": []}
            for f in fields:
                out[f] = []
            for name, text in zip(pdf["file_name"], pdf["value"]):
                lines = list(csv.reader(io.StringIO(text, newline="")))
                if not lines:
                    continue
                header = [pattern.sub("", h).lower() for h in lines[0]]
                at = {h: i for i, h in enumerate(header)}   # a repeated name keeps its last column
                data = lines[1:]
                for k, cells in enumerate(data):
                    out["file_name"].append(name)
                    out["line_no"].append(k)
                    out["blank"].append(not any(pattern.sub("", c) for c in cells))
                    for f in fields:
                        i = at.get(f)
                        out[f].append(cells[i] if i is not None and i < len(cells) else None)
                if not data:
                    out["file_name"].append(name)
                    out["line_no"].append(-1)
                    out["blank"].append(True)
                    for f in fields:
                        out[f].append(None)
            yield pd.DataFrame(out)

    return split


def read_item_csv(spark: SparkSession, folder: str, fields: list[str] | None = None,
                  work: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read every CSV file under ``folder`` into import rows, binding columns by header name.

    Returns (rows, report). ``rows`` has file_name (path relative to the
    folder), row_no (position among the file's non-blank data lines, from 2)
    and one trimmed text column per import field. Headers are trimmed and
    lower-cased; unknown headers are ignored; a missing column is NULL; a
    short line is padded with NULL, while an empty cell stays empty text; a
    repeated header keeps its last column. ``report`` lists files without
    data lines, which yield no rows.

    Each file is read whole and split by the standard CSV rules (quotes,
    doubled quotes, line breaks inside quotes, CRLF) in one task per file;
    Spark's own CSV reader cannot tell an empty cell from a missing one.
    Trimming, blank-line removal and numbering run as Spark expressions.
    """
    fields = fields or schemas.IMPORT_FIELDS
    # Spark gives each file's path as an encoded URI; names are relative to the folder.
    root = (unquote(urlparse(folder).path) if re.match("[a-z0-9]+:", folder) else os.path.abspath(folder)).rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = (spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
             .select(F.regexp_extract(path, re.escape(root) + r"/(.*)$", 1).alias("file_name"), "value"))
    schema = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("line_no", T.LongType()),
                           T.StructField("blank", T.BooleanType())]
                          + [T.StructField(f, T.StringType()) for f in fields])
    work = work or work_path(spark, "csv_read")
    # Landed once so the rows and the report read the split files a single time.
    files.mapInPandas(_split_uploads(fields), schema).write.mode("errorifexists").parquet(
        work + "/lines")
    lines = spark.read.parquet(work + "/lines")
    kept = lines.where(~F.col("blank")).select(
        "file_name", "line_no", *[trim_space(F.col(f)).alias(f) for f in fields])
    rows = kept.select(
        "file_name",
        (F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")) + 1)
        .cast("int").alias("row_no"), *fields)
    with_rows = kept.select("file_name").distinct()
    report = (lines.select("file_name").distinct().join(with_rows, "file_name", "left_anti")
              .select("file_name", F.lit("NO_DATA_ROWS").alias("error")))
    return rows, report
