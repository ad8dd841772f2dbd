"""Streaming jobs over the command log in a table folder.

Each job runs its stream over the commands available now, stops, and returns
the result read back from what the stream wrote. Outputs and stream
checkpoints live in a new folder under the shared work folder unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from custodia.session import work_path
from custodia.sources.tables import scan_tables, table_path
from custodia.streaming import commands as streams

ITEM_DEMAND_WINDOWS_SQL = """WITH c AS (SELECT DISTINCT * FROM commands)
SELECT item_id, CAST(ts AS DATE) AS day, action, count(*) AS requests,
  CAST(sum(coalesce(qty, 1)) AS BIGINT) AS units
FROM c WHERE action IN ('take', 'borrow', 'return', 'breakdown', 'transfer')
  AND item_id IS NOT NULL AND (qty IS NULL OR qty >= 1)
GROUP BY 1, 2, 3"""


COMMAND_STREAM_INGEST_SQL = """SELECT DISTINCT seq, ts, user_id, role, action, item_id,
  CAST(coalesce(qty, 1) AS INTEGER) AS qty, notes, borrow_id, to_user_id, project_id, tx_id
FROM commands
WHERE NOT coalesce(action NOT IN ('take','borrow','return','breakdown','transfer','assign_to_project',
                                  'release_from_project','undo')
    OR coalesce(qty, 1) < 1
    OR (action <> 'undo' AND item_id IS NULL)
    OR (action = 'undo' AND tx_id IS NULL)
    OR (action = 'transfer' AND (to_user_id IS NULL OR to_user_id < 1))
    OR (action = 'assign_to_project' AND (project_id IS NULL OR project_id < 1))
    OR (borrow_id IS NOT NULL AND borrow_id < 1), true)"""


def _dirs(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    out = out or work_path(spark, name)
    return out, os.path.join(out, "_checkpoint")


def command_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean, deduplicated commands landed from the stream; malformed ones are quarantined."""
    out, chk = _dirs(spark, "command_stream_ingest", out)
    streams.ingest_commands(spark, table_path(root, "commands"), out, chk)
    return streams.landed(spark, out, "clean")


def item_demand_windows_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per item, day and action: requests and units, kept current as the stream runs."""
    out, chk = _dirs(spark, "item_demand_windows", out)
    streams.demand_windows(spark, table_path(root, "commands"), out, chk)
    return streams.current_demand(spark, out)


def command_stream_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcomes of applying the command stream to the stored stock and ledger."""
    out, chk = _dirs(spark, "command_stream_apply", out)
    streams.apply_stream(spark, scan_tables(spark, root), table_path(root, "commands"), out, chk)
    return streams.applied(spark, out, "outcomes").drop("batch_id")


def stock_alert_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Low-stock and recovery alerts raised while applying the command stream."""
    out, chk = _dirs(spark, "stock_alert_stream", out)
    streams.apply_stream(spark, scan_tables(spark, root), table_path(root, "commands"), out, chk)
    return streams.applied(spark, out, "alerts").drop("batch_id")
