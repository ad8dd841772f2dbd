"""Session settings and the shared work folder.

Jobs that write intermediate or new-state tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time, ANSI arithmetic, and adaptive
# execution so skewed keys (one item holds a tenth of the ledger) are split at
# run time and small join sides are broadcast only when measured small.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "custodia",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


#: Rows of a table, and bytes of shuffled data, that one task of a job over it should get at most.
TASK_ROWS = 250_000
TASK_BYTES = "16m"


def size_tasks(spark: SparkSession, rows: int) -> None:
    """From now on, split this session's shuffles finely enough for jobs over a table of so many ``rows``.

    With a fixed number of parts, a task's memory would grow with the table. Adaptive execution puts
    small parts together again, so small tables still take few tasks.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(key, str(max(now, -(-rows // TASK_ROWS))))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh private temporary folder; a cluster session without it is an
    error, because a machine-local folder does not survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="custodia-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(base.rstrip("/"), "custodia-work", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the checkpoint folder, with its lineage cut.

    Makes sure the session has a checkpoint folder first (see ``checkpoint_root``).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
