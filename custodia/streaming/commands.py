"""Structured Streaming over the command log.

Every query reads the command files as a stream with the declared schema,
drops redelivered copies by ``seq`` with the streaming deduplication state
(checkpointed, so a copy arriving after a restart is still dropped), and
writes each micro-batch under its batch id with ``foreachBatch``. A replayed
batch overwrites its own folder, so outputs are exactly once across
restarts. No watermark is used: redelivery and undo have no time limit, and
late commands must still count; the deduplication state therefore keeps
every ``seq``. It lies in RocksDB, on the executors' disks, so that their memory
doesn't grow with the commands ever seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodia import schemas
from custodia.operators import custody
from custodia.session import work_path
from custodia.sources.tables import Tables

#: State on disk, with one limit for the memory that all state of an executor takes.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

DEMAND_ACTIONS = ["take", "borrow", "return", "breakdown", "transfer"]


def command_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of command Parquet files: a folder of files, or one file, on any file system.

    From now on, new streams of this session keep their state in RocksDB.
    """
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    reader = spark.readStream.schema(schemas.COMMANDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern that only its own name matches, a path may be either a folder or a single file.
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def _batch_path(out: str, name: str, batch_id: int) -> str:
    return f"{out}/{name}/batch_id={batch_id}"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ingest

def ingest_commands(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Land every distinct command once: clean rows under ``out/clean``, malformed ones
    under ``out/quarantine`` with their reason. Processes what is available, then stops."""
    stream = command_stream(spark, source, max_files_per_trigger).dropDuplicates(["seq"])

    def land(batch: DataFrame, batch_id: int) -> None:
        checked = custody.command_checks(batch)
        checked.where(F.col("error").isNull()).select(*schemas.COMMAND_COLUMNS) \
            .write.mode("overwrite").parquet(_batch_path(out, "clean", batch_id))
        quarantined = batch.join(checked.where(F.col("error").isNotNull()).select("seq", "error"), "seq")
        quarantined.withColumnRenamed("error", "reason") \
            .write.mode("overwrite").parquet(_batch_path(out, "quarantine", batch_id))

    _run(stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def landed(spark: SparkSession, out: str, name: str = "clean") -> DataFrame:
    """Rows landed by ``ingest_commands`` (``clean`` or ``quarantine``)."""
    return spark.read.parquet(f"{out}/{name}").drop("batch_id")


# ---------------------------------------------------------------- demand

def demand_windows(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Running requests and units per (item, day, action); each batch writes its changed keys.

    A late command counts in the day of its own ``ts``; nothing is dropped.
    """
    stream = command_stream(spark, source, max_files_per_trigger).dropDuplicates(["seq"])
    wanted = stream.where(F.col("action").isin(DEMAND_ACTIONS) & F.col("item_id").isNotNull()
                          & (F.col("qty").isNull() | (F.col("qty") >= 1)))
    counts = (wanted.groupBy("item_id", F.to_date("ts").alias("day"), "action")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.sum(F.coalesce(F.col("qty"), F.lit(1)).cast("bigint")).alias("units")))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out, "updates", batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(land)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_demand(spark: SparkSession, out: str) -> DataFrame:
    """Latest value of every (item, day, action) across the written updates."""
    updates = spark.read.parquet(f"{out}/updates")
    latest = (updates.groupBy("item_id", "day", "action")
              .agg(F.max_by(F.struct("requests", "units"), "batch_id").alias("v")))
    return latest.select("item_id", "day", "action", "v.requests", "v.units")


# ---------------------------------------------------------------- apply

def _compaction(spark: SparkSession, out: str):
    """(through_batch, snapshot folder) of the latest compaction, or None."""
    try:
        row = spark.read.parquet(f"{out}/compacted").orderBy(F.col("through").desc()).first()
    except AnalysisException:
        return None
    return None if row is None else (row.through, row.path)


def current_tables(spark: SparkSession, base: Tables, out: str, before_batch: int | None) -> Tables:
    """The stored tables overlaid with the changes of committed batches (ids below ``before_batch``).

    Changed ledger rows and stock replace the stored ones by id; only the
    small change sets are aggregated, the stored tables are anti-joined.
    After a compaction, its snapshot replaces the stored ledger and stock and
    only later batches are overlaid.
    """
    if before_batch is None or before_batch == 0:
        return base
    start = 0
    done = _compaction(spark, out)
    if done is not None and done[0] < before_batch:
        start = done[0] + 1
        base = base.replace(ledger=spark.read.parquet(done[1] + "/item_transactions.parquet"),
                            items=spark.read.parquet(done[1] + "/equipment.parquet"))
    if start >= before_batch:
        return base
    window = (F.col("batch_id") >= start) & (F.col("batch_id") < before_batch)
    changes = (spark.read.parquet(f"{out}/changes").where(window)
               .withColumnRenamed("batch_id", "version"))
    stock = (spark.read.parquet(f"{out}/stock").where(window)
             .withColumnRenamed("batch_id", "version"))
    return custody.overlay(base, changes, stock)


def compact(spark: SparkSession, base: Tables, out: str, snapshot: str) -> int:
    """Fold the change sets of all committed batches into a new snapshot of ledger and stock.

    Run while the stream is stopped. Writes the snapshot under ``snapshot``
    and records it, so later micro-batches overlay only the batches after
    it. Returns the last batch id included.
    """
    through = spark.read.parquet(f"{out}/outcomes").agg(F.max("batch_id")).first()[0]
    current = current_tables(spark, base, out, through + 1)
    current.ledger.write.mode("errorifexists").parquet(snapshot + "/item_transactions.parquet")
    current.items.write.mode("errorifexists").parquet(snapshot + "/equipment.parquet")
    spark.createDataFrame([(int(through), snapshot)], "through long, path string") \
        .write.mode("append").parquet(f"{out}/compacted")
    return int(through)


def apply_stream(spark: SparkSession, base: Tables, source: str, out: str, checkpoint: str,
                 authorize: bool = True, max_files_per_trigger: int | None = None) -> None:
    """Apply arriving commands to stock and ledger, one micro-batch at a time, in ``seq`` order
    within each batch and in arrival order across batches.

    Each batch writes its outcomes, changed ledger rows, new stock and
    low-stock alerts under ``out/<name>/batch_id=<id>``. New ledger ids use
    the stored maximum at the first start as base, so they stay the same
    when a batch is replayed after a restart.
    """
    base_id_path = f"{out}/base_id"
    try:
        base_id = spark.read.parquet(base_id_path).first()[0]
    except AnalysisException:
        base_id = base.ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        spark.createDataFrame([(int(base_id),)], "base_id long").write.mode("overwrite").parquet(base_id_path)
    stream = command_stream(spark, source, max_files_per_trigger).dropDuplicates(["seq"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        t = current_tables(spark, base, out, batch_id)
        # Each reading of the batch itself would look up every command in the deduplication state again.
        arrived = work_path(spark, "arrived")
        batch.write.parquet(arrived)
        res = custody.apply_commands(spark, t, spark.read.schema(schemas.COMMANDS).parquet(arrived),
                                     authorize=authorize, base_id=int(base_id))
        res.outcomes.write.mode("overwrite").parquet(_batch_path(out, "outcomes", batch_id))
        res.changes.write.mode("overwrite").parquet(_batch_path(out, "changes", batch_id))
        res.stock.write.mode("overwrite").parquet(_batch_path(out, "stock", batch_id))
        res.alerts.write.mode("overwrite").parquet(_batch_path(out, "alerts", batch_id))

    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def applied(spark: SparkSession, out: str, name: str = "outcomes") -> DataFrame:
    """Rows written by ``apply_stream``: outcomes, changes, stock or alerts."""
    return spark.read.parquet(f"{out}/{name}")
