"""Streams over made-up command files: restarts, redelivery and equality with the batch job."""

import os

from custodia import schemas
from custodia.operators import custody
from custodia.streaming import commands as streams
from ledger_cases import command, item_row, tables


def _land(spark, folder, name, rows):
    """Append one new file of commands to the landing folder."""
    spark.createDataFrame(rows, schemas.COMMANDS).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_is_exactly_once_across_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    first = [command(1, 3, "borrow", 1, None), command(2, 3, "Borrow", 1, 1),
             command(3, 3, "take", 1, 0), command(4, 3, "undo", None)]
    _land(spark, src, "part1", first)
    streams.ingest_commands(spark, src, out, chk)
    # Copies of seq 1 and 2 arrive again after a restart, with one new command.
    _land(spark, src, "part2", [first[0], first[1], command(5, 2, "return", 1, 2)])
    streams.ingest_commands(spark, src, out, chk)
    clean = {r.seq: r.qty for r in streams.landed(spark, out).collect()}
    assert clean == {1: 1, 5: 2}
    assert sorted(r.seq for r in streams.landed(spark, out, "quarantine").collect()) == [2, 3, 4]


def test_known_commands_are_kept_on_disk(spark, scratch_dir):
    src, chk = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "chk")
    _land(spark, src, "a", [command(1, 3, "take", 1, 1)])
    streams.ingest_commands(spark, src, os.path.join(scratch_dir, "out"), chk)
    files = [name for _, _, names in os.walk(os.path.join(chk, "state")) for name in names]
    # The store that holds all state in memory saves it as .delta files.
    assert any(name.endswith((".zip", ".changelog")) for name in files) and not any(name.endswith(".delta") for name in files)


def test_stream_apply_equals_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    t = tables(spark, [item_row(1, 5, threshold=2), item_row(2, 1)])
    log = [command(1, 3, "borrow", 1, 3), command(2, 3, "take", 1, 1), command(3, 3, "return", 1, 2),
           command(4, 2, "take", 2, 1), command(5, 2, "take", 2, 1), command(6, 3, "undo", 1, tx_id=None)]
    _land(spark, src, "a", log[:3])
    streams.apply_stream(spark, t, src, out, chk)
    _land(spark, src, "b", log[3:] + [log[0]])
    streams.apply_stream(spark, t, src, out, chk)
    got = {r.seq: (r.ok, r.error, r.qty_available) for r in streams.applied(spark, out).collect()}
    batch = custody.apply_commands(spark, t, spark.createDataFrame(log, schemas.COMMANDS))
    want = {r.seq: (r.ok, r.error, r.qty_available) for r in batch.outcomes.collect()}
    assert got == want
    alerts = [(r.item_id, r.seq, r.alert) for r in streams.applied(spark, out, "alerts").collect()]
    assert sorted(alerts) == sorted((r.item_id, r.seq, r.alert) for r in batch.alerts.collect())
    # Stock 5 -> 2 reaches the threshold of 2; the return lifts it to 3; item 2 has no threshold (0).
    assert sorted(alerts) == [(1, 1, "low"), (1, 3, "recovered"), (2, 4, "low")]


def test_compaction_keeps_results(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    t = tables(spark, [item_row(1, 6)])
    log = [command(1, 3, "borrow", 1, 2), command(2, 3, "return", 1, 1), command(3, 3, "take", 1, 1),
           command(4, 3, "return", 1, 1), command(5, 3, "borrow", 1, 2)]
    _land(spark, src, "a", log[:2])
    streams.apply_stream(spark, t, src, out, chk)
    _land(spark, src, "b", log[2:3])
    streams.apply_stream(spark, t, src, out, chk)
    assert streams.compact(spark, t, out, os.path.join(scratch_dir, "snap")) == 1
    _land(spark, src, "c", log[3:])
    streams.apply_stream(spark, t, src, out, chk)
    got = {r.seq: (r.ok, r.error, r.qty_available) for r in streams.applied(spark, out).collect()}
    batch = custody.apply_commands(spark, t, spark.createDataFrame(log, schemas.COMMANDS))
    assert got == {r.seq: (r.ok, r.error, r.qty_available) for r in batch.outcomes.collect()}


def test_streams_read_a_file_or_a_folder_by_uri(spark, odd, scratch_dir):
    rows = spark.read.parquet(f"{odd}/commands.parquet").dropDuplicates(["seq"]).count()
    folder = os.path.join(scratch_dir, "in.parquet")
    spark.read.parquet(f"{odd}/commands.parquet").repartition(2).write.parquet(folder)
    for k, source in enumerate((f"file://{odd}/commands.parquet", f"{odd}/commands.parquet", f"file://{folder}", folder)):
        out = f"file://{scratch_dir}/out{k}"
        streams.ingest_commands(spark, source, out, out + "-checkpoint")
        assert streams.landed(spark, out).count() + streams.landed(spark, out, "quarantine").count() == rows
