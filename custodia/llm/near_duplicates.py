"""Near-duplicate documents by min-max hashing, with every link confirmed on full sets.

A document's set holds the distinct runs of five words of its whole text. Each of
64 permutations yields two signature values, the smallest and the largest hash,
so half the hash evaluations of plain MinHash fill 32 bands of four values. Two
documents with three quarters of their runs in common miss each other in all
bands with a probability of 5e-6.

Texts that are equal are one node from the start, however many copies there are.
The members of a band's bucket are first compared with one leader only; what that
leaves in different components of the same bucket is then searched for further
links through the rarest runs of each document, which loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.words import in_small_batches, mix, shingle_sets
from custodia.operators.components import connected_labels
from custodia.session import saved

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
PERMUTATIONS = 64
LEADER_ORDERS = 4
#: Each run of a document carries this many of the next rarer ones, to tell whether a pair has met before.
RUNS_LOOKED_BACK = 8
_STEP = 4096

_U = np.uint64
_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=_U)) | _U(1)
_SHIFTS = mix(np.arange(1001, PERMUTATIONS + 1001, dtype=_U))


def min_max_bands(values: np.ndarray) -> np.ndarray:
    """The band keys of a non-empty set: two permutations, smallest and largest hash of each."""
    low = high = None
    for at in range(0, len(values), _STEP):
        hashed = values[None, at:at + _STEP] * _FACTORS[:, None] + _SHIFTS[:, None]
        a, b = hashed.min(axis=1), hashed.max(axis=1)
        low, high = (a, b) if low is None else (np.minimum(low, a), np.maximum(high, b))
    rows = mix(mix(low) + high).reshape(BANDS, -1)
    key = np.arange(BANDS, dtype=_U)
    for column in rows.T:
        key = mix(key * _U(31) + column)
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, bands = [], []
        for values in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(values))
            bands.append(min_max_bands(values) if len(values) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [values.view(np.int64) for values in shingle_sets(batch.column("text"), SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "members"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left_set"), batch.column("right_set")):
            x, y = left.values.to_numpy().view(_U), right.values.to_numpy().view(_U)
            if len(x) > len(y):
                x, y = y, x
            at = np.searchsorted(y, x)
            at[at == len(y)] = 0
            shared = int(np.count_nonzero(y[at] == x))
            keep.append(100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared))
        yield batch.drop_columns(["left_set", "right_set"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b and other node columns) whose full sets are similar enough."""
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("left_set")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("members").alias("right_set")), "b")
            .select(*pairs.columns, "left_set", "right_set")
            .mapInArrow(_confirm, ", ".join(f"{c} long" for c in pairs.columns)))


def _leader_labels(links: DataFrame) -> DataFrame:
    """Component label of each node of ``links`` (a, b, leader), where ``leader`` is one of the two ends.

    A node that leads nobody only ties its leaders together, so components are
    sought among leaders alone, and every other node takes the label of one of its
    leaders. A node has at most as many leaders as there are bands. A leader that
    no other one is tied to may be missing; it is its own label.
    """
    near = links.groupBy(F.when(F.col("leader") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("node")).agg(
        F.min("leader").alias("hub"), F.collect_set("leader").alias("leaders"))
    leading = links.select(F.col("leader").alias("node")).distinct().withColumn("leads", F.lit(True))
    near = saved(near.join(leading, "node", "left"))
    ties = near.select(F.col("hub").alias("a"), F.explode("leaders").alias("b")).unionByName(
        near.where("leads").select(F.col("hub").alias("a"), F.col("node").alias("b")))
    among = connected_labels(links.sparkSession, ties.where("a != b").distinct())
    others = near.where("leads IS NULL").select("node", "hub").join(
        among.select(F.col("node").alias("hub"), "label"), "hub", "left").select("node", F.coalesce("label", "hub").alias("label"))
    return saved(among.unionByName(others))


def _pairs_across(placed: DataFrame) -> DataFrame:
    """Every pair (a, b) of nodes with different labels whose sets can be similar enough.

    ``placed`` has node, label and members. With each set sorted from its rarest
    run to its commonest, the first run that two similar sets share stands early in
    both: what follows it must suffice for the overlap they need. Edited copies of
    one text differ in runs that nobody else has, so most of them meet no partner.
    Where a pair also shares a slightly rarer run, it has met there already.
    """
    runs = placed.select("node", "label", F.size("members").alias("size"), F.explode("members").alias("run"))
    known = runs.groupBy("run").agg(F.count("*").alias("documents")).where("documents > 1")
    by_rarity = Window.partitionBy("node").orderBy(F.desc("documents"), "run")
    # ``left`` counts the run itself and all commoner ones of its document.
    early = saved(runs.join(known, "run").withColumn("left", F.row_number().over(by_rarity))
                  .withColumn("rarer", F.collect_list("run").over(by_rarity.rowsBetween(1, RUNS_LOOKED_BACK)))
                  .where(100 * F.col("left") >= SIMILARITY_PERCENT * F.col("size")))
    # Of two labels at least one isn't the run's most frequent, so only the others look for partners.
    usual = (early.groupBy("run", "label").agg(F.count("*").alias("n"))
             .groupBy("run").agg(F.max_by("label", "n").alias("usual"), F.count("*").alias("labels")).where("labels > 1"))
    early = early.join(usual.select("run", "usual"), "run")
    x, y = early.where("label != usual").alias("x"), early.alias("y")
    needed = SIMILARITY_PERCENT * (F.col("x.size") + F.col("y.size"))
    return (x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.label") != F.col("y.label"))
                   & ((F.col("y.label") == F.col("y.usual")) | (F.col("x.node") < F.col("y.node")))
                   & ((100 + SIMILARITY_PERCENT) * F.least("x.left", "y.left") >= needed)
                   & ~F.arrays_overlap("x.rarer", "y.rarer"))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, text_key, first.

    ``docs`` needs doc_id and text; other columns are ignored. ``component_id`` is
    the smallest doc_id that links of at least 75 percent reach, and ``kept`` tells
    whether that is the document's own; ``first`` marks a single row of each component. NULL, empty and blank texts have no runs
    and link with nothing. Rows that repeat a doc_id each give a row. A NULL doc_id
    takes part; alone, its component is NULL and it is kept.
    """
    spark = docs.sparkSession
    texts = in_small_batches(docs).select("doc_id", "text", F.md5(F.col("text")).alias("text_key"))
    rows = saved(texts.mapInArrow(_sketch, "doc_id long, text_key string, n_shingles long, bands array<long>")
                 .withColumn("row", F.monotonically_increasing_id()))
    nodes = saved(rows.where("n_shingles > 0").groupBy("text_key").agg(
        F.min("row").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")))
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    # Buckets choose their leaders by several orders, so that a member of a large group meets several others.
    leaders = buckets.groupBy("bucket").agg(
        F.min_by("node", F.xxhash64("node", F.pmod("bucket", F.lit(LEADER_ORDERS)))).alias("leader"), F.min("node").alias("_low"), F.max("node").alias("_high")
    ).where("_low < _high")
    shared = saved(buckets.join(leaders.select("bucket", "leader"), "bucket"))

    members = shared.select("node").distinct()
    sets = saved(texts.join(nodes.join(members, "node").select("text_key", "node"), "text_key")
                 .groupBy("node").agg(F.first("text").alias("text")).mapInArrow(_full_sets, "node long, members array<long>"))
    labels = _leader_labels(saved(_links(shared.where("node != leader").groupBy(
        F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).agg(F.min("leader").alias("leader")), sets)))

    placed = shared.join(labels, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("label"))
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).where("_low < _high")
    apart = placed.join(mixed.select("bucket"), "bucket").select("node", "label").distinct()
    rest = _pairs_across(saved(apart.join(sets, "node")))
    # Components that these links join are merged as wholes.
    of = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"_{end}"))
    bridges = _links(rest, sets).join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b"))
    merged = connected_labels(spark, bridges).select(F.col("node").alias("label"), F.col("label").alias("merged"))

    grouped = (rows.join(nodes.select("text_key", "node"), "text_key", "left").join(labels, "node", "left")
               .withColumn("label", F.coalesce("label", "node")).join(merged, "label", "left")
               .select("doc_id", "n_shingles", "text_key", "row", F.when(F.col("n_shingles") > 0, F.coalesce("merged", "label"))
                       .otherwise(-1 - F.col("row")).alias("component")))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(first)["row"].alias("first"))
    return grouped.join(smallest, "component").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "text_key", (F.col("row") == F.col("first")).alias("first"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of the smallest doc_id."""
    first = near_duplicates(docs).where("first").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(first["_id"]) & F.md5(docs["text"]).eqNullSafe(first["_key"])
    # Rows that repeat both id and text can't be told apart before this point.
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])
