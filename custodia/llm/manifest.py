"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of each language form a tree, and the tops of these trees form one more.
Every node is labelled with the interval of row ranks that it covers. A node's parent
is the node one level up whose interval contains its own; since all nodes of a level
are equally wide, a join finds it by its place. What the parent covers to the left and
to the right of the node are its siblings. No step needs more than one run of siblings
at a time, however many rows a language has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.session import saved

RUN = 8
SENT_TREES = 10_000
SENT_BYTES = 8 << 20
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, and ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with rank, gapless from 0, in the given order."""
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", F.monotonically_increasing_id()))
    part = F.shiftright("rank", 33)
    # One row for each partition enters this window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), part == starts["part"]).withColumn(
        "rank", F.col("start") + F.col("rank").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "start")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level of a forest, leaves first.

    ``leaves`` has tree, place (gapless from 0 in each tree), nodes (how many the tree has),
    lo and hi (the ranks covered, hi excluded) and digest.
    """
    levels = [leaves]
    widest = leaves.agg(F.max("nodes")).first()[0] or 0
    while widest > 1:
        parents = (levels[-1].where("nodes > 1").groupBy("tree", F.floor(F.col("place") / RUN).alias("place"))
                   .agg(F.ceil(F.first("nodes") / RUN).alias("nodes"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                        F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("run")))
        levels.append(saved(parents.withColumn("digest", F.sha2(F.array_join("run.digest", ""), 256))))
        widest = -(-widest // RUN)
    return levels


def _with_paths(levels: list[DataFrame]) -> DataFrame:
    """The leaves with top, the digest that their tree ends in, and path, their siblings on every level."""
    nothing = F.array().cast(PATH)
    found = levels[-1].withColumn("path", nothing).withColumn("top", F.col("digest"))
    for nodes in reversed(levels[:-1]):
        above = found.select("path", "top", "run", *(F.col(c).alias(f"up_{c}") for c in ("tree", "place", "lo", "hi")))
        contained = ((F.col("tree") == F.col("up_tree")) & (F.floor(F.col("place") / RUN) == F.col("up_place"))
                     & (F.col("lo") >= F.col("up_lo")) & (F.col("hi") <= F.col("up_hi")))

        def covering(side) -> Column:
            return F.array_join(F.transform(F.filter("above.run", side), lambda c: c["digest"]), "")

        step = F.struct(covering(lambda c: c["hi"] <= F.col("lo")).alias("left"), covering(lambda c: c["lo"] >= F.col("hi")).alias("right"))
        found = nodes.join(above.alias("above"), contained, "left").select(
            *(nodes[c] for c in nodes.columns), F.coalesce("top", "digest").alias("top"),
            F.when(F.col("top").isNull(), nothing).otherwise(F.concat(F.array(step), "path")).alias("path"))
    return found


def dataset_manifest(docs: DataFrame) -> DataFrame:
    """Every document's digest (leaf), the top digest of its language (subroot), the dataset's root, and its path.

    ``docs`` has doc_id, source, lang, n_chars and text; any of them may be NULL, and NULL
    is a language of its own, the first one. The result has no text, but every other column of
    ``docs``, save those named like the four new ones. Leaves ascend by doc_id, rows with the same
    doc_id by digest. An empty table gives no rows.
    """
    others = [c for c in docs.columns if c not in ("text", "leaf", "subroot", "root", "path")]
    rows = _ranked(docs.select("lang", "doc_id", row_digest(*map(F.col, COLUMNS)).alias("digest"), F.struct(*others).alias("row")),
                   F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest"))
    trees = saved(rows.groupBy(F.col("lang").alias("of")).agg(F.min("rank").alias("tree"), F.count("*").alias("nodes")))
    count, length = trees.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("of")), F.lit(0))).first()
    # Few languages go to every task, so that documents needn't be moved by language; many are joined as any table.
    sent = F.broadcast if count <= SENT_TREES and length <= SENT_BYTES else lambda table: table
    levels = _levels(rows.join(sent(trees), F.col("lang").eqNullSafe(F.col("of"))).select(
        "row", "digest", "tree", (F.col("rank") - F.col("tree")).alias("place"), "nodes", F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi")))

    tops = reduce(DataFrame.unionByName, (nodes.where("nodes = 1").select("tree", "lo", "hi", "digest") for nodes in levels))
    upper = _with_paths(_levels(_ranked(tops, F.col("tree")).select(
        F.lit(0).alias("tree"), F.col("rank").alias("place"), F.lit(count).alias("nodes"), "lo", "hi", "digest")))
    upper = upper.select(F.col("lo").alias("from"), F.col("top").alias("root"), F.col("path").alias("upper"))
    return _with_paths(levels).join(sent(upper), F.col("tree") == F.col("from")).select(
        "row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "upper").alias("path"))


def root_over(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def verify_copies(docs: DataFrame, received: str) -> DataFrame:
    """Checks the texts in column ``received``, as they arrived elsewhere, against the manifest of ``docs``.

    Per document: doc_id, leaf, subroot, root, proof_sha256 (digest of all its siblings), folded_root (what
    the received text leads to), and verified, which tells whether that is the root. A NULL text only equals NULL.
    """
    copy = row_digest(*(F.col(received if c == "text" else c) for c in COLUMNS))
    rows = dataset_manifest(docs.select(*COLUMNS, copy.alias("copy")))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       root_over(F.col("copy"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
