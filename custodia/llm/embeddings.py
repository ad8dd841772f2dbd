"""Exact range join of vectors by cosine, over cells around pivots.

On the unit sphere a cosine of at least 0.9 is a distance of at most 0.447. Every
vector belongs to the cell of its nearest pivot. By the triangle inequality its
partners in another cell lie within that distance of the border between the two, so
it visits only those cells whose border is as near; each pair meets in the later of
its two cells. Cells join independently, in blocks of bounded size: their own vectors with each other
and with visitors, but never visitors with visitors. Vectors without
any structure lie near every border, and then all cells are visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.operators.components import connected_labels
from custodia.session import saved

COSINE = 0.9
CELL_VECTORS = 8192
MOST_PIVOTS = 1024
BLOCK_VECTORS = 4096
_STRIP = 512
_PAIRS = 1 << 14


def _unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    # Scaling by the largest component first keeps very long and very short vectors exact.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _assign(pivots: np.ndarray):
    """Rows of (cell, home, node, copies, embedding): a vector in its home cell and in those it visits."""
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    reach = np.sqrt(2 - 2 * COSINE) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # Half the difference of squared distances, over the pivots' distance, is the way to the border.
            near = _unit(batch.column("embedding")) @ pivots.T
            home = near.argmax(axis=1)
            border = near[np.arange(len(home)), home][:, None] - near <= reach * apart[home]
            row, cell = np.nonzero(border & (np.arange(len(pivots)) >= home[:, None]))
            picked = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), pa.array(cell == home[row]), *(picked.column(c) for c in ("node", "copies", "embedding"))],
                ["cell", "home", "node", "copies", "embedding"])
    return run


def _join_blocks(table: pa.Table) -> pa.Table:
    """Links between two blocks of a cell (or inside one): per vector their number and a common label."""
    table = table.combine_chunks()
    units = _unit(table.column("embedding").combine_chunks())
    node, copies, first = (table.column(c).to_numpy() for c in ("node", "copies", "first"))
    rough = units.astype(np.float32)
    inside = table.column("low")[0] == table.column("high")[0]
    left = np.arange(len(node)) if inside else np.flatnonzero(first)
    right = left if inside else np.flatnonzero(~first)
    links, label, found = np.zeros(len(node), np.int64), node.copy(), []
    for at in range(0, len(left), _STRIP):
        x = left[at:at + _STRIP]
        # Single precision leaves few pairs to decide in double precision.
        close = rough[x] @ rough[right].T >= COSINE - 1e-4
        if inside:
            close &= right > x[:, None]
        i, j = np.nonzero(close)
        for k in range(0, len(i), _PAIRS):
            a, b = i[k:k + _PAIRS], j[k:k + _PAIRS]
            close[a, b] = np.einsum("ij,ij->i", units[x[a]], units[right[b]]) >= COSINE
        if close.any():
            links[x] += close @ copies[right]
            links[right] += copies[x] @ close
            found.append((x, close))
    changed = bool(found)
    while changed:
        before = label.copy()
        for x, close in found:
            least = np.where(close, label[right], np.iinfo(np.int64).max).min(axis=1)
            label[x] = np.minimum(label[x], least)
            least = np.where(close, label[x][:, None], np.iinfo(np.int64).max).min(axis=0)
            label[right] = np.minimum(label[right], least)
        changed = bool((label != before).any())
    linked = links > 0
    return pa.table({"node": node[linked], "links": links[linked], "label": label[linked]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` needs vec_id and embedding; other columns are ignored. ``n_links``
    counts the other rows with a cosine of at least 0.9, ``component_id`` is the
    smallest vec_id that links reach. Vectors that are NULL, empty or zero, or hold a
    NULL or a number that isn't finite, link with nothing, and neither do vectors of
    different lengths. Equal vectors are compared as one, however many there are.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce((F.size("embedding") > 0) & ~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = saved(vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"), F.monotonically_increasing_id().alias("row")))
    nodes = saved(rows.where("embedding is not null").groupBy("embedding").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
                  .withColumn("length", F.size("embedding")))
    linked = None
    for length, count in sorted((r.length, r["count"]) for r in nodes.groupBy("length").count().collect()):
        same = nodes.where(F.col("length") == length)
        pivots = same.orderBy(F.xxhash64("node")).limit(min(MOST_PIVOTS, -(-count // CELL_VECTORS))).select("embedding").toArrow()
        units = _unit(pivots.column("embedding").combine_chunks())
        placed = saved(same.select("node", "copies", "embedding").mapInArrow(
            _assign(units), f"cell int, home boolean, node long, copies long, embedding {rows.schema['embedding'].dataType.simpleString()}"))
        blocks = placed.groupBy("cell").agg(*(F.ceil(F.count_if(which) / BLOCK_VECTORS).cast("int").alias(name)
                                              for name, which in (("homes", F.col("home")), ("visits", ~F.col("home")))))
        numbers = lambda n: F.filter(F.sequence(F.lit(0), n), lambda k: k < n)
        own = F.pmod(F.xxhash64("node"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("visits"))).cast("int")
        # Visitors' blocks are numbered after those of the cell's own vectors.
        met = F.when(F.col("home"), numbers(F.col("homes") + F.col("visits"))).otherwise(numbers(F.col("homes")))
        pairs = (placed.join(F.broadcast(blocks), "cell")  # at most MOST_PIVOTS rows
                 .withColumn("own", own + F.when(F.col("home"), 0).otherwise(F.col("homes"))).withColumn("other", F.explode(met))
                 .select("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         (F.col("own") <= F.col("other")).alias("first"), "node", "copies", "embedding"))
        found = pairs.groupBy("cell", "low", "high").applyInArrow(_join_blocks, "node long, links long, label long")
        linked = found if linked is None else linked.unionByName(found)
    if linked is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = saved(linked)
    labels = connected_labels(vectors.sparkSession, linked.select(F.col("node").alias("a"), F.col("label").alias("b")))
    groups = nodes.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(labels, "node", "left").select(
        "embedding", F.coalesce("label", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = rows.join(groups, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", -1 - F.col("row")).alias("component"))
    smallest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(smallest, "component").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
