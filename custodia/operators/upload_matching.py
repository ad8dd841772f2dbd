"""Finds the item that each uploaded row updates when earlier rows may have changed the items.

A row looks for items with its code, then for items with its description. Which items these are depends on the
rows before it, and through shared codes and descriptions most rows of large uploads hang together. So no group
of rows is followed as a whole. Each round goes through the rows of every description and then of every code, in order,
and takes from the round before what happened elsewhere: which items lost that description or code, and when. A row
depends on earlier rows alone, so each round settles at least one more, in practice nearly all at once; when a
round changes nothing, every row has the item that it gets when rows are taken one by one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.session import saved

#: The item that a row gets: that of its code, else that of its description.
_HIT = "coalesce(code_hit, desc_hit)"
_ROW = ("file_name string, row_no int, code string, desc string, write_error string, new_id long, copy int, "
        "code_hit long, desc_hit long, changed boolean")


class _Holders:
    """Items that have one code or description at the moment."""

    def __init__(self):
        self.items, self.order = set(), []

    def add(self, item: int):
        if item not in self.items:
            self.items.add(item)
            heapq.heappush(self.order, item)

    def least(self) -> int | None:
        while self.order and self.order[0] not in self.items:
            heapq.heappop(self.order)
        return self.order[0] if self.order else None


def _follow(key: str):
    """Go through the rows and moves of each ``key`` in order and set the rows' ``<key>_hit``."""
    by_code = key == "code"
    names = [f.split()[0] for f in _ROW.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, holders = None, _Holders()
        for batch in batches:
            hits, changed, is_row = [], [], []
            columns = (key, "move", "item", "new_id", "write_error", "code_hit", "desc_hit", "changed")
            for value, move, item, new_id, error, code_hit, desc_hit, before in zip(*(batch.column(c).to_pylist() for c in columns)):
                if value != current:
                    current, holders = value, _Holders()
                is_row.append(move is None)
                if move == "in":
                    holders.add(item)
                elif move == "out":
                    holders.items.discard(item)
                else:
                    old = code_hit if by_code else desc_hit
                    if by_code:
                        found = code_hit = holders.least()
                    else:
                        found = desc_hit = (new_id, holders.least())[len(holders.items)] if len(holders.items) < 2 else None
                    hits.append(found)
                    changed.append(found != old or (by_code and before))
                    hit = desc_hit if code_hit is None else code_hit
                    if hit is not None and error is None:
                        holders.add(hit)
            new = {f"{key}_hit": pa.array(hits, pa.int64()), "changed": pa.array(changed, pa.bool_())}
            rows = batch.filter(pa.array(is_row, pa.bool_()))
            yield pa.RecordBatch.from_arrays([new[c] if c in new else rows.column(c) for c in names], names)

    return run


def _round(rows: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """``rows`` with what each finds by ``key``, while items move as the rows' present hits say."""
    done = rows.withColumn("item", F.expr(_HIT)).where("item is not null and write_error is null")
    states = items.unionByName(done.select("item", "code", "desc", "new_id", "copy"), allowMissingColumns=True)
    earlier = Window.partitionBy("item").orderBy("new_id", "copy").rowsBetween(Window.unboundedPreceding, -1)
    left = (states.withColumn("was", F.last(key, ignorenulls=True).over(earlier)).where(F.col("was") != F.col(key))
            .select(F.col("was").alias(key), "item", "new_id", "copy", F.lit("out").alias("move")))
    stored = items.select(key, "item", F.lit("in").alias("move"))
    moves = left.unionByName(stored, allowMissingColumns=True).where(F.col(key).isNotNull())
    found = (rows.where(F.col(key).isNotNull()).unionByName(moves, allowMissingColumns=True)
             .repartition(key).sortWithinPartitions(key, "new_id", "copy").mapInArrow(_follow(key), _ROW))
    return saved(found.unionByName(rows.where(F.col(key).isNull())))


def match_in_order(rows: DataFrame, items: DataFrame) -> DataFrame:
    """The outcome of each uploaded row, as if rows were taken one by one in the order of ``new_id``.

    ``rows`` has file_name, row_no, code, desc, write_error (why its values can't be stored, or NULL) and new_id, the id
    of the item that it may create. ``items`` has item_id, code and desc of all stored items with a code or
    description of the rows. Returns file_name, row_no, outcome (created, updated or error), item_id and error.
    """
    nth = F.row_number().over(Window.partitionBy("new_id").orderBy("code", "desc"))
    none = F.lit(None).cast("long")
    rows = saved(rows.select("file_name", "row_no", "code", "desc", "write_error", "new_id", nth.alias("copy"),
                             none.alias("code_hit"), none.alias("desc_hit"), F.lit(True).alias("changed")))
    items = saved(items.withColumnRenamed("item_id", "item"))
    rows = _round(rows, items, "code")
    while True:
        rows = _round(_round(rows, items, "desc"), items, "code")
        if rows.where("changed").isEmpty():
            break
    hit = F.expr(_HIT)
    error = F.when(hit.isNull(), "AMBIGUOUS").otherwise(F.col("write_error"))
    created = (hit == F.col("new_id")) & (F.col("copy") == 1)
    return rows.select("file_name", "row_no", F.when(error.isNotNull(), "error").when(created, "created").otherwise("updated").alias("outcome"),
                       F.when(error.isNull(), hit).alias("item_id"), error.alias("error"))
