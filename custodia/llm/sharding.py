"""Uniform shuffle into shards of exact sizes.

A table of counts says how many rows go from each partition to each shard. It is
drawn from the distribution that a uniform permutation of all rows would give: the
partitions are halved again and again, and each half's share of a shard is a
hypergeometric draw. Every partition then permutes its own rows to fill its row of
the table, and each shard permutes what it has received. Draws come from hashes of
the seed, so a repeated task gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.session import saved

CELL_ROWS = 10_000_000
#: Hypergeometric weights are summed this many standard deviations around the mode.
_DEVIATIONS = 10


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends on ``parts`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 0.5) / float(1 << 53)


def hypergeometric(total: Column, marked: Column, drawn: Column, *seed: Column) -> Column:
    """How many of ``drawn`` rows out of ``total`` are among the ``marked`` ones."""
    low, high = F.greatest(F.lit(0), drawn + marked - total), F.least(drawn, marked)
    mean = drawn * (marked / F.greatest(total, F.lit(1)))
    width = (_DEVIATIONS * F.sqrt(mean + 1) + _DEVIATIONS).cast("long")
    middle = F.greatest(low, F.least(high, mean.cast("long")))

    def step(state: Column, k: Column) -> Column:
        # Each value replaces the choice so far in proportion to its weight.
        weight = F.when(state["weight"].isNull(), 1.0).otherwise(
            state["weight"] * (marked - k + 1.0) * (drawn - k + 1.0) / (k * (total - marked - drawn + k + 0.0)))
        so_far = state["so_far"] + weight
        return F.struct(weight.alias("weight"), so_far.alias("so_far"),
                        F.when(_uniform(*seed, k) * so_far < weight, k).otherwise(state["chosen"]).alias("chosen"))

    start = F.struct(F.lit(None).cast("double").alias("weight"), F.lit(0.0).alias("so_far"), F.lit(0).cast("long").alias("chosen"))
    span = F.sequence(F.greatest(low, middle - width), F.least(high, middle + width))
    return F.aggregate(span, start, step, lambda state: state["chosen"])


def communication_matrix(partitions: DataFrame, cells: Column, seed: int = 0) -> DataFrame:
    """Rows that each partition sends to each cell: part, counts.

    ``partitions`` has part and n, one row each; ``cells`` is an array of the cells'
    sizes, whose sum is that of ``n``.
    """
    nodes = partitions.agg(F.array_sort(F.collect_list(F.struct("part", F.col("n").cast("long").alias("n")))).alias("parts")).withColumn("counts", cells)
    width, level = partitions.count(), 0
    rows = lambda parts: F.aggregate(parts, F.lit(0).cast("long"), lambda sum_, p: sum_ + p["n"])
    while width > 1:
        half = F.greatest(F.lit(1), F.floor(F.size("parts") / 2).cast("int"))
        nodes = nodes.select("counts", F.slice("parts", F.lit(1), half).alias("left"),
                             F.slice("parts", half + 1, F.size("parts")).alias("right"))
        nodes = nodes.withColumn("n_left", rows(F.col("left"))).withColumn("n", F.col("n_left") + rows(F.col("right")))

        def share(state: Column, cell: Column) -> Column:
            taken = hypergeometric(state["n"], cell, state["n_left"], F.lit(seed), F.col("left")[0]["part"], F.lit(level), F.size(state["taken"]))
            return F.struct((state["n"] - cell).alias("n"), (state["n_left"] - taken).alias("n_left"),
                            F.concat(state["taken"], F.array(taken)).alias("taken"))

        start = F.struct("n", "n_left", F.array().cast("array<long>").alias("taken"))
        nodes = nodes.withColumn("taken", F.aggregate("counts", start, share, lambda state: state["taken"]))
        kept = F.zip_with("counts", "taken", lambda all_, taken: all_ - taken)
        nodes = nodes.select(F.explode(F.array(
            F.struct(F.col("left").alias("parts"), F.col("taken").alias("counts")),
            F.struct(F.col("right").alias("parts"), kept.alias("counts")))).alias("node")).select("node.*").where(F.size("parts") > 0)
        width, level = -(-width // 2), level + 1
        if level % 4 == 0:
            nodes = nodes.repartition(F.col("parts")[0]["part"])
    return nodes.where(F.size("parts") > 0).select(F.get("parts", F.lit(0))["part"].alias("part"), "counts")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with shard (from 0) and slot (gapless from 0 in each shard), uniformly at random.

    The sizes of two shards differ by one row at most. All rows take part, repeated
    ones and those with NULLs too; an empty table stays empty. Columns named like the
    two new ones are replaced.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = saved(rows.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("id"))
                 .withColumn("part", F.shiftright("id", 33)))
    partitions = saved(rows.groupBy("part").agg(F.count("*").alias("n")))
    total = partitions.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # A large shard consists of several cells, so that no task permutes all of it.
    per_shard = max(1, -(-total // (shards * CELL_ROWS)))

    def shard_rows(cell: Column) -> Column:
        return F.lit(total // shards) + F.when(F.floor(cell / per_shard) < total % shards, 1).otherwise(0)

    def cell_start(cell: Column, number: Column) -> Column:
        return number * F.floor(shard_rows(cell) / per_shard) + F.least(number, shard_rows(cell) % per_shard)

    cells = F.transform(F.sequence(F.lit(0), F.lit(shards * per_shard - 1)), lambda c: (
        cell_start(c, c % per_shard + 1) - cell_start(c, c % per_shard)).cast("long"))
    ends = F.aggregate("counts", F.array(F.lit(0).cast("long")), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
    matrix = communication_matrix(partitions, cells, seed).select("part", F.slice(ends, 2, shards * per_shard).alias("ends"))
    local = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), F.lit("send"), "id"), "id")
    sent = (rows.withColumn("rank", F.row_number().over(local)).join(matrix, "part")
            .select("row", "id", F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("cell")))
    within = Window.partitionBy("cell").orderBy(F.xxhash64(F.lit(seed), F.lit("receive"), "id"), "id")
    cell = F.col("cell")
    return sent.select("row.*", F.floor(cell / per_shard).cast("int").alias("shard"),
                       (cell_start(cell, cell % per_shard) + F.row_number().over(within) - 1).cast("long").alias("slot"))
