"""Neighbours in time within one key's events, without bringing all of a key together.

Events of a key are ordered day by day. What a day needs from the days around it is
one row, and these rows, one for each key and day, are all that is ever ordered over
the whole history. A key with a large part of all events is thus spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, marks: DataFrame, key: str, at: str = "created_at", order: str = "id") -> DataFrame:
    """``rows`` with latest: the mark of the same key that is the last one not after the row.

    Both tables have ``key`` and ``at``; of marks at the same time the one with the highest ``order``
    counts. latest is a struct of the mark's columns, NULL where there is none.
    """
    mark = F.struct(F.col(at).alias("at"), F.col(order).alias("order"), F.struct(*marks.columns).alias("value"))
    marks = marks.select(F.col(key).alias("key"), F.col(at).alias("at"), mark.alias("mark"))
    rows = rows.select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct(*rows.columns).alias("row"))
    both = marks.unionByName(rows, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("key", "day").agg(F.max("mark").alias("mark"))
               .withColumn("mark", F.last("mark", ignorenulls=True).over(earlier)).where("mark is not null")
               .select("key", "day", F.col("mark.at").alias("at"), "mark"))
    so_far = (Window.partitionBy("key", "day").orderBy("at", F.col("row").isNotNull(), "mark.order")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.unionByName(carried, allowMissingColumns=True).withColumn("mark", F.last("mark", ignorenulls=True).over(so_far))
    return found.where("row is not null").select("row.*", F.col("mark.value").alias("latest"))


def with_next(rows: DataFrame, key: str, at: str = "created_at", order: str = "id") -> DataFrame:
    """``rows`` with next: the same key's following row by ``at``, then ``order``, as a struct; NULL for the last one."""
    row = F.struct(F.col(at).alias("at"), F.col(order).alias("order"), F.struct(*rows.columns).alias("value"))
    days = rows.select(F.col(key).alias("key"), F.to_date(at).alias("day"), row.alias("row"))
    after = (days.groupBy("key", "day").agg(F.min("row").alias("first"))
             .select("key", "day", F.lead("first").over(Window.partitionBy("key").orderBy("day")).alias("after")))
    following = F.lead("row").over(Window.partitionBy("key", "day").orderBy("row.at", "row.order"))
    return days.withColumn("following", following).join(after, ["key", "day"]).select(
        "row.value.*", F.coalesce("following", "after")["value"].alias("next"))
