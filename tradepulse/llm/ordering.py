"""Positions and running totals in an order, without sending a group's rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepulse.llm.corpus import stored


def placed_in_order(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """`rows` with `place`, a row's position in its group from 0, `size`, its group's rows, and
    `range_no`, the range of the order that it was sorted in.

    Rows are dealt by range, so a large group spreads over many tasks; a row's place is its place
    in its range plus the group's rows in earlier ranges. Nulls come first. `group` must not be
    null; rows equal in all of `order` are placed in any order.
    """
    dealt = rows.repartitionByRange(group, *order)
    ranges = stored(dealt.withColumn("range_no", F.spark_partition_id()), job)
    whole = Window.partitionBy(group)
    counts = ranges.groupBy(group, "range_no").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        group, "range_no", (F.sum("n").over(whole.orderBy("range_no")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("size")
    )
    here = Window.partitionBy(group, "range_no").orderBy(*order)
    numbered = ranges.withColumn("place", F.row_number().over(here) - 1)
    return numbered.join(offsets, [group, "range_no"]).withColumn("place", F.col("place") + F.col("before")).drop("before")


def running_totals(placed: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Rows of `placed_in_order` with each of `columns` replaced by its sum over the earlier rows
    of the group; its sum over the whole group is added as `<column>_total`."""
    whole = Window.partitionBy(group)
    sums = placed.groupBy(group, "range_no").agg(*(F.sum(c).alias(c) for c in columns))
    starts = sums.select(
        group, "range_no", *(F.sum(c).over(whole).alias(f"{c}_total") for c in columns),
        *((F.sum(c).over(whole.orderBy("range_no")) - F.col(c)).alias(f"{c}_start") for c in columns),
    )
    here = Window.partitionBy(group, "range_no").orderBy("place")
    within = placed.withColumns({c: F.sum(c).over(here) - F.col(c) for c in columns})
    joined = within.join(starts, [group, "range_no"])
    return joined.withColumns({c: F.col(c) + F.col(f"{c}_start") for c in columns}).drop(*(f"{c}_start" for c in columns))
