"""Gapless row numbers over a global order, without funnelling the data through one task.

``row_number()`` over a window with no partition key moves every row into a single task. Here the
rows are range-partitioned and sorted by the order key instead, each row is tagged with its
partition and its position inside it, and a small table of per-partition counts (one row per
partition and group) turns those into global numbers. The tagged rows are checkpointed first, so a
recomputation after a lost executor cannot shift positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import freeze


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "row_no",
    group_by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order_by``, restarting for each value of ``group_by``.

    ``order_by`` must be a total order (end it with a unique key) so that numbers are reproducible.
    ``group_by`` should have few distinct values (a split, a list name): the offset table holds at
    most one row per partition and group.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in (*group_by, *order_by)]
    tagged = freeze(
        df.orderBy(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    spans = tagged.groupBy("_part", *group_by).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.join(F.broadcast(spans.drop("_n")), ["_part", *group_by])
    return joined.withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_offset") + start)).drop(
        "_part", "_pos", "_first", "_offset"
    )
