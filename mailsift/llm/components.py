"""Connected components of links between ids, as distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.rows import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for every id in ``links`` (``a``, ``b``) other than roots.

    Alternates two steps until nothing changes: every id hands its larger neighbours to its
    smallest one, then its smaller neighbours. Each takes a grouped minimum and a join, so no id's
    neighbours gather in one task. The number of rounds grows with the logarithm of the longest chain.
    """
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")))
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = stars.agg(state).first()[0]
    while True:
        both = stars.union(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        larger = (
            both.join(least, "high")
            .where("low > high")
            .select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
            .distinct()
        )
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = written(smaller.union(least).distinct(), "links")
        after = stars.agg(state).first()[0]
        if after == before:
            return stars.select(F.col("high").alias("id"), F.col("low").alias("root"))
        before = after
