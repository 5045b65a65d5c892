"""Connected components of a table of links.

Each round connects every node to its smallest known neighbour, first from the
larger neighbours' side, then from the smaller ones' side, until every node
hangs directly on the smallest node of its component.  The number of rounds
grows with the logarithm of the component's width, not with its length.  Each
round's links are written below the session's checkpoint folder, so the plan
stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.session import work_area


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _from_larger(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest(both).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _from_smaller(links: DataFrame) -> DataFrame:
    joined = links.join(_smallest(links), "a")
    moved = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(joined.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for each node
    that is linked with a smaller one.  Null ends and loops are no links."""
    spark = links.sparkSession
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    before, now = None, now.distinct()
    root, step = work_area(spark, "components"), 0
    while True:
        path = f"{root}/{step}"
        (now if step == 0 else _from_smaller(_from_larger(now))).write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
