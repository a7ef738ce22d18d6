"""Connected components of links between 64-bit node ids, as rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.storage import stored


def _hang_on_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it.

    One star takes the neighbours above the node, the other those below it and the node itself.
    Minima are formed before the shuffle, so a node with many neighbours costs no more.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = turned if only_smaller else links.unionByName(turned)
    lowest = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.min("a")).alias("root"))
    around = both.join(lowest, F.col("a") == F.col("node"))
    if only_smaller:
        moved = around.select(F.col("root").alias("a"), F.col("b")).unionByName(
            lowest.select(F.col("root").alias("a"), F.col("node").alias("b")))
    else:
        moved = around.where("b > a").select(F.col("root").alias("a"), F.col("b"))
    return moved.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of the component of each linked node: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``. Nodes without links are not in the result. Each
    round is written to shared storage, and the number of rounds grows with the logarithm of a
    component's diameter.
    """
    spark = links.sparkSession
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    now = stored(spark, ordered.where("a < b").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)).alias("n"),
                        F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if state == seen:
            return now.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                now.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        seen = state
        now = stored(spark, _hang_on_smallest(_hang_on_smallest(now, False), True), "links")
