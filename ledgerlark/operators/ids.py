"""Consecutive ids for new rows, equal to a global ``row_number``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_id(df: DataFrame, column: str = "id") -> int:
    """The greatest stored id (0 for an empty table): one scalar to the driver."""
    value = df.agg(F.max(F.col(column))).first()[0]
    return int(value) if value is not None else 0


#: Up to this many new rows are numbered by one ordered ``row_number``; a
#: checked bound, so that task sorts at most this many rows.
SINGLE_TASK_LIMIT = 100_000


def assign_ids(rows: DataFrame, start_after: int, order_by: Sequence[str | Column],
               id_col: str = "id", partitions: int | None = None,
               single_task_limit: int = SINGLE_TASK_LIMIT) -> DataFrame:
    """Give ``rows`` ids ``start_after + 1, + 2, ...`` in ``order_by`` order, no gaps.

    A global ``row_number`` would pull every row into one task. Instead the
    rows are range-partitioned on the order key, numbered inside each range
    after a local sort, and each range adds the count of the ranges before it
    (one small row per range, broadcast by construction). The result equals a
    global ``row_number`` and does not depend on the input partitioning; rows
    equal in every order column are interchangeable.

    The new rows are first checkpointed to the session's checkpoint folder,
    so their plan runs once and the ids cannot change if a lost executor
    forces a recomputation. Most runs add few rows (one per currency pair, a
    few alerts): up to ``single_task_limit`` of them are numbered by a single
    ordered ``row_number`` over the checkpoint; more take the range path,
    whose numbered ranges are checkpointed again before the offsets are
    taken.
    """
    from ledgerlark.session import checkpoint_root

    spark = rows.sparkSession
    checkpoint_root(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    cols = [c for c in rows.columns if c != id_col]
    rows = rows.checkpoint(eager=True)
    if rows.count() <= single_task_limit:
        numbered = F.lit(start_after) + F.row_number().over(Window.orderBy(*order))
        return rows.select(numbered.cast("long").alias(id_col), *cols)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(n, *order)
                  .sortWithinPartitions(*order)
                  .withColumn("__range", F.spark_partition_id())
                  .withColumn("__pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    ranged = ranged.withColumn(
        "__local", F.col("__pos") - F.shiftleft(F.col("__range").cast("long"), 33))
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", F.coalesce(F.sum("__size").over(before), F.lit(0))
                                       .alias("__offset"))
    numbered = ranged.join(F.broadcast(offsets), "__range")
    new_id = (F.lit(start_after) + F.col("__offset") + F.col("__local") + 1).cast("long")
    return numbered.select(new_id.alias(id_col), *cols)
