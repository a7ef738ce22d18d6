"""Joins, rollups and top-k reports used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.money import mean_half_up


def stock_positions(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Each inventory row next to its product's reorder level and active flag.

    An inner equi-join: stock rows without a product drop out. The planner
    picks broadcast or sort-merge from the runtime sizes; nothing is forced,
    since the product table grows with the business.
    """
    p = products.select(F.col("id").alias("__product_id"), "reorder_level", "is_active")
    return (inventory.join(p, inventory["product_id"] == p["__product_id"], "inner")
                     .drop("__product_id"))


def suppress_existing(candidates: DataFrame, existing: DataFrame, keys: Sequence[str],
                      active: Column) -> DataFrame:
    """``NOT EXISTS (SELECT 1 FROM existing WHERE keys match AND active)``.

    The inner side is reduced to its distinct keys first (a map-side partial
    aggregate), so a key repeated many times costs one row in the shuffle.
    """
    blocking = existing.filter(active).select(*keys).distinct()
    return candidates.join(blocking, list(keys), "left_anti")


def daily_rollup(df: DataFrame, ts_col: str, amount_col: str,
                 date_col: str = "summary_date") -> DataFrame:
    """Count, sum and exact average of ``amount_col`` per date of ``ts_col``.

    The date is taken in the session time zone. Partial aggregation runs
    before the shuffle, so only one row per date and partition moves.
    """
    amount = F.col(amount_col)
    grouped = (df.groupBy(F.to_date(F.col(ts_col)).alias(date_col))
                 .agg(F.count(F.lit(1)).alias("__n"), F.sum(amount).alias("__total")))
    return rollup_measures(grouped, date_col)


def rollup_measures(totals: DataFrame, date_col: str = "summary_date") -> DataFrame:
    """The measures of each date from its number of rows ``__n`` and their sum ``__total``."""
    return totals.select(
        date_col,
        F.col("__n").cast("int").alias("total_orders"),
        F.coalesce(F.col("__total"), F.lit(0)).cast("decimal(16,2)").alias("total_revenue"),
        F.coalesce(mean_half_up(F.col("__total"), F.col("__n")), F.lit(0))
         .cast("decimal(16,2)").alias("avg_order_value"),
    )


def most_recent(df: DataFrame, order_by: Sequence[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """``ORDER BY ... LIMIT n`` numbered 1..n.

    Spark runs this as a per-partition top-n followed by a merge of the
    winners (``TakeOrderedAndProject``); the numbering window then sees at
    most ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), *df.columns)


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only after counting it is at most ``max_rows``.

    Above the bound the DataFrame is returned unchanged and the planner joins
    it with a shuffle (adaptive execution still splits skewed partitions).
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df), True) if small else (df, False)
