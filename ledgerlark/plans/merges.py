"""Applying change feeds to the order and stock tables.

Feeds deliver full new versions with a source sequence number. The newest
version per key is the one with the greatest ``seq``: repeated deliveries
collapse and late arrivals never undo newer changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.operators.ids import assign_ids, max_id
from ledgerlark.operators.latest import newest_by_seq
from ledgerlark.operators.mutations import INSERTED, upsert
from ledgerlark.sources.schemas import INVENTORY, SALES_ORDERS

ORDER_FIELDS = ["order_no", "customer_id", "status", "order_date", "total_amount"]
POSITION = ["product_id", "warehouse"]
DEFAULT_CURRENCY = SALES_ORDERS.defaults["currency"]


def latest_order_changes(changes: DataFrame) -> DataFrame:
    """The newest change per order, all columns as sent."""
    return newest_by_seq(changes, ["order_id"])


def latest_stock_levels(changes: DataFrame) -> DataFrame:
    """The newest level per product and warehouse (warehouse compared exactly)."""
    return newest_by_seq(changes, POSITION).select(
        *POSITION, "change_id", "quantity", "changed_at", "seq")


def apply_order_versions(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge one version per order into the order table.

    ``versions`` holds at most one row per ``order_id``. Orders in both take
    the version's fields and keep their currency; orders only in
    ``versions`` are inserted with the default currency; the rest stay.
    Exactly repeated order rows appear once.
    """
    source = versions.select(F.col("order_id").alias("id"), *ORDER_FIELDS)
    merged = upsert(orders.dropDuplicates(["id"]), source, ["id"], ORDER_FIELDS,
                    check_source_keys=False)
    currency = F.when(F.col(INSERTED), F.lit(DEFAULT_CURRENCY)).otherwise(F.col("currency"))
    return merged.withColumn("currency", currency).select(*SALES_ORDERS.columns)


def merge_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The order table after applying the newest change of each order."""
    return apply_order_versions(orders, latest_order_changes(changes))


def apply_stock_levels(inventory: DataFrame, levels: DataFrame, start_after: int) -> DataFrame:
    """Merge one level per position into inventory.

    ``levels`` holds at most one row per position with ``quantity`` and
    ``changed_at``. Every stock row of a changed position takes the level and
    ``updated_at = changed_at`` and keeps its id (a position stored twice
    updates both rows); positions new to inventory are inserted once with ids
    above ``start_after``.
    """
    lv = levels.select(*POSITION, F.col("quantity").alias("__qty"),
                       F.col("changed_at").alias("__at"), F.lit(True).alias("__hit"))
    stored = inventory.join(lv, POSITION, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    updated = stored.select(
        "id", *POSITION,
        F.when(hit, F.col("__qty")).otherwise(F.col("quantity")).alias("quantity"),
        F.when(hit, F.col("__at")).otherwise(F.col("updated_at")).alias("updated_at"))
    fresh = lv.join(inventory.select(*POSITION), POSITION, "left_anti").select(
        *POSITION, F.col("__qty").alias("quantity"), F.col("__at").alias("updated_at"))
    inserted = assign_ids(fresh, start_after, POSITION)
    return updated.unionByName(inserted.select(*INVENTORY.columns)).select(*INVENTORY.columns)


def merge_stock_changes(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Inventory after applying the newest level of each position."""
    levels = latest_stock_levels(changes)
    return apply_stock_levels(inventory, levels, max_id(inventory))


__all__ = ["latest_order_changes", "latest_stock_levels", "merge_order_changes",
           "merge_stock_changes", "apply_order_versions", "apply_stock_levels"]
