"""The refresh jobs driven by arriving change rows.

Each feed is read as a file stream with its declared schema and reduced to the newest version per
key by :mod:`ledgerlark.streaming.versions`. After each run of a stream (``trigger(availableNow=True)``)
the stored table is merged with those versions and written, and the summary upsert or alert check
runs over it. A run without ``max_files_per_trigger`` commits exactly one micro-batch, so then the
tables follow every micro-batch; with a rate limit a run may commit several and they follow the last.

Tables are written once per committed batch, so re-running with nothing new changes nothing, and a
stopped stream resumes from its checkpoint. Each merge starts from the table as the last one left it:
a position keeps the id that it got when it first appeared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.clock import (Clock, instant, midnight_days_before_today,
                                        to_instant)
from ledgerlark.operators.ids import max_id
from ledgerlark.operators.relational import rollup_measures
from ledgerlark.plans import jobs as J
from ledgerlark.plans.merges import POSITION, apply_order_versions, apply_stock_levels
from ledgerlark.plans.reports import low_stock_positions
from ledgerlark.session import checkpoint_root
from ledgerlark.sources.scan import stream_table
from ledgerlark.sources.schemas import DAILY_ORDER_TOTALS, STREAM_PROGRESS
from ledgerlark.sources.store import TableStore
from ledgerlark.streaming.versions import VersionStream, matching


def order_versions(spark: SparkSession, feed_dir: str, work_dir: str,
                   max_files_per_trigger: int | None = None) -> VersionStream:
    """The newest version per order from the ``order_changes`` feed (greatest seq)."""
    feed = stream_table(spark, feed_dir, "order_changes", max_files_per_trigger)
    return VersionStream(spark, feed, ("order_id",), (F.col("seq"),),
                         f"{work_dir}/order_versions", f"{work_dir}/order_versions.checkpoint")


def stock_levels(spark: SparkSession, feed_dir: str, work_dir: str,
                 max_files_per_trigger: int | None = None) -> VersionStream:
    """The newest level per product and warehouse from the ``stock_changes`` feed."""
    feed = stream_table(spark, feed_dir, "stock_changes", max_files_per_trigger)
    return VersionStream(spark, feed, tuple(POSITION), (F.col("seq"),),
                         f"{work_dir}/stock_levels", f"{work_dir}/stock_levels.checkpoint")


def rate_observations(spark: SparkSession, feed_dir: str, work_dir: str,
                      max_files_per_trigger: int | None = None) -> VersionStream:
    """The latest observation per pair: greatest fetched_at, then greatest id.

    Pairs are few, so the stream keeps per-pair state and emits a pair's row
    only when its latest observation changes.
    """
    feed = stream_table(spark, feed_dir, "exchange_rates", max_files_per_trigger)
    return VersionStream(spark, feed, tuple(J.PAIR),
                         (F.unix_micros("fetched_at"), F.col("id")),
                         f"{work_dir}/latest_rates", f"{work_dir}/latest_rates.checkpoint",
                         stateful=True)


def current_rates(rates: VersionStream) -> DataFrame:
    return rates.latest().select(*J.PAIR, "id", "rate", "fetched_at")


def _progress(store: TableStore, table: str) -> tuple[int | None, dt.date | None] | None:
    """The batch and day up to which ``table`` has been brought, None before the first time."""
    if not store.versions(STREAM_PROGRESS.name):
        return None
    row = store.read(STREAM_PROGRESS.name).where(F.col("table_name") == table).first()
    return row and (row.batch, row.day)


def _publish(store: TableStore, frames: dict[str, DataFrame], table: str, batch: int | None,
             day: dt.date | None = None) -> None:
    """Write new states of tables together with the progress of ``table``, so a repeated call finds
    its work done."""
    row = store.spark.createDataFrame([(table, batch, day)], STREAM_PROGRESS.schema)
    if store.versions(STREAM_PROGRESS.name):
        row = row.unionByName(store.read(STREAM_PROGRESS.name).where(F.col("table_name") != table))
    store.replace_together({**frames, STREAM_PROGRESS.name: row})


def _signed(orders: DataFrame, sign: int) -> DataFrame:
    """What counted orders add to the totals of their dates, or take away."""
    return J.counted_orders(orders).select(
        F.to_date("order_date").alias("summary_date"), F.lit(sign).cast("long").alias("__n"),
        (sign * F.col("total_amount")).alias("__total"))


def refresh_orders(store: TableStore, versions: VersionStream) -> DataFrame:
    """Write the order table with the newest versions, and the totals of every date; return the orders.

    Only orders with rows since the last time are merged. The totals change by differences: what
    those orders counted before is taken away, and what they count now is added.
    """
    batch, done = versions.last_committed_batch(), _progress(store, "sales_orders")
    if batch is None or done == (batch, None):
        return store.read("sales_orders")
    stored = store.read("sales_orders")
    if done is None:
        stored = stored.dropDuplicates(["id"])
    checkpoint_root(store.spark)
    newest = versions.latest(None if done is None else done[0]).checkpoint()
    changed = newest.select(F.col("order_id").alias("id"))
    before = matching(stored, changed)
    after = apply_order_versions(before, newest)
    totals = store.read(DAILY_ORDER_TOTALS.name) if done else _signed(stored, 1)
    totals = totals.unionByName(_signed(before, -1)).unionByName(_signed(after, 1)).groupBy(
        "summary_date").agg(F.sum("__n").alias("__n"),
        F.sum("__total").cast("decimal(30,2)").alias("__total"))
    _publish(store, {"sales_orders": matching(stored, changed, "left_anti").unionByName(after),
                     DAILY_ORDER_TOTALS.name: totals.where("__n > 0")}, "sales_orders", batch)
    return store.read("sales_orders")


def refresh_inventory(store: TableStore, levels: VersionStream) -> DataFrame:
    """Write inventory with the levels that are new since the last time, and return it."""
    batch, done = levels.last_committed_batch(), _progress(store, "inventory")
    if batch is not None and done != (batch, None):
        stored = store.read("inventory")
        newest = levels.latest(None if done is None else done[0])
        _publish(store, {"inventory": apply_stock_levels(stored, newest, max_id(stored))},
                 "inventory", batch)
    return store.read("inventory")


def refresh_sales_summary(store: TableStore, versions: VersionStream, as_of: Clock) -> DataFrame:
    """Write the merged orders, then upsert the recent days into the summary.

    The days' measures come from the totals that the orders keep, so no order is read for them. The
    summary is written once per batch and date, so it also moves on when a day passes without
    changes. Returns the window's rows: one per date with a counted order.
    """
    orders, batch = refresh_orders(store, versions), versions.last_committed_batch()
    if batch is None:
        recent = J.recent_daily_totals(orders, as_of)
    else:
        since = F.to_date(midnight_days_before_today(as_of, J.LOOKBACK_DAYS))
        recent = rollup_measures(store.read(DAILY_ORDER_TOTALS.name).where(
            F.col("summary_date") >= since))
    day = to_instant(as_of).astimezone(dt.timezone.utc).date()
    if _progress(store, "daily_sales_summary") != (batch, day):
        _publish(store, {"daily_sales_summary": J.upsert_summary(
            store.read("daily_sales_summary"), recent, as_of)}, "daily_sales_summary", batch, day)
    return recent.withColumn("generated_at", instant(as_of))


def refresh_low_stock_alerts(store: TableStore, levels: VersionStream, as_of: Clock) -> DataFrame:
    """Write the merged inventory, then open alerts for its low positions without repeats.

    The first time every position is checked, later those with a new level: all others had theirs
    checked before. Alerts already open block new ones. Returns the low positions and whether an open
    alert covers them afterwards.
    """
    inventory, products = refresh_inventory(store, levels), store.read("products")
    batch, done = levels.last_committed_batch(), _progress(store, "stock_alerts")
    if batch is not None and done != (batch, None):
        alerts = store.read("stock_alerts")
        moved = inventory if done is None else matching(inventory, levels.changed_keys(done[0]))
        new = J.check_low_stock(moved, products, alerts, as_of).result
        _publish(store, {"stock_alerts": alerts.unionByName(new)}, "stock_alerts", batch)
    return low_stock_positions(inventory, products, store.read("stock_alerts"))
