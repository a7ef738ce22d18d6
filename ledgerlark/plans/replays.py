"""Replays of the schedules, computed in closed form instead of tick by tick.

Running a job once per tick would build one plan per tick and grow the
lineage with every step. Each replay here is a single plan: change rows are
assigned to the first tick that sees them, pre-aggregated per key and tick
(so a key holding a large share of the feed collapses before any shuffle),
and per-key windows over at most one row per tick give the state at every
tick. The results equal running the jobs at each tick in turn.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.clock import Clock, to_instant
from ledgerlark.functions.money import mean_half_up, round_half_up
from ledgerlark.plans.jobs import PAIR, latest_rates

MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}

def tick_index(ts_col, first: dt.datetime, last: dt.datetime, unit: str):
    """Index of the first tick at or after ``ts`` (0 for times before the first
    tick); null for times after the last tick, which no tick sees."""
    micros = MICROS[unit]
    since = F.unix_micros(F.col(ts_col)) - F.lit(int(first.timestamp() * 1_000_000))
    index = F.greatest(F.lit(0), F.ceil(since / F.lit(micros)).cast("int"))
    return F.when(F.col(ts_col) <= F.lit(last), index)


def tick_time(index_col, first: dt.datetime, unit: str):
    seconds = F.lit(int(first.timestamp())) + F.col(index_col).cast("long") * (MICROS[unit] // 1_000_000)
    return F.timestamp_seconds(seconds)


# -- rates ---------------------------------------------------------------------------

def roll_rates_forward(rates: DataFrame, adjustments: DataFrame, as_of: Clock,
                       steps: int = 60) -> DataFrame:
    """Every rate the rate job appends when run once a minute from ``as_of``.

    Step k runs at ``as_of + (k - 1)`` minutes. A step starts from the pair's
    latest observation, which is the previous step's row unless a stored row
    is stamped later: that row stays latest until a step's time reaches it
    (at equal times the step's newer, higher id wins). Each step rounds half
    away from zero to 6 places, so the sequence is folded per pair with a
    higher-order ``aggregate`` that runs inside the JVM.
    """
    start = to_instant(as_of)
    latest = latest_rates(rates).select(*PAIR, F.col("rate").alias("r0"),
                                        F.col("fetched_at").alias("f0"))
    adj = adjustments.select(*PAIR, "delta").dropDuplicates(PAIR)
    base = latest.join(adj, PAIR, "left").withColumn("d", F.coalesce("delta", F.lit(0)))
    ahead = F.unix_micros("f0") - F.lit(int(start.timestamp() * 1_000_000))
    # First step whose predecessor step is at or after the stored latest row.
    first_chained = F.when(ahead <= 0, F.lit(2)).otherwise(
        F.lit(2) + F.ceil(ahead / F.lit(MICROS["minute"])).cast("int"))
    base = base.withColumn("chain_from", first_chained)
    factor = F.lit(1) + F.col("d")
    from_stored = round_half_up(F.col("r0") * factor, 6, 18)

    def step(acc, k):
        prev = F.element_at(acc, -1)
        value = F.when(k < F.col("chain_from"), from_stored).otherwise(
            round_half_up(prev * factor, 6, 18))
        return F.concat(acc, F.array(value))

    empty = F.array().cast("array<decimal(18,6)>")
    folded = base.select(*PAIR, F.aggregate(F.sequence(F.lit(1), F.lit(steps)), empty, step)
                         .alias("rates"))
    out = folded.select(*PAIR, F.posexplode("rates").alias("pos", "rate"))
    return out.select(*PAIR, (F.col("pos") + 1).cast("int").alias("step"), "rate",
                      (F.lit(start) + F.make_dt_interval(mins=F.col("pos"))).alias("fetched_at"))


# -- hourly low-stock schedule -----------------------------------------------------------

POSITION = ["product_id", "warehouse"]


def replay_low_stock_hourly(inventory: DataFrame, changes: DataFrame, products: DataFrame,
                            alerts: DataFrame, first_tick: Clock, last_tick: Clock) -> DataFrame:
    """Every alert an hourly low-stock run raises from ``first_tick`` to ``last_tick``.

    At tick T the inventory holds the newest change (greatest seq) among
    those with ``changed_at <= T``; the check then runs against the stored
    alerts plus those raised earlier. Alerts stay open, so a position raises
    once, at the first tick where one of its rows is low: with the stored
    quantities at the first tick if no change is visible yet (only the low
    rows raise), else with the merged level (every row of the position, or
    the one row a new position is inserted as). Positions with a stored open
    alert never raise.
    """
    first, last = to_instant(first_tick), to_instant(last_tick)
    levels = products.select(F.col("id").alias("product_id"), "reorder_level", "is_active")
    visible = changes.withColumn("tick", tick_index("changed_at", first, last, "hour")) \
                     .filter(F.col("tick").isNotNull())
    # One row per position and tick: the greatest seq that became visible then.
    per_tick = visible.groupBy(*POSITION, "tick").agg(
        F.max(F.struct("seq", "quantity")).alias("best"))
    so_far = Window.partitionBy(*POSITION).orderBy("tick").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    states = per_tick.withColumn("state", F.max("best").over(so_far)) \
                     .select(*POSITION, "tick", F.col("state.quantity").alias("quantity"))
    # One pass per position: its first visible change, and its first low state.
    is_low = (F.col("quantity") <= F.col("reorder_level")) & F.col("is_active")
    per_position = states.join(levels, "product_id", "left").groupBy(*POSITION).agg(
        F.min("tick").alias("first_change"),
        F.min(F.when(is_low, F.struct("tick", "quantity", "reorder_level"))).alias("hit"))
    first_seen = per_position.select(*POSITION, "first_change")
    first_low = per_position.filter(F.col("hit").isNotNull()).select(
        *POSITION, F.col("hit.tick").alias("tick"), F.col("hit.quantity").alias("quantity"),
        F.col("hit.reorder_level").alias("reorder_level"))

    stored = inventory.select("id", *POSITION, "quantity").join(levels, "product_id")
    stored = stored.join(first_seen, POSITION, "left")
    initially_low = stored.filter(
        (F.col("first_change").isNull() | (F.col("first_change") > 0))
        & (F.col("quantity") <= F.col("reorder_level")) & F.col("is_active"))
    at_start = initially_low.select(*POSITION, F.col("quantity").alias("current_qty"),
                                    "reorder_level", F.lit(0).alias("tick"))
    start_positions = at_start.select(*POSITION).distinct()
    later = first_low.join(start_positions, POSITION, "left_anti")
    # Rows of the position at that tick: every stored row, or one new row.
    rows_per_position = inventory.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("rows"))
    later = later.join(rows_per_position, POSITION, "left") \
        .withColumn("copies", F.coalesce("rows", F.lit(1)))
    from_changes = later.select(
        *POSITION, F.col("quantity").alias("current_qty"), "reorder_level", "tick",
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("__copy")) \
        .drop("__copy")
    raised = at_start.unionByName(from_changes)
    blocked = alerts.filter(F.col("alert_status") == "open").select(*POSITION).distinct()
    raised = raised.join(blocked, POSITION, "left_anti")
    return raised.select(*POSITION, "current_qty", "reorder_level",
                         F.lit("open").alias("alert_status"),
                         tick_time("tick", first, "hour").alias("created_at"))


# -- nightly summary schedule ---------------------------------------------------------------

def order_version_intervals(orders: DataFrame, changes: DataFrame, first: dt.datetime,
                            last: dt.datetime, n_ticks: int) -> DataFrame:
    """Per order, the versions it holds over the ticks as ``[from_tick, to_tick)``.

    The stored version holds until the first tick that sees a change; after
    that the version with the greatest seq seen so far holds. Orders only in
    the feed exist from their first visible change.
    """
    visible = changes.withColumn("tick", tick_index("changed_at", first, last, "day")) \
                     .filter(F.col("tick").isNotNull())
    per_tick = visible.groupBy("order_id", "tick").agg(
        F.max(F.struct("seq", "status", "order_date", "total_amount")).alias("best"))
    by_order = Window.partitionBy("order_id").orderBy("tick")
    so_far = by_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_tick.select(
        F.col("order_id").alias("id"), F.col("tick").alias("from_tick"),
        F.coalesce(F.lead("tick").over(by_order), F.lit(n_ticks)).alias("to_tick"),
        F.max("best").over(so_far).alias("v"))
    states = states.select("id", "from_tick", "to_tick", F.col("v.status").alias("status"),
                           F.col("v.order_date").alias("order_date"),
                           F.col("v.total_amount").alias("total_amount"))
    first_change = per_tick.groupBy(F.col("order_id").alias("id")).agg(
        F.min("tick").alias("to_tick"))
    stored = orders.dropDuplicates(["id"]).join(first_change, "id", "left").select(
        "id", F.lit(0).alias("from_tick"), F.coalesce("to_tick", F.lit(n_ticks)).alias("to_tick"),
        "status", "order_date", "total_amount").filter(F.col("to_tick") > 0)
    return stored.unionByName(states)


def replay_sales_summary_daily(orders: DataFrame, changes: DataFrame, summary: DataFrame,
                               first_tick: Clock, last_tick: Clock,
                               lookback_days: int = 7) -> DataFrame:
    """The summary a nightly summary run leaves after ticks ``first_tick..last_tick``.

    At tick T the orders are the stored orders merged with the changes seen
    by T, and the job upserts every date from ``date(T) - lookback_days``
    (no upper bound) that has a counted order. So each date ends with the
    measures of the last tick that saw it in its window with a counted
    order; dates never upserted keep their stored values. The last tick per
    date comes from the version intervals alone; the measures are then summed
    over the intervals covering that tick.
    """
    first, last = to_instant(first_tick), to_instant(last_tick)
    n_ticks = int((last - first) / dt.timedelta(days=1)) + 1
    first_day = first.astimezone(dt.timezone.utc).date()
    intervals = order_version_intervals(orders, changes, first, last, n_ticks)
    counted = intervals.filter(F.col("status") != "cancelled").withColumn(
        "summary_date", F.to_date("order_date"))
    # The last tick whose window still holds the date: date(T) <= date + lookback.
    reach = F.least(F.lit(n_ticks - 1),
                    F.datediff(F.col("summary_date"), F.lit(first_day)) + lookback_days)
    counted = counted.withColumn("reach", reach).filter(
        (F.col("reach") >= 0) & (F.col("from_tick") <= F.col("reach")))
    # A difference array per date: +1 and +amount where a counted version
    # starts, -1 and -amount where it ends within the date's reach. After a
    # partial aggregation there is at most one row per date and tick.
    start = F.struct(F.col("from_tick").alias("tick"), F.lit(1).alias("dn"),
                     F.col("total_amount").alias("damount"))
    end = F.struct(F.col("to_tick").alias("tick"), F.lit(-1).alias("dn"),
                   (-F.col("total_amount")).alias("damount"))
    events = F.when(F.col("to_tick") <= F.col("reach"), F.array(start, end)) \
        .otherwise(F.array(start))
    deltas = counted.select("summary_date", "reach", F.explode(events).alias("e")) \
        .groupBy("summary_date", "reach", F.col("e.tick").alias("tick")) \
        .agg(F.sum("e.dn").alias("dn"), F.sum("e.damount").alias("damount"))
    by_tick = Window.partitionBy("summary_date").orderBy("tick")
    running = by_tick.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = deltas.select(
        "summary_date", "reach", "tick",
        F.sum("dn").over(running).alias("n"), F.sum("damount").over(running).alias("total"),
        F.lead("tick").over(by_tick).alias("next_tick"))
    # Each segment holds from its tick up to the next event; the date's last
    # upsert is the latest tick, within reach, of a segment with orders.
    segments = segments.filter(F.col("n") > 0).withColumn(
        "at", F.least(F.coalesce(F.col("next_tick"), F.col("reach") + 1) - 1, F.col("reach")))
    last_upsert = segments.groupBy("summary_date").agg(
        F.max(F.struct("at", "n", "total")).alias("u"))
    measures = last_upsert.select(
        "summary_date", F.col("u.n").cast("int").alias("total_orders"),
        F.col("u.total").cast("decimal(16,2)").alias("total_revenue"),
        mean_half_up(F.col("u.total"), F.col("u.n")).alias("avg_order_value"),
        tick_time("u.at", first, "day").alias("generated_at"))
    # One outer join keeps stored dates never upserted and takes the
    # measures of upserted ones, so the measures are computed once.
    stored = summary.select("summary_date", *[F.col(c).alias(f"__stored_{c}") for c in MEASURES])
    joined = stored.join(measures.withColumn("__upserted", F.lit(True)), "summary_date", "full_outer")
    upserted = F.coalesce(F.col("__upserted"), F.lit(False))
    return joined.select("summary_date", *[
        F.when(upserted, F.col(c)).otherwise(F.col(f"__stored_{c}")).alias(c) for c in MEASURES])


MEASURES = ("total_orders", "total_revenue", "avg_order_value", "generated_at")


__all__ = ["roll_rates_forward", "replay_low_stock_hourly", "replay_sales_summary_daily",
           "order_version_intervals", "tick_index"]
