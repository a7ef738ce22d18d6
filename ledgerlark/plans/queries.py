"""Every job, report and finding as a function of a folder of tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame, reading only the tables it needs
with their declared schemas. Jobs run at ``as_of``; when it is not given, the
session setting ``ledgerlark.as_of`` is used, else the snapshot clock.
Jobs and merges write their tables and log rows to ``store``, by default a new
one below the session's checkpoint folder; ``tables_dir`` is only read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.clock import SNAPSHOT_CLOCK, Clock, to_instant
from ledgerlark.operators.ids import max_id
from ledgerlark.operators.relational import stock_positions as positions
from ledgerlark.plans import jobs as J
from ledgerlark.plans import merges as M
from ledgerlark.plans import replays as P
from ledgerlark.plans import reports as R
from ledgerlark.plans import runlog as L
from ledgerlark.plans import settlement, trade
from ledgerlark.session import work_folder
from ledgerlark.sources.scan import read_table, read_tables
from ledgerlark.sources.store import TableStore
from ledgerlark.streaming import jobs as S

CLOCK_SETTING = "ledgerlark.as_of"


def clock(spark: SparkSession, as_of: Clock | None = None):
    if as_of is None:
        as_of = spark.conf.get(CLOCK_SETTING, None) or SNAPSHOT_CLOCK
    return to_instant(as_of)


def _t(spark, folder, name):
    return read_table(spark, folder, name)


# -- jobs ------------------------------------------------------------------------------

def _store(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    """A new store below the checkpoint folder that reads ``tables_dir`` and never writes there."""
    return TableStore(spark, work_folder(spark, purpose), seed=tables_dir)


def update_exchange_rates(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Run the rate job; the rows it appended: one per pair, stamped with the run time."""
    store = store or _store(spark, tables_dir, "rates")
    top = max_id(store.read("exchange_rates"))
    L.run_update_exchange_rates(store, clock(spark, as_of))
    return store.read("exchange_rates").filter(F.col("id") > top)


def daily_sales_summary(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                        store: TableStore | None = None) -> DataFrame:
    """Run the summary job; the whole summary after upserting the recent days."""
    store = store or _store(spark, tables_dir, "summary")
    L.run_daily_sales_summary(store, clock(spark, as_of))
    return store.read("daily_sales_summary")


def mark_overdue_invoices(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Run the overdue job; the whole invoice table afterwards."""
    store = store or _store(spark, tables_dir, "overdue")
    L.run_mark_overdue_invoices(store, clock(spark, as_of))
    return store.read("invoices")


def check_low_stock(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                    store: TableStore | None = None) -> DataFrame:
    """Run the low-stock job; the alerts it opened, with ids above the stored maximum."""
    store = store or _store(spark, tables_dir, "alerts")
    top = max_id(store.read("stock_alerts"))
    L.run_check_low_stock(store, clock(spark, as_of))
    return store.read("stock_alerts").filter(F.col("id") > top)


def assign_alert_ids(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """New low-stock alerts numbered above the greatest alert id, in key order."""
    t = read_tables(spark, tables_dir, "inventory", "products", "stock_alerts")
    return J.check_low_stock(t["inventory"], t["products"], t["stock_alerts"],
                             clock(spark, as_of)).result.select(
        "id", "product_id", "warehouse", "current_qty")


def cleanup(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
            store: TableStore | None = None) -> DataFrame:
    """Run the cleanup job; rows it kept and deleted in the job log and rate history."""
    store = store or _store(spark, tables_dir, "cleanup")
    now = clock(spark, as_of)
    counts = J.cleanup(store.read("cron_job_logs"), store.read("exchange_rates"), now).result
    L.run_cleanup(store, now)
    return counts


def purge_run_details(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                      store: TableStore | None = None) -> DataFrame:
    """Write the scheduler run history without runs that ended over seven days ago."""
    store = store or _store(spark, tables_dir, "runs")
    L.run_purge_run_details(store, clock(spark, as_of))
    return store.read("job_run_details")


def trim_job_logs(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """The job log without rows older than the seven-day retention (null run times kept)."""
    return J.trim_job_logs(_t(spark, tables_dir, "cron_job_logs"), clock(spark, as_of))


def trim_rate_history(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """The rate history without rows older than the thirty-day retention; no pair is spared."""
    return J.trim_rate_history(_t(spark, tables_dir, "exchange_rates"), clock(spark, as_of))


def scan_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table exactly as stored, with the declared names and types."""
    return _t(spark, tables_dir, "sales_orders")


# -- merges and latest rows ----------------------------------------------------------------

def merge_order_changes(spark: SparkSession, tables_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Write the order table with the newest change of each order (greatest seq) applied."""
    store = store or _store(spark, tables_dir, "orders")
    L.run_merge_order_changes(store)
    return store.read("sales_orders")


def merge_stock_changes(spark: SparkSession, tables_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Write inventory with the newest level of each product and warehouse applied."""
    store = store or _store(spark, tables_dir, "inventory")
    L.run_merge_stock_changes(store)
    return store.read("inventory")


def latest_rate_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each currency pair's latest observation (greatest fetched_at, then id)."""
    return J.latest_rates(_t(spark, tables_dir, "exchange_rates"))


def latest_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest change per order from the order change feed."""
    return M.latest_order_changes(_t(spark, tables_dir, "order_changes"))


def latest_stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest level per product and warehouse from the stock change feed."""
    return M.latest_stock_levels(_t(spark, tables_dir, "stock_changes"))


def stock_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock row next to its product's reorder level and active flag."""
    t = read_tables(spark, tables_dir, "inventory", "products")
    return positions(t["inventory"], t["products"]).select(
        "id", "product_id", "warehouse", "quantity", "reorder_level", "is_active")


def low_stock_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low stock rows of active products and whether an open alert covers them."""
    t = read_tables(spark, tables_dir, "inventory", "products", "stock_alerts")
    return R.low_stock_positions(t["inventory"], t["products"], t["stock_alerts"])


def daily_order_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, revenue and average per order date, over every date."""
    return R.daily_order_rollup(_t(spark, tables_dir, "sales_orders"))


# -- reports -------------------------------------------------------------------------------

def recent_run_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduler's ten latest runs, to see whether jobs fire and how they end."""
    return R.recent_run_details(_t(spark, tables_dir, "job_run_details"))


def recent_job_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest rows of the job log."""
    return R.recent_job_logs(_t(spark, tables_dir, "cron_job_logs"))


def recent_exchange_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight latest rate observations overall."""
    return R.recent_exchange_rates(_t(spark, tables_dir, "exchange_rates"))


def overdue_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose stored status is exactly 'overdue'."""
    return R.overdue_invoices(_t(spark, tables_dir, "invoices"))


def list_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock alert as stored, open and resolved."""
    return _t(spark, tables_dir, "stock_alerts")


def list_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales summary as stored."""
    return _t(spark, tables_dir, "daily_sales_summary")


def job_last_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's latest log row, to see at a glance whether it still fires."""
    return R.job_last_runs(_t(spark, tables_dir, "cron_job_logs"))


def job_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per job and status with first and last run time."""
    return R.job_status_counts(_t(spark, tables_dir, "cron_job_logs"))


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled job: runs, failures, unfinished runs and run times."""
    return R.run_durations(_t(spark, tables_dir, "job_run_details"))


def missed_runs(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """Stretches of the last week in which a scheduled job did not fire."""
    return R.missed_runs(_t(spark, tables_dir, "job_run_details"), clock(spark, as_of))


def swallowed_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors the jobs logged during runs the scheduler recorded as succeeded."""
    t = read_tables(spark, tables_dir, "job_run_details", "cron_job_logs")
    return R.swallowed_errors(t["job_run_details"], t["cron_job_logs"])


def overdue_after_marking(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """Invoices that are overdue once the overdue job has run at the clock."""
    marked = J.mark_overdue_invoices(_t(spark, tables_dir, "invoices"), clock(spark, as_of))
    return R.overdue_invoices(marked.result)


def pairs_lost_by_cleanup(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """Currency pairs the thirty-day rate trim would erase entirely."""
    return R.pairs_lost_by_cleanup(_t(spark, tables_dir, "exchange_rates"), clock(spark, as_of))


def changes_missed_by_lookback(spark: SparkSession, tables_dir: str,
                               as_of: Clock | None = None) -> DataFrame:
    """Orders whose newest change dates them before the summary window."""
    return R.changes_missed_by_lookback(_t(spark, tables_dir, "order_changes"),
                                        clock(spark, as_of))


def summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summary dates whose measures differ from their orders."""
    t = read_tables(spark, tables_dir, "daily_sales_summary", "sales_orders")
    return R.summary_drift(t["daily_sales_summary"], t["sales_orders"])


# -- scheduler tick ------------------------------------------------------------------------

def run_all_jobs(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                 store_root: str | None = None, parallel: bool = True) -> DataFrame:
    """Run one scheduler tick and return the five log rows it appended.

    The rate, summary, overdue, low-stock and cleanup jobs run in that order
    against a table store seeded from ``tables_dir`` (the seed is never
    written); each job writes its table before its log row. The four jobs
    before cleanup touch disjoint tables, so by default their data work runs
    concurrently while their log rows keep the schedule order. ``store_root``
    defaults to a new folder below the session's checkpoint folder.
    """
    store = TableStore(spark, store_root or work_folder(spark, "tick"), seed=tables_dir)
    entries = L.run_tick(store, clock(spark, as_of), parallel=parallel)
    return L.log_rows(spark, entries)


#: Tables that the nightly refresh writes.
REFRESHED = ("sales_orders", "inventory", "exchange_rates", "daily_sales_summary", "invoices",
             "stock_alerts", "cron_job_logs", "job_run_details")


def nightly_refresh(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                    store: TableStore | None = None) -> DataFrame:
    """Apply both change feeds, run the five jobs and purge old runs; what changed per table."""
    store = store or _store(spark, tables_dir, "refresh")
    now = clock(spark, as_of)
    before = store.snapshot(*REFRESHED)
    L.run_merge_order_changes(store)
    L.run_merge_stock_changes(store)
    L.run_tick(store, now, parallel=True)
    L.run_purge_run_details(store, now)
    changes = [R.table_changes(name, before[name], store.read(name)) for name in REFRESHED]
    return reduce(DataFrame.unionByName, changes)


# -- replays of the schedules -------------------------------------------------------------

def roll_rates_forward(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                       steps: int = 60) -> DataFrame:
    """Every rate appended by running the rate job once a minute for an hour."""
    t = read_tables(spark, tables_dir, "exchange_rates", "rate_adjustments")
    return P.roll_rates_forward(t["exchange_rates"], t["rate_adjustments"],
                                clock(spark, as_of), steps)


def _at(day, hour: int):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def replay_low_stock_hourly(spark: SparkSession, tables_dir: str,
                            as_of: Clock | None = None) -> DataFrame:
    """Alerts raised by the hourly low-stock run over the week before the clock.

    Ticks run on the hour from 01:00 seven days before the clock's date up
    to the clock.
    """
    now = clock(spark, as_of)
    first = _at(now.astimezone(dt.timezone.utc).date() - dt.timedelta(days=7), 1)
    last = now.replace(minute=0, second=0, microsecond=0)
    t = read_tables(spark, tables_dir, "inventory", "stock_changes", "products", "stock_alerts")
    return P.replay_low_stock_hourly(t["inventory"], t["stock_changes"], t["products"],
                                     t["stock_alerts"], first, last)


def replay_sales_summary_daily(spark: SparkSession, tables_dir: str,
                               as_of: Clock | None = None, days: int = 30) -> DataFrame:
    """The summary left by the nightly 01:00 summary run over the last ``days`` days."""
    now = clock(spark, as_of)
    today = now.astimezone(dt.timezone.utc).date()
    last = _at(today, 1)
    if last > now:
        last -= dt.timedelta(days=1)
    first = last - dt.timedelta(days=days - 1)
    t = read_tables(spark, tables_dir, "sales_orders", "order_changes", "daily_sales_summary")
    return P.replay_sales_summary_daily(t["sales_orders"], t["order_changes"],
                                        t["daily_sales_summary"], first, last)


# -- streams -----------------------------------------------------------------------------

def _stream_store(spark: SparkSession, tables_dir: str, work: str) -> TableStore:
    return TableStore(spark, f"{work}/tables", seed=tables_dir)


def stream_order_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The order table kept current from the order change feed read as a stream."""
    work = work_dir or work_folder(spark, "order-merge")
    versions = S.order_versions(spark, tables_dir, work)
    versions.run_available()
    return S.refresh_orders(_stream_store(spark, tables_dir, work), versions)


def stream_inventory_merge(spark: SparkSession, tables_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Inventory kept current from the stock change feed read as a stream."""
    work = work_dir or work_folder(spark, "inventory-merge")
    levels = S.stock_levels(spark, tables_dir, work)
    levels.run_available()
    return S.refresh_inventory(_stream_store(spark, tables_dir, work), levels)


def stream_latest_rates(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current rate of every pair from the rate history read as a stream."""
    rates = S.rate_observations(spark, tables_dir, work_dir or work_folder(spark, "latest-rates"))
    rates.run_available()
    return S.current_rates(rates)


def stream_sales_summary(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """The recent days of the summary, kept current as order changes stream in."""
    work = work_dir or work_folder(spark, "sales-summary")
    versions = S.order_versions(spark, tables_dir, work)
    versions.run_available()
    return S.refresh_sales_summary(_stream_store(spark, tables_dir, work), versions,
                                   clock(spark, as_of))


def stream_low_stock_alerts(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                            work_dir: str | None = None) -> DataFrame:
    """Low positions of the stream-merged inventory and their open-alert cover."""
    work = work_dir or work_folder(spark, "low-stock")
    levels = S.stock_levels(spark, tables_dir, work)
    levels.run_available()
    return S.refresh_low_stock_alerts(_stream_store(spark, tables_dir, work), levels,
                                      clock(spark, as_of))


# -- further monitoring ---------------------------------------------------------------------

def stale_rate_pairs(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """Pairs whose rate has not changed for more than a day at the clock."""
    return R.stale_rate_pairs(_t(spark, tables_dir, "exchange_rates"), clock(spark, as_of))


def open_alert_backlog(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """Open alerts per warehouse, their age, and how many positions are still low."""
    t = read_tables(spark, tables_dir, "stock_alerts", "inventory", "products")
    return R.open_alert_backlog(t["stock_alerts"], t["inventory"], t["products"],
                                clock(spark, as_of))


def overdue_aging(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """Overdue invoices after the overdue run, by days past due."""
    return R.overdue_aging(_t(spark, tables_dir, "invoices"), clock(spark, as_of))


def rate_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's latest rate, its previous observation and the move between them."""
    return R.rate_moves(_t(spark, tables_dir, "exchange_rates"))


# -- customers, purchases and payments --------------------------------------------------------

def reconcile_payments(spark: SparkSession, tables_dir: str, as_of: Clock | None = None) -> DataFrame:
    """Invoices whose status contradicts their payments, such as overdue ones that are paid."""
    t = read_tables(spark, tables_dir, "invoices", "payments")
    return trade.reconcile_payments(t["invoices"], t["payments"], clock(spark, as_of))


def customers_over_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who owe more on open invoices than their credit limit."""
    t = read_tables(spark, tables_dir, "customers", "sales_orders", "invoices", "payments")
    return trade.customers_over_credit(t["customers"], t["sales_orders"], t["invoices"], t["payments"])


def plan_replenishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to buy per product: stock missing in low positions less what is on order."""
    t = read_tables(spark, tables_dir, "inventory", "products", "purchase_orders",
                    "purchase_order_items")
    return trade.plan_replenishment(t["inventory"], t["products"], t["purchase_orders"],
                                    t["purchase_order_items"])


def daily_revenue_in_thb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's revenue in one currency, at the rates valid when the orders were placed."""
    t = read_tables(spark, tables_dir, "sales_orders", "exchange_rates")
    return trade.daily_revenue_in_thb(t["sales_orders"], t["exchange_rates"])


def resolve_recovered_alerts(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                             store: TableStore | None = None) -> DataFrame:
    """Resolve alerts of positions that are above their level again; the whole alert table."""
    store = store or _store(spark, tables_dir, "resolve")
    L.run_resolve_recovered_alerts(store, clock(spark, as_of))
    return store.read("stock_alerts")


def receive_purchase_orders(spark: SparkSession, tables_dir: str, receipts: DataFrame,
                            as_of: Clock | None = None, store: TableStore | None = None) -> DataFrame:
    """Book the purchase orders named by ``receipts`` (``po_id``) into stock; the new inventory."""
    store = store or _store(spark, tables_dir, "receive")
    L.run_receive_purchase_orders(store, receipts, clock(spark, as_of))
    return store.read("inventory")


def settle_paid_invoices(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                         store: TableStore | None = None) -> DataFrame:
    """Mark open invoices paid that their payments cover; the whole invoice table."""
    store = store or _store(spark, tables_dir, "settle")
    L.run_settle_paid_invoices(store, clock(spark, as_of))
    return store.read("invoices")


def customer_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's invoices and payments in order, with the balance owed after each."""
    t = read_tables(spark, tables_dir, "invoices", "payments", "sales_orders")
    return settlement.customer_statements(t["invoices"], t["payments"], t["sales_orders"])


def archive_rate_history(spark: SparkSession, tables_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Archive each pair's first, last, lowest and highest rate of every day."""
    store = store or _store(spark, tables_dir, "rate-archive")
    L.run_archive_rate_history(store)
    return store.read("rate_archive")
