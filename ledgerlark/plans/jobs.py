"""The maintenance jobs as pure functions from DataFrames and a clock.

Each job returns a :class:`JobOutput`: the DataFrames it would write (a new
state of a table, or rows to append), the rows whose count goes into its log
message, and the result a caller shows. Nothing here reads a clock, writes a
table or collects table data (only scalar maxima of ids reach the driver, and
id assignment checkpoints its numbered rows to the session's checkpoint
folder); :mod:`ledgerlark.plans.runlog` performs the writes and keeps the log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.clock import (Clock, days_before, instant,
                                        midnight_days_before_today, today)
from ledgerlark.functions.money import round_half_up
from ledgerlark.operators.ids import assign_ids, max_id
from ledgerlark.operators.latest import latest_observation
from ledgerlark.operators.mutations import (CHANGED, INSERTED, delete_expired, expired,
                                            update_where, upsert)
from ledgerlark.operators.quality import apply_defaults
from ledgerlark.operators.relational import (daily_rollup, stock_positions,
                                             suppress_existing)
from ledgerlark.sources.schemas import (DAILY_SALES_SUMMARY, EXCHANGE_RATES,
                                        STOCK_ALERTS)

#: Names the jobs write into the log, and their success messages ({n} is the
#: number of affected rows).
RATES_JOB = "job_update_exchange_rates"
SUMMARY_JOB = "job_daily_sales_summary"
OVERDUE_JOB = "job_mark_overdue_invoices"
LOW_STOCK_JOB = "job_check_low_stock"
CLEANUP_JOB = "job_cleanup"

#: Days before today whose orders the summary counts anew.
LOOKBACK_DAYS = 7

RATES_MESSAGE = "seeded {n} new rate rows"
SUMMARY_MESSAGE = "summary upserted for last 7 days"
OVERDUE_MESSAGE = "{n} invoice(s) marked overdue"
LOW_STOCK_MESSAGE = "{n} new alert(s)"
CLEANUP_MESSAGE = "old logs and fx history trimmed"


@dataclass
class Write:
    """One table write: ``mode`` is ``"replace"`` (new state) or ``"append"``."""

    table: str
    df: DataFrame
    mode: str
    #: Boolean column of ``df`` whose true rows are counted and then dropped,
    #: or ``"*"`` to count every written row, or None.
    count: str | None = None
    #: The stored rows that the write changes or removes; if there are none, nothing is written.
    affected: DataFrame | None = None


@dataclass
class JobOutput:
    job_name: str
    result: DataFrame
    writes: list[Write] = field(default_factory=list)
    message: str = ""


# -- rates ------------------------------------------------------------------

PAIR = ["base_currency", "quote_currency"]


def latest_rates(rates: DataFrame) -> DataFrame:
    """Each pair's latest observation: greatest ``fetched_at``, then greatest id.

    Pairs compare exactly as stored; rows stamped after the clock count.
    """
    return latest_observation(rates, PAIR, "fetched_at", "id")


def next_rates(rates: DataFrame, adjustments: DataFrame) -> DataFrame:
    """One step forward per pair: latest rate x (1 + delta), half-up to 6 places.

    A pair without an adjustment row keeps its rate; no pair is added.
    """
    adj = adjustments.select(*PAIR, "delta").dropDuplicates(PAIR)
    latest = latest_rates(rates).select(*PAIR, "rate")
    step = F.col("rate") * (F.lit(1) + F.coalesce(F.col("delta"), F.lit(0)))
    return (latest.join(adj, PAIR, "left")
                  .select(*PAIR, round_half_up(step, 6, 18).alias("rate")))


def update_exchange_rates(rates: DataFrame, adjustments: DataFrame, as_of: Clock) -> JobOutput:
    """Append one new rate per pair, stamped with the run time, above the max id.

    ``fetched_at`` is omitted from the new rows and takes its default, the
    run time, as in an insert with a partial column list.
    """
    stepped = apply_defaults(next_rates(rates, adjustments), EXCHANGE_RATES, as_of)
    new = assign_ids(stepped.drop("id"), max_id(rates), PAIR).select(*EXCHANGE_RATES.columns)
    return JobOutput(RATES_JOB, new, [Write("exchange_rates", new, "append", "*")],
                     RATES_MESSAGE)


# -- sales summary -------------------------------------------------------------

def counted_orders(orders: DataFrame, since=None) -> DataFrame:
    """Orders the summary counts: status not exactly 'cancelled', one row per id.

    Drafts, odd spellings and unknown statuses count. ``since`` is an
    inclusive lower bound on ``order_date`` with no upper bound.
    """
    kept = orders.filter(F.col("status") != "cancelled")
    if since is not None:
        kept = kept.filter(F.col("order_date") >= since)
    return kept.dropDuplicates(["id"])


def recent_daily_totals(orders: DataFrame, as_of: Clock, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count, revenue and average per order date from ``today - lookback_days``."""
    since = midnight_days_before_today(as_of, lookback_days)
    return daily_rollup(counted_orders(orders, since), "order_date", "total_amount")


def upsert_summary(summary: DataFrame, daily: DataFrame, as_of: Clock) -> DataFrame:
    """Upsert per-date measures into the summary; new dates get new ids.

    The summary holds one row per calendar day, so new ids come from a
    ``row_number`` over the new dates in the same pass as the upsert.
    """
    source = daily.withColumn("generated_at", instant(as_of))
    merged = upsert(summary, source, ["summary_date"],
                    ["total_orders", "total_revenue", "avg_order_value", "generated_at"])
    new_dates = Window.partitionBy(F.col(INSERTED)).orderBy("summary_date")
    new_id = F.lit(max_id(summary)) + F.row_number().over(new_dates)
    return merged.withColumn("id", F.when(F.col(INSERTED), new_id.cast("long"))
                                    .otherwise(F.col("id"))) \
                 .select(*DAILY_SALES_SUMMARY.columns)


def daily_sales_summary(orders: DataFrame, summary: DataFrame, as_of: Clock,
                        lookback_days: int = LOOKBACK_DAYS) -> JobOutput:
    """Upsert the recent days' measures, keeping every other summary row."""
    new = upsert_summary(summary, recent_daily_totals(orders, as_of, lookback_days), as_of)
    return JobOutput(SUMMARY_JOB, new, [Write("daily_sales_summary", new, "replace")],
                     SUMMARY_MESSAGE)


# -- invoices ----------------------------------------------------------------------

def _is_due(as_of: Clock):
    return (F.col("status") == "pending") & (F.col("due_date") < today(as_of))


def due_invoices(invoices: DataFrame, as_of: Clock) -> DataFrame:
    """The invoices that the overdue job would change."""
    return invoices.filter(_is_due(as_of))


def mark_overdue(invoices: DataFrame, as_of: Clock) -> DataFrame:
    """Invoices with exactly 'pending' status and a due date before today become
    'overdue', marked in ``__changed``. Due today, null due dates and every
    other status stay as they are."""
    return update_where(invoices, _is_due(as_of), {"status": F.lit("overdue")}, mark=True)


def mark_overdue_invoices(invoices: DataFrame, as_of: Clock) -> JobOutput:
    marked = mark_overdue(invoices, as_of)
    return JobOutput(OVERDUE_JOB, marked.drop(CHANGED),
                     [Write("invoices", marked, "replace", CHANGED, due_invoices(invoices, as_of))],
                     OVERDUE_MESSAGE)


# -- low stock ------------------------------------------------------------------------

def low_positions(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Active products' stock rows at or below the reorder level (nulls: not low)."""
    positions = stock_positions(inventory, products)
    return positions.filter((F.col("quantity") <= F.col("reorder_level")) & F.col("is_active"))


def open_alert_filter():
    return F.col("alert_status") == "open"


def new_low_stock_alerts(inventory: DataFrame, products: DataFrame, alerts: DataFrame,
                         as_of: Clock) -> DataFrame:
    """New alerts, one per raising stock row, before ids are given."""
    low = low_positions(inventory, products)
    raising = suppress_existing(low, alerts, ["product_id", "warehouse"], open_alert_filter())
    rows = raising.select("product_id", "warehouse", F.col("quantity").alias("current_qty"),
                          "reorder_level")
    # alert_status and created_at are omitted and take their defaults: 'open' and the run time.
    return apply_defaults(rows, STOCK_ALERTS, as_of).drop("id")


def check_low_stock(inventory: DataFrame, products: DataFrame, alerts: DataFrame,
                    as_of: Clock) -> JobOutput:
    """Open an alert per low stock row unless an open alert covers its position."""
    rows = new_low_stock_alerts(inventory, products, alerts, as_of)
    new = assign_ids(rows, max_id(alerts), ["product_id", "warehouse", "current_qty"])
    new = new.select(*STOCK_ALERTS.columns)
    return JobOutput(LOW_STOCK_JOB, new, [Write("stock_alerts", new, "append", "*")],
                     LOW_STOCK_MESSAGE)


# -- retention -----------------------------------------------------------------------------

def trim_job_logs(logs: DataFrame, as_of: Clock, days: int = 7) -> DataFrame:
    return delete_expired(logs, "run_at", days_before(as_of, days))


def trim_rate_history(rates: DataFrame, as_of: Clock, days: int = 30) -> DataFrame:
    return delete_expired(rates, "fetched_at", days_before(as_of, days))


def retention_counts(table: str, df: DataFrame, ts_col: str, cutoff) -> DataFrame:
    ts = F.col(ts_col)
    kept = ts.isNull() | (ts >= cutoff)
    return df.agg(F.count(F.when(kept, 1)).alias("rows_kept"),
                  F.count(F.when(~kept, 1)).alias("rows_deleted")) \
             .select(F.lit(table).alias("table_name"), "rows_kept", "rows_deleted")


def cleanup(logs: DataFrame, rates: DataFrame, as_of: Clock, log_days: int = 7,
            rate_days: int = 30) -> JobOutput:
    """Trim the log to ``log_days`` and the rate history to ``rate_days``.

    Cutoffs are strict instants; a pair's last rate is not spared. The result
    counts kept and deleted rows of both inputs, repeats included. A table
    without expired rows is not written again.
    """
    log_cutoff, rate_cutoff = days_before(as_of, log_days), days_before(as_of, rate_days)
    counts = retention_counts("cron_job_logs", logs, "run_at", log_cutoff) \
        .unionByName(retention_counts("exchange_rates", rates, "fetched_at", rate_cutoff))
    return JobOutput(CLEANUP_JOB, counts, [
        Write("cron_job_logs", trim_job_logs(logs, as_of, log_days), "replace",
              affected=expired(logs, "run_at", log_cutoff)),
        Write("exchange_rates", trim_rate_history(rates, as_of, rate_days), "replace",
              affected=expired(rates, "fetched_at", rate_cutoff)),
    ], CLEANUP_MESSAGE)


def purge_run_details(runs: DataFrame, as_of: Clock, days: int = 7) -> DataFrame:
    """Scheduler runs without those that ended more than ``days`` before the clock."""
    return delete_expired(runs, "end_time", days_before(as_of, days))
