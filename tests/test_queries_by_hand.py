"""Every report and merge on small made-up tables, with its expected rows worked out by hand."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlark.plans import queries as Q
from ledgerlark.plans import validation as V
from ledgerlark.sources.scan import SchemaMismatch
from ledgerlark.sources.store import TableStore
from tests.test_seed_scenario import write_tables

CLOCK = "2025-09-10 12:00:00+00:00"


def at(day, hour=0, minute=0):
    """A time in September 2025; day 0 and below lie in August."""
    return dt.datetime(2025, 9, 1, hour, minute, tzinfo=dt.timezone.utc) + dt.timedelta(days=day - 1)


TABLES = {
    "products": [(1, 1, "P-1", "one", D("1.00"), D("0.50"), 10, True),
                 (2, 1, "P-2", "two", D("1.00"), D("0.50"), 20, True),
                 (3, 1, "P-3", "three", D("1.00"), D("0.50"), 30, False)],
    "inventory": [(1, 1, "MAIN", 10, at(1)), (2, 1, "EAST", 11, at(1)), (3, 2, "MAIN", 4, at(1)),
                  (4, 3, "MAIN", 0, at(1)), (5, 9, "MAIN", 0, at(1))],
    "stock_alerts": [(1, 1, "MAIN", 9, 10, "open", at(9, 12)), (2, 2, "MAIN", 3, 20, "resolved", at(2)),
                     (3, 1, "EAST", 2, 10, "open", at(8, 12)), (4, 2, "MAIN", 3, 20, "OPEN", at(3))],
    "stock_changes": [(1, 1, "MAIN", 50, at(5), 10), (2, 1, "MAIN", 40, at(6), 12),
                      (3, 1, "MAIN", 45, at(7), 11), (2, 1, "MAIN", 40, at(6), 12),
                      (4, 7, "main", 5, at(8), 13)],
    "sales_orders": [(1, "S-1", 1, "confirmed", at(1, 9), "USD", D("10.00")),
                     (2, "S-2", 1, "cancelled", at(1, 10), "THB", D("99.00")),
                     (3, "S-3", 2, "draft", at(1, 23, 59), "THB", D("5.25")),
                     (3, "S-3", 2, "draft", at(1, 23, 59), "THB", D("5.25")),
                     (4, "S-4", 2, "shipped", at(2), "THB", D("7.00"))],
    "order_changes": [(1, 1, "S-1", 1, "shipped", at(1, 9), D("11.00"), at(3), 5),
                      (2, 1, "S-1", 1, "draft", at(1, 9), D("12.00"), at(4), 4),
                      (3, 8, "S-8", 3, "confirmed", at(9), D("3.00"), at(9), 6),
                      (3, 8, "S-8", 3, "confirmed", at(9), D("3.00"), at(9), 6)],
    "invoices": [(1, "I-1", 1, at(-40).date(), at(9).date(), D("1.00"), "pending"),
                 (2, "I-2", 1, at(-90).date(), at(-21).date(), D("2.00"), "overdue"),
                 (3, "I-3", 1, at(1).date(), at(10).date(), D("4.00"), "pending"),
                 (4, "I-4", 1, at(1).date(), None, D("8.00"), "overdue"),
                 (5, "I-5", 1, at(1).date(), at(2).date(), D("16.00"), "paid")],
    "exchange_rates": [(1, "USD", "THB", D("30.000000"), at(7)), (2, "USD", "THB", D("33.000000"), at(8)),
                       (3, "USD", "THB", D("33.000000"), at(10, 11)),
                       (3, "USD", "THB", D("33.000000"), at(10, 11)),
                       (4, "EUR", "THB", D("40.000000"), at(9)), (5, "EUR", "THB", D("41.000000"), at(10, 10)),
                       (6, "OLD", "THB", D("1.000000"), at(-30))],
    "daily_sales_summary": [(1, at(1).date(), 2, D("15.25"), D("7.63"), at(2)),
                            (2, at(2).date(), 3, D("7.00"), D("7.00"), at(3)),
                            (3, at(5).date(), 0, D("0.00"), D("0.00"), at(6))],
    "cron_job_logs": [(1, "job_cleanup", at(2), "success", "ok"), (2, "job_cleanup", at(9), "error", "lost"),
                      (3, "job_check_low_stock", at(9, 1), "error", "disk"),
                      (4, "job_check_low_stock", at(9, 3), "error", "late"),
                      (5, "job_cleanup", None, "success", None)],
    "job_run_details": [(1, 1, "check-low-stock", "succeeded", "1 row", at(9, 0, 59), at(9, 1, 1)),
                        (2, 1, "check-low-stock", "failed", "x", at(9, 2), at(9, 2, 2)),
                        (3, 1, "check-low-stock", "succeeded", "1 row", at(9, 2, 30), at(9, 2, 31)),
                        (4, 2, "cleanup", "running", None, at(10), None)],
}


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, TABLES)


def rows(df, *columns):
    """The chosen columns of all rows; times without their zone."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


def plain(*values):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in values)


def test_latest_rows(spark, tables):
    assert rows(Q.recent_run_details(spark, tables), "rank", "jobname", "status") == [
        (1, "cleanup", "running"), (2, "check-low-stock", "succeeded"), (3, "check-low-stock", "failed"),
        (4, "check-low-stock", "succeeded")]
    assert rows(Q.recent_job_logs(spark, tables), "rank", "id") == [(1, 5), (2, 4), (3, 3), (4, 2), (5, 1)]
    assert rows(Q.recent_exchange_rates(spark, tables), "rank", "id") == [
        (1, 3), (2, 3), (3, 5), (4, 4), (5, 2), (6, 1), (7, 6)]
    assert rows(Q.job_last_runs(spark, tables), "job_name", "id") == [
        ("job_check_low_stock", 4), ("job_cleanup", 2)]


def test_counts_and_contents(spark, tables):
    assert rows(Q.job_status_counts(spark, tables), "job_name", "status", "runs") == [
        ("job_check_low_stock", "error", 2), ("job_cleanup", "error", 1), ("job_cleanup", "success", 2)]
    assert rows(Q.run_durations(spark, tables), "*") == [
        ("check-low-stock", 3, 1, 0, 60.0, 100.0, 120.0), ("cleanup", 1, 0, 1, None, None, None)]
    assert rows(Q.overdue_invoices(spark, tables), "id") == [(2,), (4,)]
    assert rows(Q.list_stock_alerts(spark, tables), "id", "alert_status") == [
        (1, "open"), (2, "resolved"), (3, "open"), (4, "OPEN")]
    assert rows(Q.list_sales_summary(spark, tables), "id", "total_orders") == [(1, 2), (2, 3), (3, 0)]


def test_stock(spark, tables):
    assert rows(Q.stock_positions(spark, tables), "id", "reorder_level", "is_active") == [
        (1, 10, True), (2, 10, True), (3, 20, True), (4, 30, False)]
    assert rows(Q.low_stock_positions(spark, tables), "id", "has_open_alert") == [(1, True), (3, False)]
    assert rows(Q.check_low_stock(spark, tables, CLOCK), "id", "product_id", "warehouse", "current_qty",
                "alert_status") == [(5, 2, "MAIN", 4, "open")]
    assert rows(Q.assign_alert_ids(spark, tables, CLOCK), "*") == [(5, 2, "MAIN", 4)]
    assert rows(Q.open_alert_backlog(spark, tables, CLOCK), "warehouse", "open_alerts", "still_low",
                "mean_age_hours") == [("EAST", 1, 0, 48.0), ("MAIN", 1, 1, 24.0)]


def test_orders_by_day(spark, tables):
    assert rows(Q.daily_order_rollup(spark, tables), "total_orders", "total_revenue", "avg_order_value") == [
        (1, D("7.00"), D("7.00")), (2, D("15.25"), D("7.63"))]
    assert rows(Q.summary_drift(spark, tables), "summary_date", "stored_orders", "actual_orders") == [
        (at(2).date(), 3, 1)]
    assert rows(Q.changes_missed_by_lookback(spark, tables, CLOCK), "order_id", "change_id") == [(1, 1)]


def test_order_merge_writes_the_table(spark, tables):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-", dir="/tmp"), seed=tables)
    expected = [(1, "shipped", "USD", D("11.00")),       # keeps its currency; seq 5 beats the later 4
                (2, "cancelled", "THB", D("99.00")), (3, "draft", "THB", D("5.25")),
                (4, "shipped", "THB", D("7.00")), (8, "confirmed", "THB", D("3.00"))]
    assert rows(Q.merge_order_changes(spark, tables, store), "id", "status", "currency",
                "total_amount") == expected
    assert store.versions("sales_orders") == [1]


def test_stock_merge_writes_the_table(spark, tables):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-", dir="/tmp"), seed=tables)
    assert rows(Q.merge_stock_changes(spark, tables, store), "id", "product_id", "warehouse", "quantity",
                "updated_at") == [
        plain(1, 1, "MAIN", 40, at(6)), plain(2, 1, "EAST", 11, at(1)), plain(3, 2, "MAIN", 4, at(1)),
        plain(4, 3, "MAIN", 0, at(1)), plain(5, 9, "MAIN", 0, at(1)), plain(6, 7, "main", 5, at(8))]
    assert store.versions("inventory") == [1]


def test_invoices(spark, tables):
    assert rows(Q.overdue_after_marking(spark, tables, CLOCK), "id") == [(1,), (2,), (4,)]
    assert rows(Q.overdue_aging(spark, tables, CLOCK), "days_past_due", "invoices", "total_amount") == [
        ("1-30", 1, D("1.00")), ("31-60", 1, D("2.00")), ("no due date", 1, D("8.00"))]


def test_rates(spark, tables):
    assert rows(Q.rate_moves(spark, tables), "base_currency", "rate", "previous_rate", "change_pct") == [
        ("EUR", D("41.000000"), D("40.000000"), 2.5), ("OLD", D("1.000000"), None, None),
        ("USD", D("33.000000"), D("33.000000"), 0.0)]
    # USD still gets new rows, but its rate has not moved since the 8th.
    assert rows(Q.stale_rate_pairs(spark, tables, CLOCK), "base_currency", "unchanged_since",
                "hours_unchanged") == [plain("OLD", at(-30), 972.0), plain("USD", at(8), 60.0)]
    assert rows(Q.pairs_lost_by_cleanup(spark, tables, CLOCK), "base_currency", "rows_deleted") == [("OLD", 1)]


def test_error_counts_only_for_a_run_still_going(spark, tables):
    # The error at 03:00 came after the run of 02:30 had ended.
    assert rows(Q.swallowed_errors(spark, tables), "runid", "log_id") == [(1, 3)]


@pytest.mark.parametrize("query,job,message", [
    (Q.update_exchange_rates, "job_update_exchange_rates", "seeded 3 new rate rows"),
    (Q.daily_sales_summary, "job_daily_sales_summary", "summary upserted for last 7 days"),
    (Q.mark_overdue_invoices, "job_mark_overdue_invoices", "1 invoice(s) marked overdue"),
    (Q.check_low_stock, "job_check_low_stock", "1 new alert(s)"),
    (Q.cleanup, "job_cleanup", "old logs and fx history trimmed")])
def test_job_queries_log_their_run(spark, tables, query, job, message):
    store = TableStore(spark, tempfile.mkdtemp(prefix="job-", dir="/tmp"), seed=tables)
    result = query(spark, tables, CLOCK, store)
    assert rows(store.read("cron_job_logs").where("id = 6"), "job_name", "status", "message") == [
        (job, "success", message)]
    if job == "job_cleanup":
        assert rows(result, "*") == [("cron_job_logs", 4, 1), ("exchange_rates", 6, 1)]


def test_nightly_refresh_counts_changes(spark, tables):
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"), seed=tables)
    columns = ("table_name", "rows_added", "rows_changed", "rows_removed")
    assert rows(Q.nightly_refresh(spark, tables, CLOCK, store), *columns) == [
        ("cron_job_logs", 5, 0, 1), ("daily_sales_summary", 1, 0, 0), ("exchange_rates", 3, 0, 1),
        ("inventory", 1, 1, 0), ("invoices", 0, 1, 0), ("job_run_details", 0, 0, 0),
        ("sales_orders", 1, 1, 0), ("stock_alerts", 1, 0, 0)]
    # At the same clock, a second run only adds rates and log rows.
    again = rows(Q.nightly_refresh(spark, tables, CLOCK, store), *columns)
    assert [row for row in again if any(row[1:])] == [
        ("cron_job_logs", 5, 0, 0), ("exchange_rates", 3, 0, 0)]


def test_load_publishes_clean_tables_only(spark):
    clean = {name: TABLES[name] for name in ("products", "daily_sales_summary")}
    clean["inventory"] = TABLES["inventory"][:4]
    clean["invoices"] = [(1, "I-1", 5, at(1).date(), at(2).date(), D("1.00"), "void")]   # two faults
    store = TableStore(spark, tempfile.mkdtemp(prefix="load-", dir="/tmp"))
    got = rows(V.load_tables(spark, write_tables(spark, clean), store),
               "table_name", "rows_read", "violations", "status")
    assert ("inventory", 4, 0, "loaded") in got and ("invoices", 1, 2, "rejected") in got
    assert store.read("inventory").count() == 4
    assert not os.path.exists(f"{store.root}/invoices")


def test_load_fails_on_text_where_a_time_belongs(spark, tables):
    folder = write_tables(spark, {**TABLES, "exchange_rates": []})
    # Broken on purpose: a text that is no time would load as a null.
    broken = spark.read.parquet(f"{tables}/exchange_rates.parquet").withColumn(
        "fetched_at", F.lit("not a time"))
    other = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    for name in TABLES:
        source = broken if name == "exchange_rates" else spark.read.parquet(f"{folder}/{name}.parquet")
        source.write.parquet(f"{other}/{name}.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="load-", dir="/tmp"))
    with pytest.raises(SchemaMismatch, match="fetched_at is string"):
        V.load_tables(spark, other, store)
    assert os.listdir(store.root) == []
