"""A whole tick over a small hand-built ERP: every job's result worked out by hand."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from ledgerlark.plans.runlog import run_cleanup, run_tick
from ledgerlark.sources.schemas import ALL_TABLES
from ledgerlark.sources.store import TableStore

NOW = dt.datetime(2025, 9, 10, 8, 30, tzinfo=dt.timezone.utc)


def days(n):
    return NOW + dt.timedelta(days=n)


def date(n):
    return days(n).date()


def write_tables(spark, rows):
    """A folder of tables; those not named are empty."""
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    for name, spec in ALL_TABLES.items():
        spark.createDataFrame(rows.get(name, []), spec.schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def seed(spark):
    # The ERP rows below are made up for the test.
    return write_tables(spark, {
        "products": [
            (1, 3, "BOLT-A", "bolt", D("2.10"), D("1.00"), 12, True),
            (2, 3, "NUT-B", "nut", D("0.90"), D("0.35"), 41, True),
            (3, 4, "SAW-C", "saw", D("77.00"), D("51.00"), 7, False),
            (5, 4, "AXE-D", "axe", D("64.00"), D("38.50"), 90, True)],
        "inventory": [
            (1, 1, "MAIN", 12, days(-4)), (2, 1, "EAST", 13, days(-4)), (3, 2, "MAIN", 3, days(-9)),
            (4, 3, "MAIN", 0, days(-2)), (5, 5, "MAIN", 17, days(-1))],
        "stock_alerts": [(31, 5, "MAIN", 22, 90, "open", days(-3))],
        "sales_orders": [
            (11, "N-11", 7, "completed", days(-7), "THB", D("310.40")),
            (12, "N-12", 7, "cancelled", days(-1), "THB", D("999.99")),
            (13, "N-13", 8, "draft", days(-1), "THB", D("120.05")),
            (14, "N-14", 9, "shipped", days(-1), "THB", D("80.00")),
            (15, "N-15", 9, "confirmed", days(-1), "THB", D("45.10")),
            (16, "N-16", 8, "completed", days(-8), "THB", D("500.00")),
            (17, "N-17", 7, "confirmed", days(1), "THB", D("64.30"))],
        "invoices": [
            (1, "F-1", 11, date(-31), date(-1), D("310.40"), "pending"),
            (2, "F-2", 13, date(-30), date(0), D("120.05"), "pending"),
            (3, "F-3", 14, date(-35), date(-5), D("80.00"), "Pending"),
            (4, "F-4", 15, date(-35), date(-5), D("45.10"), "paid"),
            (5, "F-5", 16, date(-8), None, D("500.00"), "pending")],
        "exchange_rates": [
            (5, "USD", "THB", D("31.000000"), days(-2)), (6, "SGD", "THB", D("24.500000"), days(-1)),
            (9, "USD", "THB", D("32.000000"), days(-1))],
        "rate_adjustments": [("USD", "THB", D("0.00250000"))],
        "daily_sales_summary": [
            (4, date(-30), 2, D("18.00"), D("9.00"), days(-29)),
            (6, date(-1), 1, D("1.00"), D("1.00"), days(-1))],
        "cron_job_logs": [(70, "job_cleanup", days(-8), "success", "done"),
                          (71, "job_cleanup", days(-6), "success", "done")]})


def new_store(spark, folder):
    return TableStore(spark, tempfile.mkdtemp(prefix="seed-store-", dir="/tmp"), seed=folder)


def test_one_tick(spark):
    store = new_store(spark, seed(spark))
    assert [(e.status, e.message) for e in run_tick(store, NOW)] == [
        ("success", "seeded 2 new rate rows"),
        ("success", "summary upserted for last 7 days"),
        ("success", "1 invoice(s) marked overdue"),
        ("success", "2 new alert(s)"),
        ("success", "old logs and fx history trimmed")]

    rates = {(r.id, r.base_currency, r.rate) for r in store.read("exchange_rates").collect()}
    assert rates == {(5, "USD", D("31.000000")), (6, "SGD", D("24.500000")),
                     (9, "USD", D("32.000000")), (10, "SGD", D("24.500000")),
                     (11, "USD", D("32.080000"))}

    summary = {r.summary_date: (r.total_orders, r.total_revenue, r.avg_order_value)
               for r in store.read("daily_sales_summary").collect()}
    assert summary == {date(-30): (2, D("18.00"), D("9.00")),
                       date(-7): (1, D("310.40"), D("310.40")),
                       date(-1): (3, D("245.15"), D("81.72")),
                       date(1): (1, D("64.30"), D("64.30"))}

    assert {r.id: r.status for r in store.read("invoices").collect()} == {
        1: "overdue", 2: "pending", 3: "Pending", 4: "paid", 5: "pending"}
    assert {(r.id, r.product_id, r.warehouse, r.current_qty, r.alert_status)
            for r in store.read("stock_alerts").collect()} == {
        (31, 5, "MAIN", 22, "open"), (32, 1, "MAIN", 12, "open"), (33, 2, "MAIN", 3, "open")}
    assert sorted(r.id for r in store.read("cron_job_logs").collect()) == [71, 72, 73, 74, 75, 76]

    versions = store.versions("invoices")
    again = run_tick(store, NOW)
    assert again[2].message == "0 invoice(s) marked overdue"
    assert again[3].message == "0 new alert(s)"
    assert store.versions("invoices") == versions          # nothing to change, nothing written


def test_cleanup_a_month_later_erases_every_rate(spark):
    store = new_store(spark, seed(spark))
    run_cleanup(store, days(31))
    assert store.read("exchange_rates").count() == 0
    (row,) = store.read("cron_job_logs").collect()
    assert (row.job_name, row.message) == ("job_cleanup", "old logs and fx history trimmed")
