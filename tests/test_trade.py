"""Customers, purchases, payments and rates on small made-up tables, worked out by hand."""

import tempfile
from decimal import Decimal as D

import pytest

from ledgerlark.plans import queries as Q
from ledgerlark.plans import validation as V
from ledgerlark.sources.store import TableStore
from tests.test_queries_by_hand import CLOCK, TABLES, at, plain, rows
from tests.test_seed_scenario import write_tables

TRADE = {
    "customers": [(1, "C-1", "one", None, None, D("10.00"), at(1)), (2, "C-2", "two", None, None, D("3.00"), at(1))],
    "sales_orders": [(1, "S-1", 1, "confirmed", at(3, 9), "USD", D("10.00")),
                     (2, "S-2", 2, "confirmed", at(3, 12), "THB", D("1.50")),
                     (3, "S-3", 2, "confirmed", at(4, 1), "USD", D("0.05")),
                     (4, "S-4", 9, "confirmed", at(2), "USD", D("8.00")),
                     (5, "S-5", None, "cancelled", at(4), "USD", D("8.00"))],
    "exchange_rates": [(1, "USD", "THB", D("30.000000"), at(3, 8)), (2, "USD", "THB", D("31.000000"), at(3, 9)),
                       (3, "USD", "THB", D("32.500000"), at(3, 9)), (3, "USD", "THB", D("32.500000"), at(3, 9)),
                       (4, "USD", "THB", D("90.000000"), at(4, 2)), (5, "THB", "USD", D("0.030000"), at(1))],
    "invoices": [(1, "I-1", 1, at(1).date(), at(9).date(), D("12.00"), "pending"),
                 (2, "I-2", 2, at(1).date(), at(20).date(), D("5.00"), "pending"),
                 (3, "I-3", 2, at(1).date(), at(2).date(), D("4.00"), "overdue"),
                 (4, "I-4", 1, at(1).date(), at(2).date(), D("6.00"), "paid"),
                 (5, "I-5", 9, at(1).date(), at(2).date(), D("7.00"), "cancelled")],
    "payments": [(1, 1, at(5), D("2.00"), "cash"), (1, 1, at(5), D("2.00"), "cash"), (2, 3, at(5), D("4.00"), "cash"),
                 (3, 4, at(5), D("5.99"), "cash"), (4, 5, at(5), D("0.01"), "cash"), (5, 99, at(5), D("1.00"), "cash")],
    "purchase_orders": [(1, "B-1", 70, "sent", at(2), D("1.00")), (2, "B-2", 71, "received", at(2), D("1.00")),
                        (3, "B-3", 72, "draft", at(9), D("1.00"))],
    "purchase_order_items": [(1, 1, 2, 6, D("0.40")), (2, 2, 2, 9, D("0.45")), (3, 3, 2, 50, D("0.10"))],
}


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, {**TABLES, **TRADE})


def test_payments_against_statuses(spark, tables):
    assert rows(Q.reconcile_payments(spark, tables, CLOCK), "invoice_id", "paid_total", "finding") == [
        (3, D("4.00"), "overdue_but_paid"), (4, D("5.99"), "paid_but_short"),
        (5, D("0.01"), "cancelled_but_paid")]


def test_customer_at_the_limit_is_absent(spark, tables):
    # Customer 1 owes 12 - 2 = 10, exactly the limit; customer 2 owes 5 + 4 - 4 = 5.
    assert rows(Q.customers_over_credit(spark, tables), "*") == [(2, "C-2", D("3.00"), 2, D("5.00"))]


def test_replenishment(spark, tables):
    # Product 2 lacks 20 - 4 + 1 = 17, 6 are on order; of two purchases on one day, the greater id counts.
    assert rows(Q.plan_replenishment(spark, tables), "*") == [
        (1, 1, 0, 1, None, None), (2, 17, 6, 11, 71, D("0.45"))]


def test_revenue_at_the_rate_of_the_order(spark, tables):
    # At 09:00 the greater id wins; the order of the 4th at 01:00 takes the last rate of the 3rd.
    assert rows(Q.daily_revenue_in_thb(spark, tables), "*") == [
        (at(2).date(), 1, 1, D("0.00")), (at(3).date(), 2, 0, D("326.50")), (at(4).date(), 1, 0, D("1.63"))]


def test_recovered_alerts_are_resolved(spark, tables):
    store = TableStore(spark, tempfile.mkdtemp(prefix="resolve-", dir="/tmp"), seed=tables)
    got = rows(Q.resolve_recovered_alerts(spark, tables, CLOCK, store), "id", "alert_status")
    assert got == [(1, "open"), (2, "resolved"), (3, "resolved"), (4, "OPEN")]   # 1 equals its level
    assert rows(store.read("cron_job_logs").where("id = 6"), "status", "message") == [
        ("success", "1 alert(s) resolved")]


def test_archive_keeps_days_that_the_cleanup_cut(spark, tables):
    store = TableStore(spark, tempfile.mkdtemp(prefix="archive-", dir="/tmp"), seed=tables)
    whole = rows(Q.archive_rate_history(spark, tables, store), "base_currency", "rate_date", "first_rate",
                 "last_rate", "low_rate", "high_rate", "observations")
    assert plain("USD", at(3).date(), D("30.000000"), D("32.500000"), D("30.000000"), D("32.500000"), 3) in whole
    store.replace("exchange_rates", store.read("exchange_rates").where("id = 3"))
    assert rows(Q.archive_rate_history(spark, tables, store), "base_currency", "rate_date", "first_rate",
                "last_rate", "low_rate", "high_rate", "observations") == whole


def test_trade_tables_load(spark, tables):
    store = TableStore(spark, tempfile.mkdtemp(prefix="trade-", dir="/tmp"))
    assert rows(V.load_trade_tables(spark, tables, store), "*") == [
        ("customers", 2, 0, "loaded"),
        ("payments", 6, 2, "rejected"),                       # a repeated id and a missing invoice
        ("purchase_order_items", 3, 0, "loaded"), ("purchase_orders", 3, 0, "loaded")]
    assert rows(spark.read.parquet(f"{store.root}/orders_without_customer"), "*") == [(4, 9), (5, None)]
