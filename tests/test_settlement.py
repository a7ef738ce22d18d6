"""Bookings, statements, lead times, missed runs and master tables, worked out by hand (made-up rows)."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from ledgerlark.plans import queries as Q
from ledgerlark.plans import settlement
from ledgerlark.plans import validation as V
from ledgerlark.plans.reports import missed_runs
from ledgerlark.sources.store import TableStore
from tests.test_queries_by_hand import CLOCK, TABLES, at, rows
from tests.test_seed_scenario import write_tables
from tests.test_trade import TRADE

MORE = {
    "purchase_order_items": [(1, 1, 2, 6, D("0.40")), (2, 1, 2, 4, D("0.45")), (3, 1, 7, 5, D("0.10")),
                             (4, 2, 1, 9, D("0.45")), (5, 4, 1, 3, D("0.45"))],
    "purchase_orders": [(1, "B-1", 70, "sent", at(2), D("1.00")), (2, "B-2", 71, "received", at(2), D("1.00")),
                        (3, "B-3", 70, "Sent", at(2), D("1.00")), (4, "B-4", 70, "sent", at(4), D("1.00"))],
    "inventory": [(1, 2, "MAIN", 10, at(1)), (2, 2, "MAIN", 20, at(1)), (3, 2, "EAST", 4, at(1)),
                  (4, 7, "main", 1, at(1))],
}


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, {**TABLES, **TRADE, **MORE})


@pytest.fixture(scope="module")
def receipts(spark):
    return spark.createDataFrame([(1, at(3, 12)), (1, at(3)), (2, at(2)), (3, at(1)), (9, at(5))],
                                 "po_id long, received_at timestamp")


def store_for(spark, tables):
    return TableStore(spark, tempfile.mkdtemp(prefix="settle-", dir="/tmp"), seed=tables)


def test_deliveries_are_booked_once(spark, tables, receipts):
    store = store_for(spark, tables)
    now = dt.datetime(2025, 9, 10, 12, tzinfo=dt.timezone.utc)
    expected = [(1, 2, "MAIN", 20, now), (2, 2, "MAIN", 20, at(1)), (3, 2, "EAST", 4, at(1)),
                (4, 7, "main", 1, at(1)), (5, 7, "MAIN", 5, now)]
    for _ in range(2):                         # the second run finds nothing to book
        got = Q.receive_purchase_orders(spark, tables, receipts, CLOCK, store)
        assert rows(got, "*") == rows(spark.createDataFrame(expected, got.schema), "*")
    assert rows(store.read("purchase_orders"), "id", "status") == [
        (1, "received"), (2, "received"), (3, "Sent"), (4, "sent")]
    assert rows(store.read("cron_job_logs").where("job_name like '%receive%'"), "status", "message") == [
        ("success", "0 purchase order(s) received"), ("success", "1 purchase order(s) received")]
    assert len(store.versions("inventory")) == 1


def test_failed_booking_changes_no_table(spark, tables, receipts):
    store = store_for(spark, tables)
    huge = store.read("purchase_order_items").selectExpr(
        "id", "po_id", "product_id", "2147483647 quantity", "unit_cost")
    store.replace("purchase_order_items", huge)
    Q.receive_purchase_orders(spark, tables, receipts, CLOCK, store)
    assert store.versions("inventory") == store.versions("purchase_orders") == []
    assert rows(store.read("cron_job_logs").where("job_name like '%receive%'"), "status") == [("error",)]


def test_covered_invoices_are_settled(spark, tables):
    store = store_for(spark, tables)
    for _ in range(2):
        got = rows(Q.settle_paid_invoices(spark, tables, CLOCK, store), "id", "status")
        assert got == [(1, "pending"), (2, "pending"), (3, "paid"), (4, "paid"), (5, "cancelled")]
    assert len(store.versions("invoices")) == 1
    assert rows(Q.reconcile_payments(spark, tables, CLOCK).where("finding = 'overdue_but_paid'"), "*")


def test_statements_carry_a_running_balance(spark, tables):
    # Invoice 5 is cancelled, but its order 9 is missing anyway; payment 5 has no invoice.
    day, paid = at(1).date(), at(5).date()
    assert rows(Q.customer_statements(spark, tables), "*") == sorted([
        (1, day, "invoice", 1, D("12.00"), D("12.00")), (1, day, "invoice", 4, D("6.00"), D("18.00")),
        (1, paid, "payment", 1, D("-2.00"), D("16.00")), (1, paid, "payment", 3, D("-5.99"), D("10.01")),
        (2, day, "invoice", 2, D("5.00"), D("5.00")), (2, day, "invoice", 3, D("4.00"), D("9.00")),
        (2, paid, "payment", 2, D("-4.00"), D("5.00"))], key=repr)


def test_lead_times_run_to_the_first_receipt(spark, tables, receipts):
    purchases = TableStore(spark, "/none", seed=tables).read("purchase_orders")
    assert rows(settlement.supplier_lead_times(purchases, receipts), "*") == [
        (70, 1, 1.0, 1.0, 1.0), (71, 1, 0.0, 0.0, 0.0)]


def test_missed_runs_against_every_tick(spark):
    """Each tick of the week looked at on its own."""
    now = dt.datetime(2025, 9, 10, 12, 0, 30, tzinfo=dt.timezone.utc)
    hours = [now.replace(minute=0, second=0) - dt.timedelta(hours=h) for h in range(-1, 172)]
    ran = [h + dt.timedelta(minutes=7) for i, h in enumerate(hours) if i % 7 and not 40 < i < 60]
    runs = spark.createDataFrame([("cleanup", t) for t in ran + ran[:9]] + [("other", now)],
                                 "jobname string, start_time timestamp")
    got = missed_runs(runs, now)
    checked = sorted(h for h in hours if h >= now - dt.timedelta(days=7) and h + dt.timedelta(hours=1) <= now)
    missed = [h for h in checked if not any(h <= t < h + dt.timedelta(hours=1) for t in ran)]
    stretches = []
    for hour in missed:
        if stretches and hour - stretches[-1][-1] == dt.timedelta(hours=1):
            stretches[-1].append(hour)
        else:
            stretches.append([hour])
    expected = [("cleanup", s[0], s[-1], len(s)) for s in stretches]
    frame = spark.createDataFrame(expected, got.schema)
    assert rows(got.where("jobname = 'cleanup'"), "*") == rows(frame, "*") and len(expected) > 10
    assert rows(got.where("jobname != 'cleanup'"), "jobname", "missed_runs") == [
        ("check-low-stock", 10_079), ("daily-sales-summary", 10_079), ("mark-overdue-invoices", 10_079),
        ("purge-cron-run-details", 6), ("update-exchange-rates", 10_079)]


def test_master_tables_load_only_without_violations(spark):
    def frame(columns, *values):
        return spark.createDataFrame(list(values), columns)

    frames = {
        "departments": frame("id int, name string", (1, "one"), (2, "two")),
        "product_categories": frame("id int, name string", (1, "a"), (2, "a"), (None, "b" * 101)),
        "employees": frame("id long, department_id int, first_name string, last_name string, email string",
                           (1, 1, "x", "y", "1"), (2, 3, "x", "y", "2"), (2, 3, "x", "y", "3")),
        "suppliers": frame("id long, name string, code string", (1, "s" * 200, "1")),
        "sales_order_items": frame("id long, order_id long, product_id long, quantity double, "
                                   "unit_price double", (1, 7, 8, 2.0, 1.5), (2, None, 9, 1.0, 1.0)),
    }
    parents = {"sales_orders": frame("id long", (7,)), "products": frame("id long", (8,))}
    store = TableStore(spark, tempfile.mkdtemp(prefix="master-", dir="/tmp"))
    assert rows(V.load_master_tables(spark, frames, parents, store), "*") == [
        ("departments", 2, 0, "loaded"), ("employees", 3, 3, "rejected"),
        ("product_categories", 3, 3, "rejected"), ("sales_order_items", 2, 2, "rejected"),
        ("suppliers", 1, 0, "loaded")]
    assert rows(store.read("departments"), "id", "name") == [(1, "one"), (2, "two")]
    assert store.versions("employees") == [] and store.versions("suppliers") == [1]
