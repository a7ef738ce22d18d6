"""Boundary cases of the jobs on small hand-built tables, including odd rows.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlark.functions.money import mean_half_up
from ledgerlark.operators.ids import assign_ids
from ledgerlark.operators.mutations import delete_expired, update_where, upsert
from ledgerlark.plans import jobs as J
from ledgerlark.sources.schemas import (DAILY_SALES_SUMMARY, EXCHANGE_RATES, INVENTORY,
                                        INVOICES, PRODUCTS, RATE_ADJUSTMENTS, SALES_ORDERS,
                                        STOCK_ALERTS)

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 3, 15, 12, 0, tzinfo=UTC)


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def frame(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema)


def test_rates_tie_takes_higher_id_and_missing_adjustment_keeps_rate(spark):
    rates = frame(spark, EXCHANGE_RATES, [
        (1, "USD", "THB", D("33.100000"), ts(2024, 3, 15, 11)),
        (2, "USD", "THB", D("33.400000"), ts(2024, 3, 15, 11)),
        (3, "EUR", "THB", D("41.020000"), ts(2024, 3, 15, 10)),
        (3, "EUR", "THB", D("41.020000"), ts(2024, 3, 15, 10)),   # exact repeat
        (4, "usd", "thb", D("1.000000"), ts(2024, 3, 16, 0)),     # stamped after the clock
    ])
    adj = frame(spark, RATE_ADJUSTMENTS, [("USD", "THB", D("0.00500000")),
                                          ("usd", "thb", D("-0.00500000"))])
    out = J.update_exchange_rates(rates, adj, AS_OF).result
    got = {(r.base_currency, r.quote_currency): (r.id, r.rate, r.fetched_at)
           for r in out.collect()}
    assert got[("USD", "THB")][1] == D("33.567000")
    assert got[("EUR", "THB")][1] == D("41.020000")
    assert got[("usd", "thb")][1] == D("0.995000")
    assert sorted(v[0] for v in got.values()) == [5, 6, 7]
    assert all(v[2] == AS_OF.replace(tzinfo=None) for v in got.values())


def test_rates_round_half_away_from_zero(spark):
    rates = frame(spark, EXCHANGE_RATES, [(1, "JPY", "THB", D("0.318700"), ts(2024, 3, 1))])
    adj = frame(spark, RATE_ADJUSTMENTS, [("JPY", "THB", D("-0.00500000"))])
    (row,) = J.update_exchange_rates(rates, adj, AS_OF).result.collect()
    assert row.rate == D("0.317107")  # 0.3171065 rounds up


def test_rates_empty_history(spark):
    rates = frame(spark, EXCHANGE_RATES, [])
    adj = frame(spark, RATE_ADJUSTMENTS, [("USD", "THB", D("0.001"))])
    assert J.update_exchange_rates(rates, adj, AS_OF).result.count() == 0


def summary_of(spark, orders, summary=()):
    out = J.daily_sales_summary(frame(spark, SALES_ORDERS, orders),
                                frame(spark, DAILY_SALES_SUMMARY, list(summary)), AS_OF).result
    return {r.summary_date: r for r in out.collect()}


def test_summary_window_edges_and_statuses(spark):
    orders = [
        (1, "A", 1, "confirmed", ts(2024, 3, 8, 0, 0, 0), "THB", D("10.00")),      # D-7 00:00: in
        (2, "B", 1, "confirmed", ts(2024, 3, 7, 23, 59, 59, 999999), "THB", D("99.00")),  # out
        (3, "C", 1, "draft", ts(2024, 3, 16, 9), "THB", D("5.00")),                 # future: in
        (4, "D", 1, "cancelled", ts(2024, 3, 16, 9), "THB", D("7.00")),             # out
        (5, "E", 1, "Cancelled", ts(2024, 3, 16, 10), "USD", D("1.00")),            # in, unconverted
        (5, "E", 1, "Cancelled", ts(2024, 3, 16, 10), "USD", D("1.00")),            # exact repeat
    ]
    got = summary_of(spark, orders)
    assert set(got) == {dt.date(2024, 3, 8), dt.date(2024, 3, 16)}
    assert got[dt.date(2024, 3, 16)].total_orders == 2
    assert got[dt.date(2024, 3, 16)].total_revenue == D("6.00")
    assert got[dt.date(2024, 3, 8)].total_revenue == D("10.00")


def test_summary_average_is_rounded_once(spark):
    orders = [(i, f"N{i}", 1, "shipped", ts(2024, 3, 14, 1), "THB",
               D("50.00") if i == 0 else D("0.00")) for i in range(10001)]
    got = summary_of(spark, orders)
    assert got[dt.date(2024, 3, 14)].avg_order_value == D("0.00")


@pytest.mark.parametrize("amounts,avg", [((D("0.12"), D("0.13")), D("0.13")),
                                         ((D("-0.12"), D("-0.13")), D("-0.13"))])
def test_summary_average_half_away_from_zero(spark, amounts, avg):
    orders = [(i, f"N{i}", 1, "shipped", ts(2024, 3, 14, 1), "THB", a)
              for i, a in enumerate(amounts)]
    assert summary_of(spark, orders)[dt.date(2024, 3, 14)].avg_order_value == avg


def test_summary_keeps_ids_and_stale_rows(spark):
    stored = [(7, dt.date(2024, 3, 14), 3, D("1.00"), D("0.33"), ts(2024, 3, 1)),
              (9, dt.date(2024, 3, 13), 1, D("5.00"), D("5.00"), ts(2024, 3, 1)),
              (2, dt.date(2024, 1, 1), 1, D("5.00"), D("5.00"), ts(2024, 1, 2))]
    orders = [(1, "A", 1, "confirmed", ts(2024, 3, 14, 5), "THB", D("4.00")),
              (2, "B", 1, "cancelled", ts(2024, 3, 13, 5), "THB", D("4.00")),
              (3, "C", 1, "confirmed", ts(2024, 3, 15, 5), "THB", D("8.00"))]
    got = summary_of(spark, orders, stored)
    assert got[dt.date(2024, 3, 14)].id == 7 and got[dt.date(2024, 3, 14)].total_orders == 1
    assert got[dt.date(2024, 3, 14)].generated_at == AS_OF.replace(tzinfo=None)
    assert got[dt.date(2024, 3, 13)].total_orders == 1          # all cancelled: stale row stays
    assert got[dt.date(2024, 3, 15)].id == 10                   # new date: above max id
    assert got[dt.date(2024, 1, 1)].generated_at == dt.datetime(2024, 1, 2)


def test_summary_dates_follow_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        orders = [(1, "A", 1, "confirmed", ts(2024, 3, 14, 18), "THB", D("4.00"))]
        assert set(summary_of(spark, orders)) == {dt.date(2024, 3, 15)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_overdue_marking_edges(spark):
    rows = [(1, "I1", 1, dt.date(2024, 2, 1), dt.date(2024, 3, 14), D("1"), "pending"),
            (2, "I2", 2, dt.date(2024, 2, 1), dt.date(2024, 3, 15), D("1"), "pending"),
            (3, "I3", 3, dt.date(2024, 2, 1), None, D("1"), "pending"),
            (4, "I4", 4, dt.date(2024, 2, 1), dt.date(2024, 3, 1), D("1"), "Pending"),
            (5, "I5", 5, dt.date(2024, 2, 1), dt.date(2024, 3, 1), D("1"), "cancelled"),
            (6, "I6", 6, dt.date(2024, 2, 1), dt.date(2024, 3, 1), D("1"), "overdue")]
    out = J.mark_overdue_invoices(frame(spark, INVOICES, rows), AS_OF).result
    status = {r.id: r.status for r in out.collect()}
    assert status == {1: "overdue", 2: "pending", 3: "pending", 4: "Pending",
                      5: "cancelled", 6: "overdue"}
    again = J.mark_overdue(out, AS_OF)
    assert again.filter(F.col("__changed")).count() == 0


def test_low_stock_rules(spark):
    products = frame(spark, PRODUCTS, [
        (1, 1, "SKU-1", "a", D("1"), D("1"), 10, True),
        (2, 1, "SKU-2", "b", D("1"), D("1"), 10, False),
        (3, 1, "SKU-3", "c", D("1"), D("1"), None, True),
        (4, 1, "SKU-4", "d", D("1"), D("1"), 10, True)])
    inventory = frame(spark, INVENTORY, [
        (1, 1, "MAIN", 10, ts(2024, 3, 1)),     # equal to level: low
        (2, 2, "MAIN", 1, ts(2024, 3, 1)),      # inactive product
        (3, 3, "MAIN", 1, ts(2024, 3, 1)),      # null level
        (4, 4, "MAIN", 1, ts(2024, 3, 1)),      # open alert exists
        (5, 4, "WH-2", 1, ts(2024, 3, 1)),      # open alert only elsewhere
        (6, 1, "main", 3, ts(2024, 3, 1)),      # resolved alert only; other spelling
        (7, 9, "MAIN", 1, ts(2024, 3, 1))])     # no product
    alerts = frame(spark, STOCK_ALERTS, [
        (10, 4, "MAIN", 2, 10, "open", ts(2024, 3, 2)),
        (11, 1, "main", 2, 10, "resolved", ts(2024, 3, 2)),
        (12, 4, "WH-2", 2, 10, "OPEN", ts(2024, 3, 2))])
    new = J.check_low_stock(inventory, products, alerts, AS_OF).result.collect()
    assert sorted((r.product_id, r.warehouse, r.id) for r in new) == [
        (1, "MAIN", 13), (1, "main", 14), (4, "WH-2", 15)]
    assert {r.alert_status for r in new} == {"open"}
    again = J.check_low_stock(inventory, products, alerts.unionByName(
        spark.createDataFrame(new, STOCK_ALERTS.schema)), AS_OF).result
    assert again.count() == 0


def test_retention_cutoffs_are_strict_and_keep_nulls(spark):
    df = spark.createDataFrame(
        [(1, ts(2024, 3, 8, 12)), (2, ts(2024, 3, 8, 11, 59, 59)), (3, None)], "id long, t timestamp")
    kept = delete_expired(df, "t", F.lit(ts(2024, 3, 8, 12)))
    assert sorted(r.id for r in kept.collect()) == [1, 3]


def test_update_with_null_predicate_leaves_row(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "id long, x int")
    out = update_where(df, F.col("x") > 1, {"x": F.lit(0)})
    assert {r.id: r.x for r in out.collect()} == {1: None, 2: 0}


def test_upsert_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "k long, v string")
    with pytest.raises(Exception, match="more than once"):
        upsert(target, source, ["k"], ["v"]).collect()


def test_upsert_source_null_overwrites(spark):
    target = spark.createDataFrame([(1, "a", "keep")], "k long, v string, w string")
    source = spark.createDataFrame([(1, None), (2, "n")], "k long, v string")
    rows = {r.k: r for r in upsert(target, source, ["k"], ["v"]).collect()}
    assert rows[1].v is None and rows[1].w == "keep" and rows[1]["__inserted"] is False
    assert rows[2].v == "n" and rows[2]["__inserted"] is True


def test_assign_ids_equals_global_row_number(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), F.concat(F.lit("w"), (F.col("id") % 7).cast("string")).alias("w"),
        F.col("id").alias("x"))
    expected = sorted(base.collect(), key=lambda r: (r.a, r.w, r.x))
    for parts in (1, 3, 16):
        shuffled = base.repartition(parts)
        got = assign_ids(shuffled, 100, ["a", "w", "x"], partitions=parts + 2,
                         single_task_limit=10).orderBy("id").collect()
        assert [r.id for r in got] == list(range(101, 5101))
        assert [(r.a, r.w, r.x) for r in got] == [(r.a, r.w, r.x) for r in expected]
    small = assign_ids(base.limit(50), 7, ["a", "w", "x"]).orderBy("id").collect()
    assert [r.id for r in small] == list(range(8, 58))


def test_mean_half_up_matches_integer_rounding(spark):
    cases = [(D("0.25"), 2), (D("-0.25"), 2), (D("50.00"), 10001), (D("1.00"), 3),
             (D("2.00"), 3), (D("12345678901.23"), 7)]
    df = spark.createDataFrame(cases, "total decimal(24,2), n long")
    got = [r.m for r in df.select(mean_half_up(F.col("total"), F.col("n")).alias("m")).collect()]
    for (total, n), m in zip(cases, got):
        cents = int(total * 100)
        q = (2 * abs(cents) + n) // (2 * n)
        assert m == D(q if cents >= 0 else -q) / 100
