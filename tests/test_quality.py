"""Rule checks on small tables with injected violations (rows made up for the tests)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest


from ledgerlark.operators import quality as Q
from ledgerlark.operators.mutations import append_rows
from ledgerlark.plans.validation import _raw_checked
from ledgerlark.sources.schemas import (CRON_JOB_LOGS, DAILY_SALES_SUMMARY, INVENTORY,
                                        PRODUCTS, STOCK_ALERTS, TableSpec)

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, 12, tzinfo=UTC)


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, "MAIN", None)], "product_id long, warehouse string, current_qty int")
    out = Q.apply_defaults(rows, STOCK_ALERTS, AS_OF).collect()[0]
    assert out.alert_status == "open" and out.created_at == AS_OF.replace(tzinfo=None)
    assert out.current_qty is None            # an explicit null stays null
    assert out.id is None and out.reorder_level is None
    inv = Q.apply_defaults(spark.createDataFrame([(5,)], "product_id long"), INVENTORY, AS_OF)
    row = inv.collect()[0]
    assert (row.warehouse, row.quantity) == ("MAIN", 0)


def test_types_report_length_and_overflow(spark):
    # Stored types wider than declared, as an export from another system might hold.
    raw = spark.createDataFrame(
        [(1, 7, "S" * 50, "n", D("9999999999.99"), D("1.00"), 10, True),
         (2, 7, "S" * 50 + " ", "x" * 201, D("10000000000.00"), D("1.00"), 3_000_000_000, None),
         (3, 7, None, "é" * 200, None, D("1.00"), None, True)],
        "id long, category_id long, sku string, name string, unit_price decimal(20,2), "
        "cost_price decimal(12,2), reorder_level long, is_active boolean")
    got = sorted((r.row_id, r.column_name, r.rule, r.length)
                 for r in Q.check_types(raw, PRODUCTS).collect())
    assert got == [(2, "name", "length", 201), (2, "reorder_level", "overflow", None),
                   (2, "sku", "length", 51), (2, "unit_price", "overflow", None)]


def test_not_null_and_domain_count_repeats_once(spark):
    logs = spark.createDataFrame(
        [(1, "job_a", None, "success", None), (1, "job_a", None, "success", None),
         (2, "job_b", AS_OF, "warning", "m"), (3, "", AS_OF, None, "m")],
        CRON_JOB_LOGS.schema)
    nulls = sorted((r.row_id, r.column_name) for r in Q.check_not_null(logs, CRON_JOB_LOGS).collect())
    assert nulls == [(1, "run_at"), (3, "status")]        # message may be null; '' is a value
    bad = [(r.row_id, r.value) for r in Q.check_domain(logs, CRON_JOB_LOGS).collect()]
    assert bad == [(2, "warning")]


def test_unique_keys_including_composite_and_dates(spark):
    inv = spark.createDataFrame(
        [(1, 5, "MAIN", 1, AS_OF), (2, 5, "MAIN", 2, AS_OF), (2, 6, "MAIN ", 2, AS_OF),
         (4, 6, "main", 1, AS_OF), (5, None, "MAIN", 1, AS_OF)], INVENTORY.schema)
    got = sorted((r.key_columns, r.key_value, r.rows) for r in Q.check_unique(inv, INVENTORY).collect())
    assert got == [("id", "2", 2), ("product_id,warehouse", "5|MAIN", 2)]
    summary = spark.createDataFrame(
        [(1, dt.date(2026, 6, 1), 1, D("1"), D("1"), AS_OF),
         (2, dt.date(2026, 6, 1), 1, D("1"), D("1"), AS_OF)], DAILY_SALES_SUMMARY.schema)
    (row,) = Q.check_unique(summary, DAILY_SALES_SUMMARY).collect()
    assert (row.key_columns, row.key_value) == ("summary_date", "2026-06-01")


def test_foreign_keys_skip_nulls_and_repeated_parents(spark):
    products = spark.createDataFrame(
        [(1, 1, "A", "a", D("1"), D("1"), 1, True), (1, 1, "A", "a", D("1"), D("1"), 1, True)],
        PRODUCTS.schema)
    inv = spark.createDataFrame(
        [(10, 1, "MAIN", 1, AS_OF), (11, 2, "MAIN", 1, AS_OF), (12, None, "MAIN", 1, AS_OF),
         (13, 2, "WH", 1, AS_OF)], INVENTORY.schema)
    got = sorted((r.row_id, r.missing_value)
                 for r in Q.check_foreign_keys(inv, INVENTORY, {"products": products}).collect())
    assert got == [(11, 2), (13, 2)]


def test_violation_counts_per_rule(spark):
    raw = spark.createDataFrame(
        [(1, 9, "MAIN", 1, 1, "OPEN", AS_OF), (1, 9, "MAIN", 1, 1, "open", None)],
        STOCK_ALERTS.schema)
    products = spark.createDataFrame([], PRODUCTS.schema)
    counts = {(r.rule): r.violations for r in
              Q.violation_counts(raw, STOCK_ALERTS, {"products": products}).collect()}
    assert counts == {"not_null": 1, "unique": 1, "foreign_key": 1, "domain": 1}
    assert "length" not in counts


def test_load_fills_omitted_defaulted_columns(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    logs = spark.read.parquet(os.path.join(sf0001, "cron_job_logs.parquet"))
    logs.drop("run_at", "status").write.parquet(os.path.join(folder, "cron_job_logs.parquet"))
    filled = _raw_checked(spark, folder, CRON_JOB_LOGS, AS_OF)
    assert filled.columns == CRON_JOB_LOGS.columns
    assert filled.filter(filled.status != "success").count() == 0
    logs.drop("job_name").write.parquet(os.path.join(folder, "broken.parquet"))
    spec = TableSpec("broken", CRON_JOB_LOGS.schema, defaults=CRON_JOB_LOGS.defaults,
                     nullable=CRON_JOB_LOGS.nullable)
    with pytest.raises(ValueError, match="job_name is missing"):
        _raw_checked(spark, folder, spec, AS_OF)


def test_append_rows_with_defaults_and_ids(spark):
    target = spark.createDataFrame([(7, 1, "MAIN", 5, 10, "open", AS_OF)], STOCK_ALERTS.schema)
    rows = spark.createDataFrame([(2, "WH-1", 3, 10), (1, "WH-1", 4, 10)],
                                 "product_id long, warehouse string, current_qty int, reorder_level int")
    out = append_rows(target, rows, STOCK_ALERTS, AS_OF, ["product_id", "warehouse"]).collect()
    new = sorted((r.id, r.product_id, r.alert_status) for r in out if r.id != 7)
    assert new == [(8, 1, "open"), (9, 2, "open")]
