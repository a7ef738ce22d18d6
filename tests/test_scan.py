"""Typed scans: declared names and types, and failures on files that differ."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlark.sources.scan import SchemaMismatch, read_table, scan_table
from ledgerlark.sources.schemas import SALES_ORDERS


def test_scan_keeps_values_and_repeats(spark, odd):
    df = read_table(spark, odd, "sales_orders")
    assert df.schema == SALES_ORDERS.schema
    raw = spark.read.parquet(os.path.join(odd, "sales_orders.parquet"))
    assert df.count() == raw.count()
    assert df.filter(F.col("status") == "CONFIRMED ").count() == raw.filter(
        F.col("status") == "CONFIRMED ").count()


def test_scan_fails_on_missing_or_retyped_column(spark, sf0001):
    # Files broken on purpose for the test: one lacks a column, one retypes it.
    orders = read_table(spark, sf0001, "sales_orders")
    folder = tempfile.mkdtemp(prefix="scan-", dir="/tmp")
    missing, retyped = os.path.join(folder, "missing"), os.path.join(folder, "retyped")
    orders.drop("currency").write.parquet(missing)
    orders.withColumn("total_amount", F.col("total_amount").cast("double")).write.parquet(retyped)
    with pytest.raises(SchemaMismatch, match="currency is missing"):
        scan_table(spark, SALES_ORDERS, missing)
    with pytest.raises(SchemaMismatch, match="total_amount is double"):
        scan_table(spark, SALES_ORDERS, retyped)


def test_scan_looks_at_every_file(spark, sf0001):
    # The second files are broken on purpose for the test.
    orders = read_table(spark, sf0001, "sales_orders").limit(5)
    for broken, problem in ((orders.drop("currency"), "currency is missing"),
                            (orders.withColumn("customer_id", F.lit(1)), "customer_id is int")):
        folder = os.path.join(tempfile.mkdtemp(prefix="scan-", dir="/tmp"), "orders")
        orders.coalesce(1).write.parquet(folder)
        broken.coalesce(1).write.mode("append").parquet(folder)
        with pytest.raises(SchemaMismatch, match=problem):
            scan_table(spark, SALES_ORDERS, folder)
