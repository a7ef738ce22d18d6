"""Job runs against a table store: writes, counts, log rows and failures."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlark.plans import runlog as L
from ledgerlark.sources.scan import SchemaMismatch
from ledgerlark.sources.store import TableStore

AS_OF = dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
TABLES = ["exchange_rates", "rate_adjustments", "sales_orders", "daily_sales_summary",
          "invoices", "inventory", "products", "stock_alerts", "cron_job_logs",
          "job_run_details"]


@pytest.fixture()
def store(spark, sf0001):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"), seed=sf0001)


def test_tick_writes_tables_then_logs(spark, store, sf0001):
    before = {t: store.read(t).count() for t in TABLES}
    entries = L.run_tick(store, AS_OF)
    assert [e.job_name for e in entries] == [
        "job_update_exchange_rates", "job_daily_sales_summary", "job_mark_overdue_invoices",
        "job_check_low_stock", "job_cleanup"]
    assert all(e.status == "success" for e in entries)
    pairs = store.read("exchange_rates").select("base_currency", "quote_currency").distinct()
    assert entries[0].message == f"seeded {pairs.count()} new rate rows"
    n_alerts = int(entries[3].message.split()[0])
    assert store.read("stock_alerts").count() == before["stock_alerts"] + n_alerts
    overdue = int(entries[2].message.split()[0])
    seed_overdue = spark.read.parquet(os.path.join(sf0001, "invoices.parquet")) \
        .filter("status = 'overdue'").count()
    assert store.read("invoices").filter("status = 'overdue'").count() == seed_overdue + overdue
    logs = store.read("cron_job_logs")
    assert logs.filter(F.col("run_at") == F.lit(AS_OF)).count() == 5
    assert logs.filter(F.col("run_at") < F.lit(AS_OF - dt.timedelta(days=7))).count() == 0
    # A second tick at the same clock raises no alert and marks nothing.
    again = L.run_tick(store, AS_OF)
    assert again[2].message == "0 invoice(s) marked overdue"
    assert again[3].message == "0 new alert(s)"
    # The seed folder is never written.
    assert not any(name.startswith("v") for name in os.listdir(sf0001))


def test_failed_job_logs_error_and_changes_nothing(spark, store):
    # A rate history corrupted on purpose for the test: rates stored as text.
    rates = store.read("exchange_rates").withColumn("rate", F.col("rate").cast("string"))
    rates.write.parquet(store.version_path("exchange_rates", 1))
    logs_before = store.read("cron_job_logs").count()
    rows_before = spark.read.parquet(store.version_path("exchange_rates", 1)).count()
    entry = L.run_update_exchange_rates(store, AS_OF)
    assert entry.status == "error" and "exchange_rates.rate" in entry.message
    assert len(entry.message) <= 500
    assert store.versions("exchange_rates") == [1]          # no rates added
    assert spark.read.parquet(store.version_path("exchange_rates", 1)).count() == rows_before
    logs = store.read("cron_job_logs")
    assert logs.count() == logs_before + 1
    assert logs.filter((F.col("status") == "error")
                       & (F.col("job_name") == "job_update_exchange_rates")
                       & (F.col("run_at") == F.lit(AS_OF))).count() == 1


def test_cleanup_raises_without_log_row(spark, store):
    # Corrupted on purpose for the test: the time column holds text.
    bad = store.read("exchange_rates").withColumn("fetched_at", F.lit("x"))
    bad.write.parquet(store.version_path("exchange_rates", 1))
    before = store.read("cron_job_logs").count()
    with pytest.raises(SchemaMismatch):
        L.run_cleanup(store, AS_OF)
    assert store.read("cron_job_logs").count() == before


def test_long_error_is_cut_to_column_width():
    assert len(L.error_text(RuntimeError("x" * 2000))) == 500


def test_purge_keeps_unfinished_runs(spark, store):
    L.run_purge_run_details(store, AS_OF)
    kept = store.read("job_run_details")
    cutoff = F.lit(AS_OF - dt.timedelta(days=7))
    assert kept.filter(F.col("end_time") < cutoff).count() == 0
    seed = spark.read.parquet(os.path.join(store.seed, "job_run_details.parquet"))
    assert kept.filter(F.col("end_time").isNull()).count() == seed.filter(
        F.col("end_time").isNull()).count()


def test_second_cleanup_at_one_clock_keeps_all_files(spark, store):
    trimmed = ("cron_job_logs", "exchange_rates", "job_run_details")

    def clean():
        L.run_cleanup(store, AS_OF)
        L.run_purge_run_details(store, AS_OF)
        return {t: set(store.read(t).inputFiles()) for t in trimmed}

    first, second = clean(), clean()
    assert store.versions("exchange_rates") == [1] and store.versions("job_run_details") == [1]
    assert second["exchange_rates"] == first["exchange_rates"]
    assert second["job_run_details"] == first["job_run_details"]
    # The log gets the second run's own row, in a new file.
    assert second["cron_job_logs"] > first["cron_job_logs"]


def test_replace_together_publishes_all_or_none(spark, store):
    good = store.read("cron_job_logs")
    bad = store.read("exchange_rates").withColumn("rate", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        store.replace_together({"cron_job_logs": good, "exchange_rates": bad})
    assert store.versions("cron_job_logs") == [] and store.versions("exchange_rates") == []


def test_parallel_tick_matches_sequential(spark, sf0001):
    from tests.compare import spark_rows
    stores = [TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"), seed=sf0001)
              for _ in range(2)]
    seq = L.run_tick(stores[0], AS_OF)
    par = L.run_tick(stores[1], AS_OF, parallel=True)
    assert [(e.job_name, e.status, e.message) for e in seq] == \
        [(e.job_name, e.status, e.message) for e in par]
    for table in ("exchange_rates", "daily_sales_summary", "invoices", "stock_alerts",
                  "cron_job_logs"):
        assert spark_rows(stores[0].read(table)) == spark_rows(stores[1].read(table))
