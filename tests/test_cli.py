"""The command line: listing, running a query and writing its result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerlark.__main__ import available, main
from ledgerlark.sources.store import TableStore


def test_every_query_is_listed_with_a_summary(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available()) >= 50
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_run_shows_and_writes(spark, sf0001, capsys):
    assert main(["run", "job_last_runs", "--tables", sf0001, "--show", "3"]) == 0
    assert "job_name" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "summary")
    assert main(["run", "daily_sales_summary", "--tables", sf0001, "--as-of",
                 "2026-07-01T12:00:00Z", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_query", "--tables", sf0001]) == 2


def test_tick_runs_at_the_current_time(spark, sf0001):
    store = tempfile.mkdtemp(prefix="cli-store-", dir="/tmp")
    before = dt.datetime.now(dt.timezone.utc)
    assert main(["tick", "--tables", sf0001, "--store", store]) == 0
    runs = TableStore(spark, store, seed=sf0001).read("cron_job_logs").where(
        F.col("run_at") >= F.lit(before))
    assert runs.count() == 5


def test_tick_prints_the_five_log_rows(spark, sf0001, capsys):
    store = tempfile.mkdtemp(prefix="cli-store-", dir="/tmp")
    assert main(["tick", "--tables", sf0001, "--store", store, "--parallel",
                 "--as-of", "2026-07-01T12:00:00Z"]) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    assert [line[0] for line in lines] == [
        "job_update_exchange_rates", "job_daily_sales_summary", "job_mark_overdue_invoices",
        "job_check_low_stock", "job_cleanup"]
    assert {line[1] for line in lines} == {"success"}
