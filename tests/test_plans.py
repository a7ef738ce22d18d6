"""Physical plans: filters reach the scan, columns are pruned, no Python in batch jobs,
and results do not depend on partitioning."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerlark.plans import queries as Q
from ledgerlark.plans import jobs as J
from ledgerlark.plans import merges as M
from ledgerlark.sources.scan import read_table
from tests.compare import spark_rows

BATCH_QUERIES = ["daily_sales_summary", "mark_overdue_invoices", "check_low_stock",
                 "update_exchange_rates", "merge_order_changes", "merge_stock_changes",
                 "replay_low_stock_hourly", "replay_sales_summary_daily", "roll_rates_forward",
                 "summary_drift", "swallowed_errors", "cleanup"]


CLOCK = "2026-07-01 12:00:00+00:00"

#: What the jobs and merges compute before it is written.
COMPUTED = {
    "daily_sales_summary": lambda t: J.daily_sales_summary(
        t("sales_orders"), t("daily_sales_summary"), CLOCK).result,
    "mark_overdue_invoices": lambda t: J.mark_overdue_invoices(t("invoices"), CLOCK).result,
    "check_low_stock": lambda t: J.check_low_stock(
        t("inventory"), t("products"), t("stock_alerts"), CLOCK).result,
    "update_exchange_rates": lambda t: J.update_exchange_rates(
        t("exchange_rates"), t("rate_adjustments"), CLOCK).result,
    "merge_order_changes": lambda t: M.merge_order_changes(t("sales_orders"), t("order_changes")),
    "merge_stock_changes": lambda t: M.merge_stock_changes(t("inventory"), t("stock_changes")),
}


def computed(spark, folder, name):
    if name in COMPUTED:
        return COMPUTED[name](lambda table: read_table(spark, folder, table))
    return getattr(Q, name)(spark, folder)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_summary_filters_reach_the_scan(spark, sf001):
    plan = plan_of(computed(spark, sf001, "daily_sales_summary"))
    assert "GreaterThanOrEqual(order_date,2026-06-24 00:00:00.0)" in plan
    assert "Not(EqualTo(status,cancelled))" in plan
    # Only the four order columns the job uses are read.
    assert "ReadSchema: struct<id:bigint,status:string,order_date:timestamp,total_amount:decimal(14,2)>" in plan


def test_overdue_marking_reads_one_pass(spark, sf001):
    plan = plan_of(computed(spark, sf001, "mark_overdue_invoices"))
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_jobs_run_without_python(spark, sf001, name):
    plan = plan_of(computed(spark, sf001, name))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["latest_rate_per_pair", "rate_moves", "job_last_runs",
                                  "latest_order_changes", "latest_stock_levels"])
def test_latest_per_key_limits_before_the_shuffle(spark, sf001, name):
    plan = plan_of(getattr(Q, name)(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2
    nodes = plan[plan.index("(1) Scan"):]          # listed from the scan upwards
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


@pytest.mark.parametrize("name", ["daily_sales_summary", "merge_order_changes",
                                  "merge_stock_changes", "replay_low_stock_hourly",
                                  "latest_stock_levels", "check_unique"])
def test_results_do_not_depend_on_partitioning(spark, odd, name):
    from ledgerlark.plans import validation as V
    fn = getattr(Q, name, None) or getattr(V, name)
    first = spark_rows(fn(spark, odd))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        again = spark_rows(fn(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == again


def test_reruns_at_one_clock_change_nothing(spark, odd):
    orders = read_table(spark, odd, "sales_orders")
    summary = read_table(spark, odd, "daily_sales_summary")
    once = J.daily_sales_summary(orders, summary, "2026-07-01 12:00:00").result
    twice = J.daily_sales_summary(orders, once, "2026-07-01 12:00:00").result
    assert spark_rows(once) == spark_rows(twice)
    invoices = J.mark_overdue_invoices(read_table(spark, odd, "invoices"), "2026-07-01 12:00:00").result
    again = J.mark_overdue(invoices, "2026-07-01 12:00:00")
    assert again.filter(F.col("__changed")).count() == 0
    logs = read_table(spark, odd, "cron_job_logs")
    trimmed = J.trim_job_logs(logs, "2026-07-01 12:00:00")
    assert trimmed.count() == J.trim_job_logs(trimmed, "2026-07-01 12:00:00").count()



@pytest.mark.parametrize("name", [
    "daily_sales_summary", "mark_overdue_invoices", "latest_rate_per_pair",
    "merge_order_changes", "low_stock_positions", "stock_positions", "summary_drift",
    "swallowed_errors", "replay_low_stock_hourly", "replay_sales_summary_daily",
    "daily_order_rollup", "job_status_counts", "run_durations", "pairs_lost_by_cleanup"])
def test_no_single_partition_step_over_whole_tables(spark, sf001, name):
    # Single-partition steps are allowed only on inputs bounded by construction
    # (top-k after its limit, per-range offsets, the partial counts of a global
    # aggregate as in cleanup) or by a checked count.
    plan = plan_of(getattr(Q, name)(spark, sf001))
    assert "SinglePartition" not in plan
