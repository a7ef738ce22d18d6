"""Monitoring reports over the maintained tables and the two run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.clock import (Clock, days_before, instant,
                                        midnight_days_before_today, to_instant, today)
from ledgerlark.operators.latest import latest_observation, newest_by_seq
from ledgerlark.operators.relational import broadcast_if_small, daily_rollup, most_recent
from ledgerlark.plans.jobs import (PAIR, counted_orders, low_positions, mark_overdue,
                                   open_alert_filter)


#: Largest list of summary dates broadcast to the order scan (one row per day).
DATE_LIST_LIMIT = 100_000


# -- latest rows ----------------------------------------------------------------

def recent_run_details(runs: DataFrame, n: int = 10) -> DataFrame:
    """The scheduler's ``n`` latest runs (null start times first, as newest)."""
    top = most_recent(runs, [F.col("start_time").desc_nulls_first(), F.col("runid").desc()], n)
    return top.select(F.col("rank").cast("int"), "jobname", "status", "return_message",
                      "start_time")


def recent_job_logs(logs: DataFrame, n: int = 10) -> DataFrame:
    top = most_recent(logs, [F.col("run_at").desc_nulls_first(), F.col("id").desc()], n)
    return top.withColumn("rank", F.col("rank").cast("int"))


def recent_exchange_rates(rates: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` latest observations overall, not per pair; repeats take two ranks."""
    top = most_recent(rates, [F.col("fetched_at").desc_nulls_first(), F.col("id").desc()], n)
    return top.withColumn("rank", F.col("rank").cast("int"))


def job_last_runs(logs: DataFrame) -> DataFrame:
    """Each job's latest log row; rows without a run time are ignored."""
    timed = logs.filter(F.col("run_at").isNotNull())
    return latest_observation(timed, ["job_name"], "run_at", "id") \
        .select("job_name", "id", "run_at", "status", "message")


# -- counts -----------------------------------------------------------------------

def job_status_counts(logs: DataFrame) -> DataFrame:
    """Rows per job and status with the first and last run time."""
    return logs.groupBy("job_name", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"))


def run_durations(runs: DataFrame) -> DataFrame:
    """Per scheduled job: runs, failures, unfinished runs and run-time spread."""
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    return runs.groupBy("jobname").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("end_time").isNull(), 1)).alias("unfinished"),
        (F.min(micros) / 1e6).alias("min_seconds"),
        (F.avg(micros) / 1e6).alias("avg_seconds"),
        (F.max(micros) / 1e6).alias("max_seconds"))


# -- current contents --------------------------------------------------------------

def overdue_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices whose stored status is exactly 'overdue'; no date test."""
    return invoices.filter(F.col("status") == "overdue")


def low_stock_positions(inventory: DataFrame, products: DataFrame,
                        alerts: DataFrame) -> DataFrame:
    """Low stock rows and whether an open alert already covers their position."""
    covered = (alerts.filter(open_alert_filter()).select("product_id", "warehouse").distinct()
                     .withColumn("has_open_alert", F.lit(True)))
    low = low_positions(inventory, products)
    return (low.join(covered, ["product_id", "warehouse"], "left")
               .select("id", "product_id", "warehouse", "quantity", "reorder_level",
                       F.coalesce("has_open_alert", F.lit(False)).alias("has_open_alert")))


def daily_order_rollup(orders: DataFrame) -> DataFrame:
    """A full rebuild of the daily measures over every order date."""
    dated = counted_orders(orders).filter(F.col("order_date").isNotNull())
    return daily_rollup(dated, "order_date", "total_amount")


# -- findings ------------------------------------------------------------------------

def pairs_lost_by_cleanup(rates: DataFrame, as_of: Clock, days: int = 30) -> DataFrame:
    """Pairs whose whole history is older than the rate retention cutoff.

    After the trim the rate job has no latest rate for them and never
    produces them again.
    """
    per_pair = rates.groupBy(*PAIR).agg(F.max("fetched_at").alias("last_fetched_at"),
                                        F.count(F.lit(1)).alias("rows_deleted"))
    return per_pair.filter(F.col("last_fetched_at") < days_before(as_of, days))


def changes_missed_by_lookback(changes: DataFrame, as_of: Clock,
                               lookback_days: int = 7) -> DataFrame:
    """Orders whose newest change dates them before the summary window."""
    newest = newest_by_seq(changes, ["order_id"])
    start = midnight_days_before_today(as_of, lookback_days)
    return newest.filter(F.col("order_date") < start).select(
        "order_id", "change_id", "order_date", "status", "total_amount", "changed_at")


def summary_drift(summary: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored summary rows whose measures differ from the orders of their date.

    Only the stored dates are recomputed: the orders are first reduced to the
    dates present in the summary. The summary holds one row per calendar
    day, so the date list is broadcast after a size check; a busy date then
    never becomes one hot partition of a shuffle join.
    """
    dates = summary.select(F.col("summary_date").alias("__d")).distinct()
    dates, _ = broadcast_if_small(dates, DATE_LIST_LIMIT)
    on_dates = orders.join(dates, F.to_date("order_date") == F.col("__d"), "left_semi")
    actual = daily_rollup(counted_orders(on_dates), "order_date", "total_amount")
    joined = summary.join(actual.select(
        "summary_date", F.col("total_orders").alias("actual_orders"),
        F.col("total_revenue").alias("actual_revenue"),
        F.col("avg_order_value").alias("actual_avg")), "summary_date", "left")
    out = joined.select(
        "summary_date",
        F.col("total_orders").alias("stored_orders"),
        F.coalesce("actual_orders", F.lit(0)).cast("int").alias("actual_orders"),
        F.col("total_revenue").alias("stored_revenue"),
        F.coalesce("actual_revenue", F.lit(0)).cast("decimal(16,2)").alias("actual_revenue"),
        F.col("avg_order_value").alias("stored_avg"),
        F.coalesce("actual_avg", F.lit(0)).cast("decimal(16,2)").alias("actual_avg"))
    differs = (~F.col("stored_orders").eqNullSafe(F.col("actual_orders"))
               | ~F.col("stored_revenue").eqNullSafe(F.col("actual_revenue"))
               | ~F.col("stored_avg").eqNullSafe(F.col("actual_avg")))
    return out.filter(differs)


def stale_rate_pairs(rates: DataFrame, as_of: Clock, max_age_hours: int = 24) -> DataFrame:
    """Pairs whose rate has not changed for more than ``max_age_hours`` at the clock.

    The rate job stamps a new row for every pair at each run, so a dead feed does not show in the
    times of the rows, only in a rate that stays the same. Output per pair: its rate, the first
    observation since which it is unchanged, and the hours since then.
    """
    latest = latest_observation(rates, PAIR, "fetched_at", "id").select(
        *PAIR, F.col("rate").alias("now"))
    seen = rates.join(latest, PAIR).withColumn("same", F.col("rate").eqNullSafe(F.col("now")))
    # Both totals hold one row per pair, so the history itself need not be shuffled by time.
    other = seen.filter(~F.col("same")).groupBy(*PAIR).agg(F.max("fetched_at").alias("other_at"))
    since = seen.filter("same").join(other, PAIR, "left").filter(
        F.col("other_at").isNull() | (F.col("fetched_at") >= F.col("other_at"))).groupBy(
        *PAIR, F.col("now").alias("rate")).agg(F.min("fetched_at").alias("unchanged_since"))
    hours = (F.unix_micros(instant(as_of)) - F.unix_micros("unchanged_since")) / 3.6e9
    return since.filter(hours > max_age_hours).select("*", hours.alias("hours_unchanged"))


def rate_moves(rates: DataFrame) -> DataFrame:
    """Each pair's latest rate next to its previous observation, and the move.

    The two newest rows per pair (greatest fetched_at, then id; exact repeats
    are one row) come from a per-pair top-2, which Spark limits before the
    shuffle, so a pair holding a large share of the history sends only its
    local winners. Pairs with one observation have no previous rate.
    """
    window = Window.partitionBy(*PAIR).orderBy(F.col("fetched_at").desc(), F.col("id").desc())
    top = rates.withColumn("__n", F.dense_rank().over(window)).filter(F.col("__n") <= 2)
    pairs = top.groupBy(*PAIR).agg(
        F.max(F.when(F.col("__n") == 1, F.struct("fetched_at", "rate"))).alias("last"),
        F.max(F.when(F.col("__n") == 2, F.struct("fetched_at", "rate"))).alias("prev"))
    change = F.col("last.rate") - F.col("prev.rate")
    return pairs.select(
        *PAIR, F.col("last.fetched_at").alias("fetched_at"), F.col("last.rate").alias("rate"),
        F.col("prev.fetched_at").alias("previous_fetched_at"),
        F.col("prev.rate").alias("previous_rate"),
        change.cast("decimal(18,6)").alias("change"),
        F.when(F.col("prev.rate") != 0, F.round(change / F.col("prev.rate") * 100, 4))
         .cast("double").alias("change_pct"))


def open_alert_backlog(alerts: DataFrame, inventory: DataFrame, products: DataFrame,
                       as_of: Clock) -> DataFrame:
    """Open alerts per warehouse: how many, how old, and how many are still low.

    No job resolves an alert, so open alerts pile up. Each open alert (status
    exactly 'open') is matched to its position's current stock rows; it is
    still low when any of them is low now. Output per warehouse: open alerts,
    still low, oldest and newest creation time, and the mean age in hours.
    """
    open_alerts = alerts.filter(open_alert_filter())
    low_now = low_positions(inventory, products).select("product_id", "warehouse").distinct() \
        .withColumn("__low", F.lit(True))
    joined = open_alerts.join(low_now, ["product_id", "warehouse"], "left")
    age = (F.unix_micros(instant(as_of)) - F.unix_micros("created_at")) / 3.6e9
    return joined.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("open_alerts"),
        F.count(F.when(F.col("__low"), 1)).alias("still_low"),
        F.min("created_at").alias("oldest_created_at"),
        F.max("created_at").alias("newest_created_at"),
        F.avg(age).alias("mean_age_hours"))


AGING_BUCKETS = ((1, 30, "1-30"), (31, 60, "31-60"), (61, 90, "61-90"))


def overdue_aging(invoices: DataFrame, as_of: Clock) -> DataFrame:
    """Overdue invoices once the overdue job has run, by days past due.

    Buckets are 1-30, 31-60, 61-90 and over 90 days past the due date at
    the clock's date, and one for overdue invoices without a due date.
    Output per bucket: invoices and their total amount.
    """
    overdue = mark_overdue(invoices, as_of).filter(F.col("status") == "overdue")
    days = F.datediff(today(as_of), F.col("due_date"))
    bucket = F.lit("over 90")
    for low, high, label in reversed(AGING_BUCKETS):
        bucket = F.when(days.between(low, high), F.lit(label)).otherwise(bucket)
    bucket = F.when(days < 1, F.lit("not yet due")).otherwise(bucket)
    bucket = F.when(days.isNull(), F.lit("no due date")).otherwise(bucket)
    return overdue.groupBy(bucket.alias("days_past_due")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").cast("decimal(18,2)").alias("total_amount"))


RUN_TO_LOG_NAME = "job_"


def log_name_of_schedule(jobname):
    """The function name a schedule calls: 'check-low-stock' runs 'job_check_low_stock'."""
    return F.concat(F.lit(RUN_TO_LOG_NAME), F.regexp_replace(jobname, "-", "_"))


def swallowed_errors(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Error log rows whose scheduler run was recorded as succeeded.

    The jobs catch their own failures, so the scheduler sees success while
    the job log holds an error. Each error row is matched to the run of its
    schedule that was the latest to start at or before the error (an as-of
    join), and counts only if that run had not ended by then. To keep every group small, the join runs per job and hour:
    runs and errors are unioned and the newest earlier run is carried
    forward within the hour by a window; an error with no run earlier that
    hour takes the hour's predecessor run, looked up from a per-hour summary of
    at most one row per job and hour. Output: one row per error whose matched
    run succeeded.
    """
    r = runs.select(
        log_name_of_schedule(F.col("jobname")).alias("job_name"),
        F.col("start_time").alias("t"),
        F.struct("start_time", "runid", "jobid", "jobname", "status", "end_time",
                 "return_message").alias("run"),
        F.lit(None).cast("struct<id:bigint,run_at:timestamp,message:string>").alias("err"))
    e = logs.filter((F.col("status") == "error") & F.col("run_at").isNotNull()).select(
        "job_name", F.col("run_at").alias("t"),
        F.lit(None).cast(r.schema["run"].dataType).alias("run"),
        F.struct("id", "run_at", "message").alias("err"))
    events = r.unionByName(e).withColumn("hour", F.date_trunc("hour", "t"))
    # Runs sort before errors at the same instant (a run starting then counts),
    # and runs starting together by runid, so the greater runid is carried.
    order = [F.col("t"), F.col("err").isNotNull(), F.col("run.runid")]
    within = Window.partitionBy("job_name", "hour").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = events.withColumn("same_hour_run", F.last("run", ignorenulls=True).over(within))
    errors = carried.filter(F.col("err").isNotNull())
    # One row per job and hour that has runs or errors, with the hour's last run;
    # carrying it forward over the hours gives each hour its predecessor run.
    hour_last = (r.withColumn("hour", F.date_trunc("hour", "t")).groupBy("job_name", "hour")
                 .agg(F.max("run").alias("last_run")))
    error_hours = errors.select("job_name", "hour").distinct()
    hours = hour_last.join(error_hours, ["job_name", "hour"], "full_outer")
    earlier = Window.partitionBy("job_name").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = hours.withColumn("prior_run", F.last("last_run", ignorenulls=True).over(earlier)) \
                .select("job_name", "hour", "prior_run")
    resolved = errors.join(prior, ["job_name", "hour"], "left").select(
        "job_name", "err", F.coalesce("same_hour_run", "prior_run").alias("run"))
    matched = resolved.filter(F.col("run").isNotNull())
    during = F.col("err.run_at") <= F.col("run.end_time")
    return matched.filter((F.col("run.status") == "succeeded") & during).select(
        F.col("run.runid").alias("runid"), F.col("run.jobid").alias("jobid"),
        F.col("run.jobname").alias("jobname"), F.col("run.start_time").alias("start_time"),
        F.col("run.end_time").alias("end_time"),
        F.col("run.return_message").alias("return_message"),
        F.col("err.id").alias("log_id"), F.col("err.run_at").alias("logged_at"),
        F.col("err.message").alias("error_message"),
        ((F.unix_micros(F.col("err.run_at")) - F.unix_micros(F.col("run.start_time"))) / 1e6)
        .alias("seconds_after_start"))


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """How many keys (the first column) a table gained, changed in any column, and lost."""
    key = before.columns[0]

    def states(df: DataFrame, state: str) -> DataFrame:
        return df.distinct().groupBy(F.col(key).alias("of")).agg(
            F.bit_xor(F.xxhash64(*df.columns)).alias(state))

    both = states(before, "old").join(states(after, "new"), "of", "full_outer")
    counts = {"rows_added": F.col("old").isNull(), "rows_removed": F.col("new").isNull(),
              "rows_changed": F.col("old") != F.col("new")}
    return both.agg(*[F.count_if(test).alias(column) for column, test in counts.items()]).select(
        F.lit(name).alias("table_name"), "rows_added", "rows_changed", "rows_removed")


#: Seconds between the ticks of each scheduled job, and how long after midnight UTC one of them lies.
SCHEDULE = {
    "update-exchange-rates": (60, 0),
    "daily-sales-summary": (60, 0),
    "mark-overdue-invoices": (60, 0),
    "check-low-stock": (60, 0),
    "cleanup": (3600, 0),
    "purge-cron-run-details": (86_400, 3 * 3600),
}


def missed_runs(runs: DataFrame, as_of: Clock, days: int = 7) -> DataFrame:
    """Unbroken stretches of ticks at which a scheduled job did not start.

    Ticks are checked from ``days`` before the clock up to the last one whose successor has come.
    A job's runs are reduced to the ticks they fall into, and gaps between neighbouring ticks are the
    stretches; a tick before and one after the checked ones bound them.
    """
    now = int(to_instant(as_of).timestamp() * 1_000_000)
    jobs = []
    for name, (seconds, offset) in SCHEDULE.items():
        period, start = seconds * 1_000_000, offset * 1_000_000
        first = -((start - now + days * 86_400_000_000) // period)
        jobs.append((name, period, start, first - 1, (now - start) // period))
    plan = runs.sparkSession.createDataFrame(
        jobs, "job string, period long, start long, before long, after long")
    # A run's tick is the last one at or before its start.
    ran = runs.join(F.broadcast(plan), F.col("jobname") == F.col("job")).select(
        "job", "period", "start", "before", "after",
        F.floor((F.unix_micros("start_time") - F.col("start")) / F.col("period")).alias("tick")
    ).where("tick > before and tick < after").distinct()
    bounds = plan.select("*", F.explode(F.array("before", "after")).alias("tick"))
    earlier = F.lag("tick").over(Window.partitionBy("job").orderBy("tick"))

    def time(tick):
        return F.timestamp_micros(tick * F.col("period") + F.col("start"))

    missed = (F.col("tick") - F.col("earlier") - 1).alias("missed_runs")
    return ran.unionByName(bounds).withColumn("earlier", earlier).where("tick - earlier > 1").select(
        F.col("job").alias("jobname"), time(F.col("earlier") + 1).alias("first_missed"),
        time(F.col("tick") - 1).alias("last_missed"), missed)
