"""Running jobs against a table store, with the job log.

A run builds the job's plan, writes its tables, counts the affected rows from
the write itself, and only then appends its log row, so the log never claims
data that was not written. Jobs that catch their errors log an ``error`` row
(message cut to the column's 500 characters) and leave their tables as they
were; the cleanup job lets errors propagate and logs nothing on failure.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions.clock import Clock, days_before, to_instant
from ledgerlark.operators.ids import max_id
from ledgerlark.operators.mutations import expired
from ledgerlark.plans import jobs as J
from ledgerlark.plans import merges as M
from ledgerlark.plans import settlement, trade
from ledgerlark.sources.schemas import CRON_JOB_LOGS, RATE_ARCHIVE
from ledgerlark.sources.store import TableStore

MESSAGE_LIMIT = 500


@dataclass
class LogEntry:
    job_name: str
    run_at: object
    status: str
    message: str


LOG_ROW_SCHEMA = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])


def log_rows(spark: SparkSession, entries: list[LogEntry]) -> DataFrame:
    return spark.createDataFrame([(e.job_name, e.run_at, e.status, e.message) for e in entries],
                                 LOG_ROW_SCHEMA)


def append_log(store: TableStore, entry: LogEntry) -> None:
    """Append one row to the job log with an id above the current maximum."""
    next_id = max_id(store.read("cron_job_logs")) + 1
    row = log_rows(store.spark, [entry]).select(F.lit(next_id).cast("long").alias("id"), "*")
    store.append("cron_job_logs", row.select(*CRON_JOB_LOGS.columns))


def log_job_success(logs: DataFrame, job_name: str, message: str, as_of: Clock) -> DataFrame:
    """The job log with one ``success`` row appended (id above the maximum)."""
    return _with_log_row(logs, LogEntry(job_name, to_instant(as_of), "success", message))


def log_job_error(logs: DataFrame, job_name: str, error: BaseException | str,
                  as_of: Clock) -> DataFrame:
    """The job log with one ``error`` row appended, its message cut to 500 characters."""
    text = error_text(error) if isinstance(error, BaseException) else str(error)[:MESSAGE_LIMIT]
    return _with_log_row(logs, LogEntry(job_name, to_instant(as_of), "error", text))


def _with_log_row(logs: DataFrame, entry: LogEntry) -> DataFrame:
    next_id = max_id(logs) + 1
    row = log_rows(logs.sparkSession, [entry]).select(F.lit(next_id).cast("long").alias("id"), "*")
    return logs.unionByName(row.select(*CRON_JOB_LOGS.columns))


def error_text(exc: BaseException) -> str:
    text = f"{type(exc).__name__}: {exc}".strip() or "".join(traceback.format_exception(exc))
    return text[:MESSAGE_LIMIT]


def write_outputs(store: TableStore, output: J.JobOutput) -> int | None:
    """Write every table of ``output`` and return the counted rows, if any.

    Replaced tables are staged first and published together once all of them
    are written, so a failure part-way leaves every table as it was. A table of
    which no row is affected keeps its files.
    """
    counted: int | None = None
    observations: list[Observation] = []
    staged: list[tuple[str, DataFrame]] = []
    for write in output.writes:
        if write.affected is not None and write.affected.isEmpty():
            continue
        df = write.df
        if write.count is not None:
            obs = Observation(f"count_{write.table}")
            expr = (F.count(F.lit(1)) if write.count == "*"
                    else F.sum(F.col(write.count).cast("long")))
            df = df.observe(obs, F.coalesce(expr, F.lit(0)).alias("n"))
            if write.count != "*":
                df = df.drop(write.count)
            observations.append(obs)
        if write.mode == "append":
            store.append(write.table, df)
        else:
            staged.append((write.table, df))
    if staged:
        store.replace_together(dict(staged))
    for obs in observations:
        counted = (counted or 0) + int(obs.get["n"])
    return counted


def execute_job(store: TableStore, build: Callable[[TableStore], J.JobOutput], job_name: str,
                as_of: Clock, catches_errors: bool = True) -> LogEntry:
    """Build and write one job run and return its log entry, without logging it."""
    run_at = to_instant(as_of)
    try:
        output = build(store)
        n = write_outputs(store, output)
        return LogEntry(job_name, run_at, "success", output.message.format(n=n or 0))
    except Exception as exc:
        if not catches_errors:
            raise
        return LogEntry(job_name, run_at, "error", error_text(exc))


def run_job(store: TableStore, build: Callable[[TableStore], J.JobOutput], job_name: str,
            as_of: Clock, catches_errors: bool = True) -> LogEntry:
    """Build, write and log one job run; see the module docstring."""
    entry = execute_job(store, build, job_name, as_of, catches_errors)
    append_log(store, entry)
    return entry


# -- the scheduled jobs against a store ------------------------------------------------

def _rates(as_of):
    return lambda s: J.update_exchange_rates(s.read("exchange_rates"),
                                             s.read("rate_adjustments"), as_of)


def _summary(as_of):
    return lambda s: J.daily_sales_summary(s.read("sales_orders"),
                                           s.read("daily_sales_summary"), as_of)


def _overdue(as_of):
    return lambda s: J.mark_overdue_invoices(s.read("invoices"), as_of)


def _low_stock(as_of):
    return lambda s: J.check_low_stock(s.read("inventory"), s.read("products"),
                                       s.read("stock_alerts"), as_of)


#: The four jobs that catch their errors, in schedule order; they touch
#: disjoint tables apart from the log.
CATCHING_JOBS = ((J.RATES_JOB, _rates), (J.SUMMARY_JOB, _summary),
                 (J.OVERDUE_JOB, _overdue), (J.LOW_STOCK_JOB, _low_stock))


def run_update_exchange_rates(store: TableStore, as_of: Clock) -> LogEntry:
    return run_job(store, _rates(as_of), J.RATES_JOB, as_of)


def run_daily_sales_summary(store: TableStore, as_of: Clock) -> LogEntry:
    return run_job(store, _summary(as_of), J.SUMMARY_JOB, as_of)


def run_mark_overdue_invoices(store: TableStore, as_of: Clock) -> LogEntry:
    return run_job(store, _overdue(as_of), J.OVERDUE_JOB, as_of)


def run_check_low_stock(store: TableStore, as_of: Clock) -> LogEntry:
    return run_job(store, _low_stock(as_of), J.LOW_STOCK_JOB, as_of)


def run_cleanup(store: TableStore, as_of: Clock) -> LogEntry:
    return run_job(store, lambda s: J.cleanup(s.read("cron_job_logs"),
                                               s.read("exchange_rates"), as_of),
                   J.CLEANUP_JOB, as_of, catches_errors=False)


def run_resolve_recovered_alerts(store: TableStore, as_of: Clock) -> LogEntry:
    return run_job(store, _unless_idle(lambda s: trade.resolve_recovered_alerts(
        s.read("stock_alerts"), s.read("inventory"), s.read("products"))), trade.RESOLVE_JOB, as_of)


def _unless_idle(build: Callable[[TableStore], J.JobOutput]) -> Callable[[TableStore], J.JobOutput]:
    """A job whose last write marks the rows it changes; without any, it writes no new version."""
    def built(store):
        output = build(store)
        marked = output.writes[-1]
        if marked.df.where(marked.count).isEmpty():
            return J.JobOutput(output.job_name, output.result, [], output.message)
        return output
    return built


def run_receive_purchase_orders(store: TableStore, receipts: DataFrame, as_of: Clock) -> LogEntry:
    """Book delivered purchase orders into stock."""
    return run_job(store, _unless_idle(lambda s: settlement.receive_purchase_orders(
        s.read("purchase_orders"), s.read("purchase_order_items"), receipts, s.read("inventory"),
        as_of)), settlement.RECEIVE_JOB, as_of)


def run_settle_paid_invoices(store: TableStore, as_of: Clock) -> LogEntry:
    """Mark open invoices paid once their payments cover them."""
    return run_job(store, _unless_idle(lambda s: settlement.settle_paid_invoices(
        s.read("invoices"), s.read("payments"))), settlement.SETTLE_JOB, as_of)


def run_archive_rate_history(store: TableStore) -> str:
    """Condense the rate history into the archive, which no cleanup trims."""
    rates = store.read("exchange_rates")
    archive = (store.read(RATE_ARCHIVE.name) if store.versions(RATE_ARCHIVE.name)
               else store.spark.createDataFrame([], RATE_ARCHIVE.schema))
    return store.replace(RATE_ARCHIVE.name, trade.keep_archived(archive, rates))


def run_purge_run_details(store: TableStore, as_of: Clock, days: int = 7) -> None:
    """Trim the scheduler's run history; this job writes no log row, and without expired runs nothing."""
    runs = store.read("job_run_details")
    if not expired(runs, "end_time", days_before(as_of, days)).isEmpty():
        store.replace("job_run_details", J.purge_run_details(runs, as_of, days))


def run_merge_order_changes(store: TableStore) -> str:
    """Apply the order change feed and write the new order table."""
    return store.replace("sales_orders", M.merge_order_changes(
        store.read("sales_orders"), store.read("order_changes")))


def run_merge_stock_changes(store: TableStore) -> str:
    """Apply the stock change feed and write the new inventory."""
    return store.replace("inventory", M.merge_stock_changes(
        store.read("inventory"), store.read("stock_changes")))


#: One scheduler tick, in order; each job sees the tables as the earlier left them.
TICK = (run_update_exchange_rates, run_daily_sales_summary, run_mark_overdue_invoices,
        run_check_low_stock, run_cleanup)


def run_tick(store: TableStore, as_of: Clock, parallel: bool = False) -> list[LogEntry]:
    """One scheduler tick: the rate, summary, overdue and low-stock jobs, then cleanup.

    With ``parallel`` the four jobs' data work runs concurrently (they read
    and write disjoint tables), and their log rows are still appended in
    schedule order, each after its job's data is written; cleanup runs last.
    """
    if not parallel:
        return [run(store, as_of) for run in TICK]
    with ThreadPoolExecutor(max_workers=len(CATCHING_JOBS)) as pool:
        futures = [pool.submit(execute_job, store, build(as_of), name, as_of)
                   for name, build in CATCHING_JOBS]
        entries = []
        for future in futures:
            entry = future.result()
            append_log(store, entry)
            entries.append(entry)
    entries.append(run_cleanup(store, as_of))
    return entries
