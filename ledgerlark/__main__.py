"""Command line: run one query over a folder of tables, or one scheduler tick.

    python -m ledgerlark list
    python -m ledgerlark run daily_sales_summary --tables /data/erp [--as-of ...] [--out path]
    python -m ledgerlark tick --tables /data/erp --store /data/erp-store [--as-of ...]
    python -m ledgerlark stream summary --tables /data/erp --work /data/erp-stream [--every 60]

``run`` shows the first rows, or with ``--out`` writes the whole result as
Parquet to a new folder. ``tick`` runs the rate, summary, overdue, low-stock
and cleanup jobs against the store (seeded from ``--tables``) and prints the
log rows they appended. ``stream`` keeps one table current from its change
feed: each round processes the feed files that arrived (resuming from the
checkpoint in ``--work``), then refreshes the summary, alerts or merged
table; ``--rounds`` bounds the loop (0 runs until stopped). Both run at the
current time, taken anew each round, unless ``--as-of`` fixes it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
import time

from ledgerlark.plans import queries, validation
from ledgerlark.streaming import jobs as S


def available() -> dict:
    """Every folder-level function: first two parameters (spark, tables_dir)."""
    found = {}
    for module in (queries, validation):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _summary(spark, tables, work, as_of):
    return queries.stream_sales_summary(spark, tables, as_of=as_of, work_dir=work)


def _alerts(spark, tables, work, as_of):
    return queries.stream_low_stock_alerts(spark, tables, as_of=as_of, work_dir=work)


#: What ``stream`` can keep current; each round resumes the same checkpoint.
STREAM_TARGETS = {
    "summary": _summary,
    "alerts": _alerts,
    "orders": lambda spark, tables, work, as_of: queries.stream_order_merge(spark, tables, work),
    "inventory": lambda spark, tables, work, as_of: queries.stream_inventory_merge(
        spark, tables, work),
    "rates": lambda spark, tables, work, as_of: queries.stream_latest_rates(spark, tables, work),
}


def now() -> dt.datetime:
    """The time at which a tick or a round runs unless ``--as-of`` fixes it."""
    return dt.datetime.now(dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--tables", required=True)
    run.add_argument("--as-of")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    tick = sub.add_parser("tick", help="run one scheduler tick against a store")
    tick.add_argument("--tables", required=True)
    tick.add_argument("--store", required=True)
    tick.add_argument("--as-of")
    tick.add_argument("--parallel", action="store_true",
                      help="run the four jobs before cleanup concurrently")
    stream = sub.add_parser("stream", help="keep a table current from its change feed")
    stream.add_argument("target", choices=sorted(STREAM_TARGETS))
    stream.add_argument("--tables", required=True)
    stream.add_argument("--work", required=True)
    stream.add_argument("--as-of")
    stream.add_argument("--every", type=float, default=60.0)
    stream.add_argument("--rounds", type=int, default=1)
    for p in (run, tick, stream):
        p.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available().items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[:1]
            print(f"{name:30s} {summary[0] if summary else ''}")
        return 0

    from ledgerlark.session import build_session
    spark = build_session(args.master)
    if args.command == "tick":
        from ledgerlark.plans.runlog import run_tick
        from ledgerlark.sources.store import TableStore
        store = TableStore(spark, args.store, seed=args.tables)
        for entry in run_tick(store, args.as_of or now(), parallel=args.parallel):
            print(f"{entry.job_name}\t{entry.status}\t{entry.message}")
        return 0

    if args.command == "stream":
        done = 0
        while True:
            result = STREAM_TARGETS[args.target](spark, args.tables, args.work,
                                                 args.as_of or now())
            done += 1
            print(f"round {done}: {result.count()} rows current", flush=True)
            if args.rounds and done >= args.rounds:
                return 0
            time.sleep(args.every)

    fn = available().get(args.query)
    if fn is None:
        print(f"unknown query {args.query!r}; see 'list'", file=sys.stderr)
        return 2
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    df = fn(spark, args.tables, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
