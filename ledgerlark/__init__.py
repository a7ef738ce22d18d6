"""ledgerlark: keeps the operational tables of a small ERP current with Spark.

The package rebuilds recurring table maintenance (rolling exchange rates
forward, upserting a daily sales summary, flagging overdue invoices, raising
low-stock alerts without repeats, trimming expired history and logging every
run) as DataFrame jobs, plus the schema's rules as distributed checks,
monitoring reports, closed-form replays of the schedules and Structured
Streaming forms of the refresh.

Layout:

- ``sources``: table specs, typed scans, stream readers and the snapshot store.
- ``operators``: reusable DataFrame operators (latest row per key, upsert,
  conditional update, retention, anti-join suppression, rollups, top-k, id
  assignment and the rule checks).
- ``functions``: column expressions (clock, cutoffs, exact money rounding).
- ``plans``: the jobs, the run log, reports, replays and one function per
  query that reads a folder of tables.
- ``streaming``: stateful newest-version-wins merges and the streaming jobs.
"""

__version__ = "0.1.0"
