"""Streams over split feeds: any batching, a stop and restart, and replays."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlark.plans import merges as M
from ledgerlark.plans import jobs as J
from ledgerlark.plans.jobs import latest_rates
from ledgerlark.sources.scan import read_table
from ledgerlark.sources.store import TableStore
from ledgerlark.streaming import jobs as S
from tests.compare import spark_rows


def split_feed(source_dir: str, name: str, parts: int) -> tuple[str, list]:
    """A feed folder for ``name`` and the row slices to drop into it, in arrival order."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    slices = [table.slice(i * size, size) for i in range(parts)]
    feed = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    os.makedirs(os.path.join(feed, f"{name}.parquet"))
    return feed, slices


def deliver(feed: str, name: str, index: int, part) -> None:
    pq.write_table(part, os.path.join(feed, f"{name}.parquet", f"part-{index:03d}.parquet"))


@pytest.mark.parametrize("name,build,batch", [
    ("order_changes", S.order_versions,
     lambda spark, d: M.latest_order_changes(read_table(spark, d, "order_changes"))),
    ("stock_changes", S.stock_levels,
     lambda spark, d: M.latest_stock_levels(read_table(spark, d, "stock_changes"))),
])
def test_versions_survive_restart_and_replay(spark, odd, name, build, batch):
    feed, parts = split_feed(odd, name, 4)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for i, part in enumerate(parts[:2]):
        deliver(feed, name, i, part)
    build(spark, feed, work, max_files_per_trigger=1).run_available()
    for i, part in enumerate(parts[2:], start=2):
        deliver(feed, name, i, part)
    restarted = build(spark, feed, work, max_files_per_trigger=1)
    restarted.run_available()
    emitted = restarted.emitted().count()
    expected = batch(spark, odd)
    got = restarted.latest().select(*expected.columns)
    assert spark_rows(got) == spark_rows(expected)
    # Nothing new: a further run commits no batch and emits nothing.
    again = build(spark, feed, work)
    again.run_available()
    assert again.emitted().count() == emitted


def test_late_rows_never_undo_newer_rates(spark, odd):
    feed, parts = split_feed(odd, "exchange_rates", 3)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for i, part in enumerate(reversed(parts)):        # newest files arrive first
        deliver(feed, "exchange_rates", i, part)
        S.rate_observations(spark, feed, work, max_files_per_trigger=1).run_available()
    stream = S.rate_observations(spark, feed, work)
    expected = latest_rates(read_table(spark, odd, "exchange_rates")).select(
        "base_currency", "quote_currency", "id", "rate", "fetched_at")
    assert spark_rows(S.current_rates(stream)) == spark_rows(expected)


def run_parts(spark, source, name, build, refresh, parts=3):
    """Deliver a feed part by part and refresh after each; returns the store and every result."""
    feed, slices = split_feed(source, name, parts)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = TableStore(spark, os.path.join(work, "tables"), seed=source)
    results = []
    for i, part in enumerate(slices):
        deliver(feed, name, i, part)
        stream = build(spark, feed, work)
        stream.run_available()
        results.append(refresh(store, stream))
    return store, stream, results


def test_stream_merge_equals_batch_merge_and_keeps_ids(spark, odd):
    store, levels, results = run_parts(spark, odd, "stock_changes", S.stock_levels,
                                       S.refresh_inventory)
    inventory = read_table(spark, odd, "inventory")
    batch = M.merge_stock_changes(inventory, read_table(spark, odd, "stock_changes"))
    assert spark_rows(results[-1].drop("id")) == spark_rows(batch.drop("id"))
    first, last = (r.select("id", "product_id", "warehouse") for r in (results[0], results[-1]))
    assert first.exceptAll(last).count() == 0                  # an id once given stays
    assert store.versions("inventory") == [1, 2, 3]            # one version per batch
    S.refresh_inventory(store, levels)
    assert store.versions("inventory") == [1, 2, 3]            # a replay writes nothing


def test_late_order_change_changes_nothing(spark, odd):
    feed, (part,) = split_feed(odd, "order_changes", 1)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = TableStore(spark, os.path.join(work, "tables"), seed=odd)
    deliver(feed, "order_changes", 0, part)
    versions = S.order_versions(spark, feed, work)
    versions.run_available()
    before = spark_rows(S.refresh_orders(store, versions))
    # A late row made up for the test: an old sequence number with another amount.
    late = part.slice(0, 1).to_pylist()[0] | {"seq": -1, "total_amount": 0, "status": "late"}
    deliver(feed, "order_changes", 1, pa.Table.from_pylist([late], schema=part.schema))
    again = S.order_versions(spark, feed, work)
    again.run_available()
    assert spark_rows(S.refresh_orders(store, again)) == before


def test_summary_refresh_per_run_and_replay(spark, odd):
    as_of = "2026-07-01 12:00:00+00:00"
    store, versions, _ = run_parts(spark, odd, "order_changes", S.order_versions,
                                   lambda store, s: S.refresh_sales_summary(store, s, as_of))
    assert store.versions("daily_sales_summary") == [1, 2, 3]
    S.refresh_sales_summary(store, versions, as_of)
    assert store.versions("daily_sales_summary") == [1, 2, 3]
    orders = M.merge_order_changes(read_table(spark, odd, "sales_orders"),
                                   read_table(spark, odd, "order_changes"))
    batch = J.daily_sales_summary(orders, read_table(spark, odd, "daily_sales_summary"), as_of).result
    assert spark_rows(store.read("daily_sales_summary").drop("id")) == spark_rows(batch.drop("id"))
    S.refresh_sales_summary(store, versions, "2026-07-02 00:10:00+00:00")
    assert store.versions("daily_sales_summary") == [1, 2, 3, 4]     # a new day, no new rows


def test_alert_refresh_covers_every_low_row(spark, odd):
    as_of = "2026-07-01 12:00:00"
    store, levels, results = run_parts(spark, odd, "stock_changes", S.stock_levels,
                                       lambda store, s: S.refresh_low_stock_alerts(store, s, as_of), 2)
    assert results[-1].filter(~F.col("has_open_alert")).count() == 0
    before = store.read("stock_alerts").count()
    S.refresh_low_stock_alerts(store, levels, as_of)
    alerts = store.read("stock_alerts")
    assert alerts.count() == before == alerts.select("id").distinct().count()


def test_rate_stream_emits_only_when_latest_changes(spark, odd):
    feed, parts = split_feed(odd, "exchange_rates", 3)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    newest_first = sorted(parts, key=lambda p: max(p.column("fetched_at").to_pylist()),
                          reverse=True)
    counts = []
    for i, part in enumerate(newest_first):
        deliver(feed, "exchange_rates", i, part)
        stream = S.rate_observations(spark, feed, work)
        stream.run_available()
        counts.append(stream.emitted().count())
    # Plain-Python version: per delivered file, a pair emits when its newest
    # (fetched_at, id) in the file beats everything seen before.
    seen, expected = {}, []
    for part in newest_first:
        frame = part.to_pandas()
        emitted = 0
        for (base, quote), rows in frame.groupby(["base_currency", "quote_currency"]):
            top = max(zip(rows["fetched_at"], rows["id"]))
            if (base, quote) not in seen or top > seen[(base, quote)]:
                seen[(base, quote)] = top
                emitted += 1
        expected.append((expected[-1] if expected else 0) + emitted)
    assert counts == expected


def test_only_changed_positions_are_checked(spark, odd):
    """A position that has no new level is not looked at again, although its alert was taken away."""
    as_of = "2026-07-01 12:00:00"
    feed, parts = split_feed(odd, "stock_changes", 2)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = TableStore(spark, os.path.join(work, "tables"), seed=odd)
    for i, part in enumerate(parts):
        deliver(feed, "stock_changes", i, part)
        levels = S.stock_levels(spark, feed, work)
        levels.run_available()
        covered = S.refresh_low_stock_alerts(store, levels, as_of)
        if i == 0:
            store.replace("stock_alerts", store.read("stock_alerts").limit(0))
    moved = {tuple(r) for r in levels.changed_keys(0).collect()}
    low = {(r.product_id, r.warehouse): r.has_open_alert for r in covered.collect()}
    assert {key for key, alerted in low.items() if alerted} == set(low) & moved
    assert 0 < len(set(low) & moved) < len(low)


def test_totals_of_untouched_dates_stay(spark, odd):
    """Totals follow the changed orders alone: a date whose total was falsified keeps it."""
    feed, (part,) = split_feed(odd, "order_changes", 1)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = TableStore(spark, os.path.join(work, "tables"), seed=odd)
    deliver(feed, "order_changes", 0, part)
    versions = S.order_versions(spark, feed, work)
    versions.run_available()
    S.refresh_orders(store, versions)
    false = store.read("daily_order_totals").withColumn("__n", F.col("__n") + 1000)
    store.replace("daily_order_totals", false)
    # A change made up for the test: one order moves to another day and gets another amount.
    change = max(part.to_pylist(), key=lambda r: r["seq"])
    moved = change | {"seq": change["seq"] + 1, "order_date": change["order_date"].replace(year=2031),
                      "status": "shipped", "total_amount": 7}
    deliver(feed, "order_changes", 1, pa.Table.from_pylist([moved], schema=part.schema))
    versions = S.order_versions(spark, feed, work)
    versions.run_available()
    orders = S.refresh_orders(store, versions)
    totals = {r.summary_date: r["__n"] for r in store.read("daily_order_totals").collect()}
    counted = J.counted_orders(orders).groupBy(F.to_date("order_date").alias("d")).count().collect()
    assert totals == {r.d: r["count"] + 1000 * (r.d.year != 2031) for r in counted} | {
        d: n for d, n in totals.items() if n == 1000}


def test_feed_file_with_another_type_fails_the_stream(spark, odd):
    feed, parts = split_feed(odd, "order_changes", 2)
    deliver(feed, "order_changes", 0, parts[0])
    # A feed file broken on purpose for the test: seq arrives as text.
    broken = parts[1].set_column(parts[1].schema.get_field_index("seq"), "seq",
                                 parts[1].column("seq").cast("string"))
    deliver(feed, "order_changes", 1, broken)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    with pytest.raises(Exception):
        S.order_versions(spark, feed, work).run_available()
