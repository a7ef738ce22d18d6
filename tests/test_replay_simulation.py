"""The schedule replays against tick-by-tick simulations in plain Python."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from ledgerlark.plans.replays import (replay_low_stock_hourly, replay_sales_summary_daily,
                                     roll_rates_forward)
from ledgerlark.sources.schemas import (DAILY_SALES_SUMMARY, EXCHANGE_RATES, INVENTORY,
                                        ORDER_CHANGES, PRODUCTS, RATE_ADJUSTMENTS,
                                        SALES_ORDERS, STOCK_ALERTS, STOCK_CHANGES)

UTC = dt.timezone.utc
FIRST = dt.datetime(2026, 6, 30, 1, tzinfo=UTC)
TICKS = [FIRST + dt.timedelta(hours=h) for h in range(6)]


def random_tables(seed):
    # Random rows made up for the test, with the odd cases the feeds promise.
    rnd = random.Random(seed)
    products = []
    for pid in range(1, 7):
        level = rnd.choice([None, 5, 10])                 # null levels never alert
        products.append((pid, 1, f"S{pid}", "p", None, None, level, rnd.random() > 0.2))
    products = [p[:4] + (D("1.00"), D("1.00")) + p[6:] for p in products]
    warehouses = ["MAIN", "main", "WH-1"]
    inventory, next_id = [], 1
    for pid in range(1, 8):                               # product 7 does not exist
        for wh in rnd.sample(warehouses, 2):
            for _ in range(rnd.choice([1, 1, 2])):        # some positions are stored twice
                inventory.append((next_id, pid, wh, rnd.randint(0, 15), FIRST))
                next_id += 1
    changes, seq = [], 0
    for cid in range(40):
        seq += rnd.randint(1, 3)
        at = FIRST + dt.timedelta(minutes=rnd.randint(-90, 400))   # some before, some after
        change = (cid, rnd.randint(1, 7), rnd.choice(warehouses), rnd.randint(0, 15), at, seq)
        changes.append(change)
        if rnd.random() < 0.2:
            changes.append(change)                        # repeated delivery
    rnd.shuffle(changes)                                  # arrival order is not seq order
    alerts = [(900 + i, rnd.randint(1, 7), rnd.choice(warehouses), 1, 5,
               rnd.choice(["open", "resolved", "OPEN"]), FIRST) for i in range(4)]
    return products, inventory, changes, alerts


def simulate(products, inventory, changes, alerts):
    levels = {p[0]: (p[6], p[7]) for p in products}
    open_now = {(a[1], a[2]) for a in alerts if a[5] == "open"}
    raised = []
    for tick in TICKS:
        newest = {}
        for c in changes:
            if c[4] <= tick and ((c[1], c[2]) not in newest or c[5] > newest[(c[1], c[2])][1]):
                newest[(c[1], c[2])] = (c[3], c[5])
        rows = [(r[1], r[2], newest.get((r[1], r[2]), (r[3],))[0]) for r in inventory]
        stored = {(r[1], r[2]) for r in inventory}
        rows += [(pos[0], pos[1], q) for pos, (q, _) in newest.items() if pos not in stored]
        batch = []
        for pid, wh, qty in rows:
            level, active = levels.get(pid, (None, None))
            if level is not None and active and qty <= level and (pid, wh) not in open_now:
                batch.append((pid, wh, qty, level, "open", tick.replace(tzinfo=None)))
        open_now |= {(b[0], b[1]) for b in batch}
        raised += batch
    return sorted(raised)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_replay_matches_tick_by_tick(spark, seed):
    products, inventory, changes, alerts = random_tables(seed)
    df = replay_low_stock_hourly(
        spark.createDataFrame(inventory, INVENTORY.schema),
        spark.createDataFrame(changes, STOCK_CHANGES.schema),
        spark.createDataFrame(products, PRODUCTS.schema),
        spark.createDataFrame(alerts, STOCK_ALERTS.schema), TICKS[0], TICKS[-1])
    got = sorted(tuple(r) for r in df.collect())
    assert got == simulate(products, inventory, changes, alerts)


DAYS = [dt.datetime(2026, 6, 27, 1, tzinfo=UTC) + dt.timedelta(days=d) for d in range(5)]


def random_orders(seed):
    # Random orders and changes made up for the test.
    rnd = random.Random(seed)
    base = dt.datetime(2026, 6, 15, tzinfo=UTC)
    orders = []
    for oid in range(1, 25):
        when = base + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        row = (oid, f"SO-{oid}", 1, rnd.choice(["confirmed", "cancelled", "draft"]), when,
               "THB", D(rnd.randint(-500, 5000)) / 100)
        orders.append(row)
        if rnd.random() < 0.15:
            orders.append(row)                            # exact repeat
    changes, seq = [], 0
    for cid in range(30):
        seq += 1
        oid = rnd.randint(1, 30)                          # ids above 24 are new orders
        when = base + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        at = DAYS[0] + dt.timedelta(hours=rnd.randint(-30, 24 * 5))
        changes.append((cid, oid, f"SO-{oid}", 1, rnd.choice(["shipped", "cancelled"]), when,
                        D(rnd.randint(0, 9000)) / 100, at, seq))
    rnd.shuffle(changes)
    summary = [(7, dt.date(2026, 6, 25), 1, D("1.00"), D("1.00"), DAYS[0]),
               (8, dt.date(2026, 6, 10), 2, D("3.00"), D("1.50"), DAYS[0])]
    return orders, changes, summary


def simulate_summary(orders, changes, summary):
    state = {r[0]: r for r in summary_rows(summary)}
    stored = {o[0]: (o[3], o[4], o[6]) for o in orders}
    for tick in DAYS:
        newest = {}
        for c in changes:
            if c[7] <= tick and (c[1] not in newest or c[8] > newest[c[1]][0]):
                newest[c[1]] = (c[8], (c[4], c[5], c[6]))
        current = dict(stored)
        current.update({oid: v for oid, (_, v) in newest.items()})
        start = tick.date() - dt.timedelta(days=7)
        per_day = {}
        for status, when, amount in current.values():
            day = when.astimezone(UTC).date()
            if status != "cancelled" and day >= start:
                n, total = per_day.get(day, (0, D(0)))
                per_day[day] = (n + 1, total + amount)
        for day, (n, total) in per_day.items():
            cents = int(total * 100)
            q = (2 * abs(cents) + n) // (2 * n)
            avg = (D(q) if cents >= 0 else -D(q)) / 100
            state[day] = (day, n, total, avg, tick.replace(tzinfo=None))
    return sorted(state.values())


def summary_rows(summary):
    return [(s[1], s[2], s[3], s[4], s[5].replace(tzinfo=None)) for s in summary]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_summary_replay_matches_tick_by_tick(spark, seed):
    orders, changes, summary = random_orders(seed)
    df = replay_sales_summary_daily(
        spark.createDataFrame(orders, SALES_ORDERS.schema),
        spark.createDataFrame(changes, ORDER_CHANGES.schema),
        spark.createDataFrame(summary, DAILY_SALES_SUMMARY.schema), DAYS[0], DAYS[-1])
    got = sorted((r.summary_date, r.total_orders, r.total_revenue, r.avg_order_value,
                  r.generated_at) for r in df.collect())
    want = simulate_summary(orders, changes, summary)
    assert [(d, n, t.normalize(), a.normalize(), g) for d, n, t, a, g in got] == \
        [(d, n, D(t).normalize(), D(a).normalize(), g) for d, n, t, a, g in want]


CLOCK = dt.datetime(2026, 7, 1, 12, tzinfo=UTC)


def random_rates(seed):
    # Random rate rows made up for the test: future stamps, equal times, repeats.
    rnd = random.Random(seed)
    rates, rid = [], 1
    for base in ("USD", "EUR", "usd"):
        for _ in range(rnd.randint(1, 4)):
            minutes = rnd.choice([-120, -5, 0, 3, 7, 7, 20])
            row = (rid, base, "THB", D(rnd.randint(1, 4_000_000)) / 10**6,
                   CLOCK + dt.timedelta(minutes=minutes))
            rates.append(row)
            if rnd.random() < 0.2:
                rates.append(row)
            rid += 1
    adjustments = [(b, "THB", D(rnd.randint(-500, 499)) / 10**5) for b in ("USD", "EUR")]
    return rates, adjustments


def simulate_rates(rates, adjustments, steps):
    delta = {(b, q): d for b, q, d in adjustments}
    history = list(rates)
    next_id = max(r[0] for r in rates) + 1
    out = []
    for k in range(1, steps + 1):
        at = CLOCK + dt.timedelta(minutes=k - 1)
        latest = {}
        for r in history:
            key = (r[1], r[2])
            if key not in latest or (r[4], r[0]) > (latest[key][4], latest[key][0]):
                latest[key] = r
        for key in sorted(latest):
            rate = latest[key][3] * (1 + delta.get(key, D(0)))
            rounded = rate.quantize(D("0.000001"), rounding="ROUND_HALF_UP")
            history.append((next_id, key[0], key[1], rounded, at))
            next_id += 1
            out.append((key[0], key[1], k, rounded, at.replace(tzinfo=None)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rate_roll_matches_minute_by_minute(spark, seed):
    rates, adjustments = random_rates(seed)
    df = roll_rates_forward(spark.createDataFrame(rates, EXCHANGE_RATES.schema),
                            spark.createDataFrame(adjustments, RATE_ADJUSTMENTS.schema),
                            CLOCK, steps=15)
    got = sorted(tuple(r) for r in df.collect())
    assert got == simulate_rates(rates, adjustments, 15)
