"""Property tests of the operators against plain-Python versions on random small tables."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlark.functions.money import mean_half_up
from ledgerlark.operators.latest import latest_observation, newest_by_seq
from ledgerlark.operators.mutations import upsert

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["USD", "usd", "EUR", "EUR ", ""])
times = st.integers(min_value=0, max_value=5).map(
    lambda h: dt.datetime(2026, 6, 1, h, tzinfo=dt.timezone.utc))
rows = st.lists(st.tuples(st.integers(1, 30), keys, times), min_size=0, max_size=40)


@SETTINGS
@given(rows)
def test_latest_observation_matches_python(spark, data):
    # Repeat some rows exactly, as a feed with duplicate deliveries would.
    data = data + data[: len(data) // 3]
    df = spark.createDataFrame(data, "id long, k string, t timestamp")
    got = {r.k: (r.id, r.t) for r in latest_observation(df, ["k"], "t", "id").collect()}
    want = {}
    for i, k, t in data:
        t = t.replace(tzinfo=None)
        if k not in want or (t, i) > (want[k][1], want[k][0]):
            want[k] = (i, t)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 8), st.integers(0, 50), st.integers(-5, 5)),
                max_size=60))
def test_newest_by_seq_ignores_arrival_order(spark, data):
    seqs = {}
    unique = []
    for key, seq, qty in data:          # a seq identifies one change of one key
        if (key, seq) not in seqs:
            seqs[(key, seq)] = qty
            unique.append((key, seq, qty))
    feed = unique + unique[::3]         # repeated deliveries, out of order
    df = spark.createDataFrame(feed[::-1], "k long, seq long, qty int")
    got = {r.k: (r.seq, r.qty) for r in newest_by_seq(df, ["k"]).collect()}
    want = {}
    for key, seq, qty in unique:
        if key not in want or seq > want[key][0]:
            want[key] = (seq, qty)
    assert got == want


@SETTINGS
@given(st.lists(st.integers(-10**6, 10**6), min_size=1, max_size=30))
def test_mean_half_up_matches_decimal_rounding(spark, cents):
    df = spark.createDataFrame([(D(c) / 100,) for c in cents], "x decimal(14,2)")
    (got,) = df.agg(mean_half_up(F.sum("x"), F.count("x")).alias("m")).collect()
    total, n = sum(cents), len(cents)
    q = (2 * abs(total) + n) // (2 * n)
    assert got.m == (D(q) if total >= 0 else -D(q)) / 100


@SETTINGS
@given(st.dictionaries(st.integers(1, 12), st.one_of(st.none(), st.text(max_size=3)), max_size=8),
       st.dictionaries(st.integers(1, 12), st.one_of(st.none(), st.text(max_size=3)), max_size=8))
def test_upsert_matches_python(spark, target, source):
    t = spark.createDataFrame([(k, v, f"keep{k}") for k, v in target.items()],
                              "k long, v string, w string")
    s = spark.createDataFrame(list(source.items()), "k long, v string")
    got = {r.k: (r.v, r.w) for r in upsert(t, s, ["k"], ["v"]).collect()}
    want = {k: (v, f"keep{k}") for k, v in target.items()}
    for k, v in source.items():
        want[k] = (v, want[k][1] if k in want else None)
    assert got == want
