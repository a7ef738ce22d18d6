"""The bit-sliced search against inner products of every pair. Vectors are made up."""

import math
import random

import pytest

from ledgerlark.llm import bit_slices

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block string"


def brute_force(rows, asked, most, scale=256):
    """Rank all candidates of each query by plain integer arithmetic."""
    usable = sorted({(i, tuple(v)) for i, v, *_ in rows if i is not None and v is not None and all(
        x is not None and math.isfinite(x) for x in v)})
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in usable]
    out = {}
    for i, query in reversed(whole):
        if asked(i):
            scores = [(-sum(a * b for a, b in zip(query, v)), j) for j, v in whole if j != i]
            out[i] = [(rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:most], start=1)]
    return {i: found for i, found in out.items() if found}


def search(spark, rows, most=5):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = bit_slices.search_index(bit_slices.build_index(vectors),
                                    vectors.where("vec_id % 3 = 0"), most)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    out = {}
    for row in found.collect():
        out.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    return {i: sorted(rows) for i, rows in out.items()}


def row(i, vector):
    return i, vector, None, "mine", "mine"


@pytest.mark.parametrize("block", [16, 1 << 14])
def test_scores_and_ties_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(bit_slices, "BLOCK", block)
    rng = random.Random(11)
    coarse = [-1.0, -0.5, 0.0, 0.25, 1.0]                       # few values, so scores tie often
    rows = [row(i, rng.choices(coarse, k=6)) for i in range(-40, 90)]
    rows += [row(i, [rng.choice([1, -1]) * 2.0 ** rng.randint(-9, 12) for _ in range(6)])
             for i in range(90, 130)]
    assert search(spark, rows) == brute_force(rows, lambda i: i % 3 == 0, 5)


def test_odd_vectors(spark):
    rows = [row(3, [0.5, 1.0]), row(3, [0.5, 1.0]), row(4, [0.5, 1.0]), row(6, [0.0, 0.0]),
            row(7, [0.5]), row(9, []), row(12, None), row(15, [float("nan"), 1.0]),
            row(18, [None, 1.0]), row(21, [float("inf"), 1.0]), row(None, [1.0, 1.0])]
    assert search(spark, rows, 10) == brute_force(rows, lambda i: i % 3 == 0, 10)
    assert search(spark, rows[:1]) == {}
    assert search(spark, []) == {}
