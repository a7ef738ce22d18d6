"""Near-duplicates against a comparison of all pairs."""

import random
import re

import pytest

from ledgerlark.llm.near_duplicates import find_duplicates
from tests.llm.rows import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, size, percent):
    """Shingle counts and the smallest linked document, by comparing every pair."""
    sets = []
    for text in texts:
        words = WORD.findall(text.lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))}
                    if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i + 1: (len(s), root[i] + 1) for i, s in enumerate(sets)}


def test_short_texts_within_longer_ones_are_linked(spark):
    """Sets around the size of a sketch, at the threshold: one sketch is whole, the other is cut."""
    texts, expected = [], {}
    for shared, more in [(63, 11)] * 200 + [(n, int(n / 0.85) - n) for n in range(50, 76)] * 4:
        words = [f"p{len(texts)}x{i}" for i in range(shared + more + 2)]
        texts += [" ".join(words[:shared + 2]), " ".join(words)]
        expected |= {len(texts) - 1: len(texts) - 1, len(texts): len(texts) - 1}
    got = {r.doc_id: r.component_id for r in find_duplicates(documents(spark, texts), 3, 85).collect()}
    assert got == expected


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_components_match_all_pairs(spark, size, percent):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=70)
    texts = ["one two", "One TWO", "one", "", "  "]
    for _ in range(12):                       # originals with copies that drift away from them
        copy = rng.choices(words, k=rng.randint(30, 200))
        for _ in range(6):
            texts.append(" ".join(copy))
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
    for _ in range(40):                       # a passage that many different texts quote
        texts.append(" ".join(passage + rng.choices(words, k=rng.randint(3, 60))))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in find_duplicates(documents(spark, texts), size, percent).collect()}
    assert got == brute_force(texts, size, percent)
