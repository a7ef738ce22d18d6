"""Spelling groups against a comparison of all pairs of words. Words are made up."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlark.llm import spelling
from tests.llm.rows import documents, odd_documents


def near(a, b):
    """Whether exactly one inserted, deleted or replaced letter tells two words apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    rows = {}
    for word, n in counts.items():
        around = [w for w in counts if near(word, w)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 5 * n else None
        rows[word] = [form, word, n, len(around), form and counts[form]]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


def test_groups_match_brute_force(spark):
    rng = random.Random(21)
    counts = {"": 40, "a": 7, "b": 900, "ab": 30, "é": 6, "aaaaaaa": 5, "aaaaaa": 30, "aaaaa": 200}
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(4, 9)))
        for _ in range(5):
            counts[word] = rng.choice([5, 6, 30, 31, 160, 1000, 5000])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "éa", word[at] + "b"]) + word[at + 1:]
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    extra = words.withColumn("only", F.lit("mine")).unionByName(
        words.limit(1).selectExpr("cast(null as string) word", "n", "'mine' only"))
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(extra).collect()}
    assert got == brute_force(counts)
    assert len({root for _, root, *_ in got.values()}) < len(got)


def test_word_counts_match_the_pattern(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_TOGETHER", 3)
    rng = random.Random(22)
    texts = ["".join(rng.choices("AAaÀÿ× Ā", k=600)) for _ in range(200)] + [None, "", "abcde"]
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                       for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    got = {r.word: r.n for r in spelling.count_words(documents(spark, texts)).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5} and len(got) > 20


def test_odd_documents(spark):
    docs = odd_documents(spark)
    repeated = docs.where("doc_id = 6")
    for _ in range(4):
        docs = docs.unionByName(repeated)
    got = spelling.spelling_variants(docs).collect()
    assert [(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got] == [
        ("é" * 300_000, None, "é" * 300_000, 5, 0, None)]
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
