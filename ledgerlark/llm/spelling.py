"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

The words make a trie, kept as one edge table per level: a node is a prefix, and an edge adds a
letter. A search starts for every word at once. Each level joins the frontier, rows of a word, its
place in that word, a node and whether its edit is used up, with the edges below those nodes:

- On its own path a word may leave out its letter, or take another edge instead of it. Words that
  have one letter more are found from the other side.
- After the edit, its letters have to follow the edges.

An edge with a single word below ends the search at once. So there is one level more than any two
words have letters in common from the start.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.storage import stored

#: Letters of a word: A-Z in either case, and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Letters that a word has at least, and how often it occurs.
SHORTEST = 6
RAREST = 5
#: How many times as often as a word its near word must occur to be its form.
TIMES = 5
#: Distinct words that a task counts before it passes them on.
WORDS_TOGETHER = 200_000


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST,
                rarest: int = RAREST) -> DataFrame:
    """How often each word occurs in whole texts: ``word``, ``n``.

    A word is a maximal run of letters, A-Z lower-cased. Shorter and rarer words are left out. Null
    and empty texts have none. Repeated rows count each time. Other columns are not read.
    """
    runs = regex.compile(f"[{LETTERS}]{{{shortest},}}")

    def counted(found: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string()),
                                           "n": pa.array(list(found.values()), pa.int64())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    # Lower-casing the bytes changes A-Z alone.
                    found.update(runs.findall(value.as_buffer().to_pybytes().lower().decode()))
                if len(found) > WORDS_TOGETHER:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    return docs.select(docs[text]).mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= rarest)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that one letter more, less or another tells apart: ``word``, ``near``.

    Each pair comes in both directions. ``words`` holds each word once in ``word``; a null is near
    nothing. Without words the result is empty.
    """
    spark = words.sparkSession
    words = stored(spark, words.select("word").where("word is not null"), "trie-words")
    # A word without its last letter, which no edge below it can lead to.
    shorter = words.select("word", F.expr("substring(word, 1, length(word) - 1)").alias("near"))
    found = [shorter.where("word != ''").join(words.select(F.col("word").alias("near")), "near").select(
        "word", "near")]
    level, on_path = 0, words
    edited = words.selectExpr("word", "word node", "word rest").limit(0)
    while True:
        longer = on_path.where(F.length("word") > level).select(
            "word", F.substring("word", 1, level).alias("node"),
            F.substring("word", 1, level + 1).alias("own"),
            F.expr(f"substring(word, {level + 2})").alias("rest"))
        # Words below each edge, and the first of them: the prefix itself, if that is a word.
        edges = stored(spark, longer.groupBy("node", F.col("own").alias("child")).agg(
            F.count(F.lit(1)).alias("below"), F.min("word").alias("first")), "trie-edges")
        follow = edited.unionByName(longer.select("word", "node", "rest")).where("rest != ''").select(
            "word", F.concat("node", F.substring("rest", 1, 1)).alias("child"),
            F.expr("substring(rest, 2)").alias("rest"))
        # Take another letter. The edges after the word's own suffice: pairs count both ways.
        changed = longer.join(edges.select("node", "child"), "node").where("child > own").select(
            "word", "child", "rest")
        reached = F.col("first") == F.concat("child", "rest")
        goes_on = (F.col("below") > 1) & (F.col("rest") != "")
        frontier = stored(spark, follow.unionByName(changed).join(edges.drop("node"), "child").select(
            "word", "child", "rest", reached.alias("reached"), goes_on.alias("goes_on")).where(
            "reached or goes_on"), "trie-frontier")
        found.append(frontier.where(F.col("reached")).select(
            "word", F.concat("child", "rest").alias("near")))
        shared = edges.where("below > 1")
        if shared.isEmpty():
            break
        edited = frontier.where("goes_on").select("word", F.col("child").alias("node"), "rest")
        level += 1
        on_path = words.join(shared.select("child"), F.substring("word", 1, level) == F.col("child"),
                             "left_semi")
    pairs = reduce(DataFrame.unionByName, found)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))
                             ).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms of each word lead in the end: ``word``, ``root``. Each round doubles the steps."""
    spark = forms.sparkSession
    now = stored(spark, forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(spark, now.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("went")),
            "spelling-roots")
        if moved.where("went").isEmpty():
            return now
        now = moved.drop("went")


def group_spellings(words: DataFrame, times: int = TIMES) -> DataFrame:
    """The usual form of each word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` holds each word once, with its occurrences in ``n``. The form is the most frequent
    near word (of equals, the first in code-point order) if it occurs at least ``times`` as often as
    the word, else null. ``root`` follows the forms to the last one and is the word itself if it has
    none. ``n_near`` counts near words. Other columns are dropped, and so are rows without a word.
    """
    spark = words.sparkSession
    words = words.select("word", "n").where("word is not null")
    pairs = stored(spark, near_words(words), "near-words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    usual = pairs.join(counts, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("usual"))
    taken = F.col("form_n") >= times * F.col("n")
    judged = stored(spark, words.join(usual, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col("usual.near").alias("form"), (-F.col("usual.col1")).alias("form_n")).withColumns(
        {"form": F.when(taken, F.col("form")), "form_n": F.when(taken, F.col("form_n"))}), "spellings")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count the words of whole texts and group their spellings; see :func:`group_spellings`."""
    return group_spellings(stored(docs.sparkSession, count_words(docs, text), "word-counts"))
