"""Quality rules: counts of repetition and symbols, and an n-gram perplexity band per language.

Spark counts how often each byte trigram occurs in the texts of each language, and a modified
Kneser-Ney model of every language is estimated from its counts. The models are kept in sorted
arrays of n-gram codes with their log probabilities, searched by bisection. A language has at most
256^3 trigrams, whatever the corpus (some 16,000 in four European languages together), so the
models have a fixed bound and may be broadcast.

Text unlike its language has a high perplexity, and text that repeats itself a low one. Both ends
are cut at a number of robust deviations from the language's median. Perplexity is taken per word:
the probability of a text is that of all its bytes, spread over its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm import words as W
from ledgerlark.llm.storage import extended, stored, table

#: Fewest words, and the largest percentage of words in repeated windows, of a document.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Distance of the perplexity band's ends from the median of its language, in robust deviations.
DEVIATIONS = 8.0
#: Least deviation of log perplexity per character, for languages of which there are few documents.
LEAST_DEVIATION = 0.03

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _trigrams(part: W.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the byte trigrams of a slice, and the row of each."""
    data = part.data.astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    rows = np.repeat(np.arange(part.rows), np.diff(part.bounds))
    inside = rows[:-2] == rows[2:]
    return codes[inside], rows[:-2][inside]


def trigram_counts(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Count how often each byte trigram occurs in each language: ``language``, ``code``, ``n``.

    Every occurrence in every text counts; texts without a language have counts of their own.
    Every task adds up its own counts first and hands on at most one row per language, trigram
    and slice.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.column(1).dictionary_encode(null_encoding="encode")
            groups = named.indices.to_numpy().astype(np.int64)
            for part in W.text_slices(batch.column(0)):
                codes, rows = _trigrams(part)
                found, n = np.unique(groups[part.first_row + rows] << 24 | codes, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "language": named.dictionary.take(pa.array(found >> 24)),
                    "code": (found & 0xFFFFFF).astype(np.int32), "n": n})

    counted = docs.select(docs[text], docs[language].cast("string")).mapInArrow(
        count, "language string, code int, n long")
    return counted.groupBy("language", "code").agg(F.sum("n").alias("n"))


def _discounts(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Discount of each n-gram, from how many of its group occur 1 to 4 times."""
    size = int(groups.max(initial=0)) + 1
    times = np.bincount(groups * 5 + np.minimum(counts, 5) - 1, minlength=5 * size)
    ones, twos, threes, fours = np.maximum(times.reshape(size, 5)[:, :4], 1).T
    ratio = ones / (ones + 2 * twos)
    wanted = [1 - 2 * ratio * twos / ones, 2 - 3 * ratio * threes / twos,
              3 - 4 * ratio * fours / threes]
    table = np.stack([np.clip(d, 0.1, k - 0.1) for k, d in enumerate(wanted, 1)])
    return table[np.minimum(counts, 3) - 1, groups]


def _find(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in sorted keys, and whether each asked key is there."""
    if not len(keys):
        return np.zeros(len(asked), dtype=np.int64), np.zeros(len(asked), dtype=bool)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return at, keys[at] == asked


@dataclass
class _Grams:
    """Probabilities of the n-grams of one length, all groups together."""

    codes: np.ndarray       # sorted codes of the n-grams that occur
    log_probs: np.ndarray   # log probability of the last byte of each
    contexts: np.ndarray    # sorted codes without the last byte
    log_spare: np.ndarray   # log mass that each context leaves to shorter n-grams

    @classmethod
    def estimate(cls, codes: np.ndarray, counts: np.ndarray, groups: np.ndarray,
                 lower: np.ndarray) -> _Grams:
        """Discount the counts and share the rest by ``lower``, the shorter n-grams' probabilities."""
        contexts, of = np.unique(codes >> 8, return_inverse=True)
        total = np.bincount(of, weights=counts, minlength=len(contexts))
        discount = _discounts(groups, counts)
        spare = np.bincount(of, weights=discount, minlength=len(contexts)) / total
        return cls(codes, np.log((counts - discount) / total[of] + spare[of] * lower),
                   contexts, np.log(spare))

    def score(self, codes: np.ndarray, lower: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Log probabilities; ``lower`` scores the codes that do not occur by shorter n-grams."""
        at, seen = _find(self.codes, codes)
        if seen.all():
            return self.log_probs[at]
        scores = np.zeros(len(codes))
        scores[seen] = self.log_probs[at[seen]]
        rest = codes[~seen]
        at, known = _find(self.contexts, rest >> 8)
        left = np.zeros(len(rest))
        left[known] = self.log_spare[at[known]]
        scores[~seen] = left + lower(rest)
        return scores


def _shorter(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of n-grams of ``size`` bytes and their group, without the first byte."""
    return codes >> 8 * size << 8 * (size - 1) | codes & (1 << 8 * (size - 1)) - 1


@dataclass
class TrigramModel:
    """Modified Kneser-Ney estimates of byte trigrams in sorted arrays.

    The bits of a code above the three bytes number a group, such as a language. Each group has
    a model of its own.
    """

    trigrams: _Grams
    pairs: _Grams
    log_single: np.ndarray  # log probability of each byte, 256 for each group

    @classmethod
    def estimate(cls, codes: np.ndarray, counts: np.ndarray) -> TrigramModel:
        """Fit the model to trigram counts. Without any, every byte is equally likely."""
        order = np.argsort(codes)
        codes, counts = codes[order].astype(np.int64), counts[order].astype(np.int64)
        groups = codes >> 24
        # Lower orders count in how many different contexts a continuation occurs.
        pairs, pair_counts = np.unique(_shorter(codes, 3), return_counts=True)
        last = np.bincount(_shorter(pairs, 2), minlength=256 * (int(groups.max(initial=0)) + 1))
        last = last.reshape(-1, 256) + 1 / 256
        single = (last / last.sum(axis=1, keepdims=True)).reshape(-1)
        doubles = _Grams.estimate(pairs, pair_counts, pairs >> 16, single[_shorter(pairs, 2)])
        lower = np.exp(doubles.log_probs)[np.searchsorted(pairs, _shorter(codes, 3))]
        return cls(_Grams.estimate(codes, counts, groups, lower), doubles, np.log(single))

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each trigram, given the two before it."""
        return self.trigrams.score(codes.astype(np.int64), lambda rest: self.pairs.score(
            _shorter(rest, 3), lambda pairs: self.log_single[_shorter(pairs, 2)]))


def _rule_counts(part: W.TextSlice) -> dict[str, np.ndarray]:
    """The counts of the rules for each text of a slice."""
    found = W.find_words(part)
    shown = ~W.IS_SPACE[part.data] & ((part.data & 0xC0) != 0x80)

    breaks = np.union1d(np.flatnonzero(part.data == 10) + 1, part.bounds[:-1])
    starts = breaks[breaks < len(part.data)]
    ends = np.append(starts, len(part.data))[1:]
    ends = ends - (part.data[ends - 1] == 10)
    worded = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(part.bounds, starts, side="right") - 1
    hashes = W.hash_ranges(part.data, starts, ends, W.LETTERS)
    _, first = np.unique(W.row_keys(rows, hashes), return_index=True)

    opening, hashes = W.windows(found, 3)
    _, group, size = np.unique(W.row_keys(found.rows[opening], hashes), return_inverse=True,
                               return_counts=True)
    again = opening[size[group] > 1]
    repeated = np.zeros(len(found.starts), dtype=bool)
    for step in range(3):
        repeated[again + step] = True
    return {
        "n_words": W.per_row(found.rows, part.rows),
        "word_chars": W.range_sums(shown, part.bounds),
        "n_symbols": W.range_sums(_SYMBOL[part.data], part.bounds),
        "n_dup_lines": W.per_row(rows, part.rows) - W.per_row(rows[first], part.rows),
        "n_repeat_words": W.per_row(found.rows[repeated], part.rows)}


def measure(docs: DataFrame, counts: DataFrame, text: str = "text",
            language: str = "lang") -> DataFrame:
    """Add the rule counts and ``log_perplexity`` to each row.

    The perplexity is that of the text in the model of its language, per word; it is null without
    words or below three bytes. ``counts`` comes from :func:`trigram_counts` over texts of the same
    languages. Columns of ``docs`` with these names go.
    """
    found = counts.toArrow().combine_chunks()
    languages = found["language"].unique().cast(pa.large_string())
    groups = pc.index_in(found["language"].cast(pa.large_string()), languages).to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((languages, TrigramModel.estimate(
        groups.astype(np.int64) << 24 | found["code"].to_numpy(), found["n"].to_numpy())))
    made = [*COUNTS, "log_perplexity"]
    kept = docs.select(*[docs[c] for c in docs.columns if c not in made])
    place, named = kept.columns.index(text), kept.columns.index(language)
    schema = extended(kept, **{name: "long" for name in COUNTS}, log_perplexity="double")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, model = shared.value
        for batch in batches:
            # Only texts without trigrams can have a language that the model lacks.
            groups = pc.fill_null(pc.index_in(
                batch.column(named).cast(pa.large_string()), languages), 0).to_numpy().astype(np.int64)
            for part in W.text_slices(batch.column(place)):
                columns = _rule_counts(part)
                codes, rows = _trigrams(part)
                total = W.per_row(rows, part.rows, model.score(
                    groups[part.first_row + rows] << 24 | codes))
                n_words = columns["n_words"]
                unknown = (W.per_row(rows, part.rows) == 0) | (n_words == 0)
                rest = batch.slice(part.first_row, part.rows).columns
                yield pa.RecordBatch.from_arrays(
                    [*rest, *(pa.array(columns[c].astype(np.int64)) for c in COUNTS),
                     pa.array(-total / np.maximum(n_words, 1), mask=unknown)], names=schema.names)

    return kept.mapInArrow(run, schema)


def _fails_counts() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def perplexity_bands(measured: DataFrame, language: str = "lang") -> DataFrame:
    """The accepted log perplexities of each language, over all documents that pass the counts.

    Returns ``band_of`` (the language, or null), ``middle`` and ``reach``.
    """
    usual = measured.where(~_fails_counts()).select(
        F.col(language).alias("band_of"), "log_perplexity", "word_chars", "n_words")
    middles = usual.groupBy(F.col("band_of").alias("of")).agg(
        F.percentile_approx("log_perplexity", 0.5, 10000).alias("middle"))
    distance = F.abs(F.col("log_perplexity") - F.col("middle"))
    deviation = 1.4826 * F.percentile_approx(distance, 0.5, 10000)
    # Perplexity is per word, so the least deviation is that of a word of average length.
    least = LEAST_DEVIATION * F.sum("word_chars") / F.sum("n_words")
    return usual.join(middles, F.col("band_of").eqNullSafe(F.col("of"))).groupBy("band_of").agg(
        F.first("middle").alias("middle"),
        (DEVIATIONS * F.greatest(deviation, least)).alias("reach"))


def judge_quality(docs: DataFrame, text: str = "text", language: str = "lang",
                  without: tuple[str, ...] = ()) -> DataFrame:
    """Add the rule counts, ``log_perplexity``, ``base_failed`` and ``kept`` to every document.

    ``kept`` is false for a document that fails the counts or lies outside the band of its
    language. A null text counts as empty and fails; documents without a language form a group
    of their own; repeated rows are judged alike; an empty table stays empty. Columns of
    ``docs`` that bear a name of the result are replaced, and those in ``without`` are left out.
    """
    spark = docs.sparkSession
    docs = docs.drop("base_failed", "kept")
    counts = trigram_counts(docs, text, language)
    measured = stored(spark, measure(docs, counts, text, language).drop(*without), "quality-counts")
    bands = perplexity_bands(measured, language)
    inside = F.abs(measured["log_perplexity"] - bands["middle"]) <= bands["reach"]
    return measured.join(bands, measured[language].eqNullSafe(bands["band_of"]), "left").select(
        *[measured[c] for c in measured.columns], _fails_counts().alias("base_failed"),
        (~_fails_counts() & F.coalesce(inside, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rule counts and the decision for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    return judge_quality(docs, without=("text",)).select(
        "doc_id", *COUNTS, "base_failed", "kept", "log_perplexity")
