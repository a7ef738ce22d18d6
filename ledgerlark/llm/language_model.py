"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Spark counts the words and word pairs of the training documents. A count is quantised to a level
on a logarithmic scale, and the filter gets one entry for each level up to it. Asking for level
after level until one is missing returns the quantised count, too high now and then but never too
low. The filter consists of blocks that are built apart from each other, each as large as its
entries need, so it grows with the corpus and every n-gram is in it. It is broadcast in groups of
blocks, and a task holds one group at a time.

Exact add-one word probabilities come beside the model's score. The counts of the most frequent
words are broadcast for them; the others, which are most of the vocabulary but few of the tokens,
are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm import words as W
from ledgerlark.llm.storage import extended, stored, table

#: The filter: 4096 blocks of at least 2^17 bits (64 MB). Three bits for each entry, eight to share.
BLOCK_DIGITS = 12
LEAST_BLOCK_BITS = 1 << 17
PROBES = 3
BITS_PER_ENTRY = 8
#: Blocks that are broadcast together.
GROUP_BYTES = 128 << 20
#: Counts within this factor share a level.
BASE = 1.5
#: Weight of the word pair against the single word, where the first word of the pair is known.
PAIR_WEIGHT = 0.3
#: Words whose exact counts are broadcast (2 MB).
COMMON_WORDS = 1 << 17
SLICE_BYTES = 8 << 20

END = W.mix(np.array([7], dtype=np.uint64))[0]

_STARTS = np.ceil(BASE ** np.arange(0, 110) - 1e-9)
#: The middle of the counts of each level; level 0 means that the n-gram is unknown.
LEVEL_COUNTS = np.concatenate([[0.0], (_STARTS[:-1] + np.maximum(_STARTS[1:] - 1, _STARTS[:-1])) / 2])


def _tokens(part: W.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, then one end, and the row of each token."""
    found = W.find_words(part, fold_case=True)
    tokens = np.full(len(found.hashes) + part.rows, END, dtype=np.uint64)
    tokens[np.arange(len(found.hashes)) + found.rows] = found.hashes
    return tokens, np.repeat(np.arange(part.rows), W.per_row(found.rows, part.rows) + 1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text starts after an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return W.mix(before * np.uint64(5) + tokens)


def _counted(docs: DataFrame, kinds: Callable[[np.ndarray], np.ndarray], text: str) -> DataFrame:
    """Count n-grams, adding up within each slice before the shuffle: ``gram``, ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch.column(0), SLICE_BYTES):
                grams, n = np.unique(kinds(_tokens(part)[0]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"gram": grams.view(np.int64), "n": n})

    return docs.select(docs[text]).mapInArrow(run, "gram long, n long")


def _level_bits(grams: np.ndarray, level: np.ndarray | int,
                size: np.ndarray | int) -> Iterator[np.ndarray]:
    """The places within a block of ``size`` bits that stand for an n-gram at a level."""
    spread = W.mix(grams + np.asarray(level, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low, high = spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32)
    for probe in range(PROBES):
        place = (low + np.uint64(probe) * high) & np.uint64(0xFFFFFFFF)
        yield (place * np.asarray(size, dtype=np.uint64)) >> np.uint64(32)


def _block_bits(parts: list[tuple[np.ndarray, np.ndarray]]) -> bytes:
    """One block with an entry for each n-gram and level, from n-grams and their levels."""
    entries = sum(int(levels.sum()) for _, levels in parts)
    bits = np.zeros(max(LEAST_BLOCK_BITS, BITS_PER_ENTRY * entries), dtype=bool)
    for grams, levels in parts:
        each = np.repeat(grams, levels)
        level = np.arange(len(each)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
        for places in _level_bits(each, level, len(bits)):
            bits[places] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _fill_blocks(counts: DataFrame) -> DataFrame:
    """Build the filter's blocks from n-gram counts that arrive by block: ``block``, ``bits``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"block": pa.array([now], pa.int32()), "bits": [_block_bits(parts)]})

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            grams = batch.column("gram").to_numpy().view(np.uint64)
            levels = np.searchsorted(_STARTS, batch.column("n").to_numpy(), side="right")
            edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
            for start, end in zip(edges[:-1], edges[1:]):
                if blocks[start] != now:
                    if parts:
                        yield finished()
                    now, parts = blocks[start], []
                parts.append((grams[start:end], levels[start:end]))
        if parts:
            yield finished()

    return counts.mapInArrow(run, "block int, bits binary")


def _release(shared: Broadcast) -> None:
    """Drop this process's copy of a broadcast value, if it can be read again from its file."""
    if getattr(shared, "_path", None):
        vars(shared).pop("_value", None)


class CountFilter:
    """Quantised n-gram counts behind membership probes.

    ``sizes`` has the bytes of every block, and ``groups`` the first block, the end and the
    broadcast bits of each group.
    """

    def __init__(self, sizes: np.ndarray, groups: list[tuple[int, int, Broadcast]]):
        self.sizes, self.groups = sizes, groups
        self.starts = np.cumsum(sizes) - sizes
        #: With more groups to load for each slice of texts, slices are larger.
        self.slice_bytes = min(max(len(groups), 1) * W.SLICE_BYTES, SLICE_BYTES)

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The approximate count of each n-gram, by asking for ever higher levels."""
        levels = np.zeros(len(grams), dtype=np.int64)
        blocks = (grams >> np.uint64(64 - BLOCK_DIGITS)).astype(np.int64)
        for first, end, shared in self.groups:
            asked = np.flatnonzero((blocks >= first) & (blocks < end) & (self.sizes[blocks] > 0))
            bits = shared.value
            level = 0
            while len(asked) and level < len(LEVEL_COUNTS) - 1:
                level += 1
                within = blocks[asked]
                start = self.starts[within] - self.starts[first]
                held = np.ones(len(asked), dtype=bool)
                for places in _level_bits(grams[asked], level, 8 * self.sizes[within]):
                    byte = bits[start + (places >> np.uint64(3)).astype(np.int64)]
                    held &= (byte >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
                asked = asked[held]
                levels[asked] = level
            if len(self.groups) > 1:
                del bits
                _release(shared)
        return LEVEL_COUNTS[levels]


def build_filter(counts: DataFrame) -> CountFilter:
    """Put n-gram counts (``gram``, ``n``; a gram may have several rows) into a filter."""
    spark = counts.sparkSession
    block = F.shiftrightunsigned("gram", 64 - BLOCK_DIGITS).cast("int")
    by_block = counts.select(block.alias("block"), "gram", "n").repartition("block").groupBy(
        "block", "gram").agg(F.sum("n").alias("n")).sortWithinPartitions("block")
    filled = stored(spark, _fill_blocks(by_block), "ngram-filter")
    found = filled.select("block", F.octet_length("bits").alias("size")).toArrow()
    sizes = np.zeros(1 << BLOCK_DIGITS, dtype=np.int64)
    sizes[found["block"].to_numpy()] = found["size"].to_numpy()
    group_of = np.cumsum(sizes) // GROUP_BYTES
    edges = np.flatnonzero(np.diff(group_of, prepend=-1, append=-1)).tolist()
    groups = []
    for first, end in zip(edges[:-1], edges[1:]):
        rows = filled.where(F.col("block").between(first, end - 1)).toArrow().sort_by("block")
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), dtype=np.uint8)
        groups.append((first, end, spark.sparkContext.broadcast(bits)))
    return CountFilter(sizes, groups)


def count_filter(docs: DataFrame, text: str = "text") -> CountFilter:
    """Count the words and word pairs of ``docs`` into a filter."""
    return build_filter(
        _counted(docs, lambda tokens: np.concatenate([tokens, _pairs(tokens)]), text))


def score_texts(docs: DataFrame, training: Column, text: str = "text",
                without: tuple[str, ...] = ()) -> DataFrame:
    """Add log10 probabilities of every text under counts of the rows where ``training`` holds.

    Words are lower-cased (A-Z); every text ends with one end token, so a null or empty text has
    that token alone. New columns: ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (exact, single words with one added to every count) and
    ``score`` (word pairs and words from the filter). Without training rows every token is
    unknown. Repeated rows score alike; columns with these names, ``row_id`` and ``rare`` are
    replaced; an empty table stays empty.
    """
    spark = docs.sparkSession
    made = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    docs = docs.drop(*made, "row_id", "rare")
    learned = docs.where(F.coalesce(training, F.lit(False)))
    known = stored(spark, _counted(learned, lambda tokens: tokens, text).groupBy("gram").agg(
        F.sum("n").alias("n")), "word-counts")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    common = known.orderBy(F.desc("n"), "gram").limit(COMMON_WORDS).toArrow().sort_by("gram")
    frequent = spark.sparkContext.broadcast((common["gram"].to_numpy(), common["n"].to_numpy()))
    filtered = count_filter(learned, text)
    scale = np.log10(total + distinct + 1)

    # Every row is named, so that the counts of its rare words find it again.
    docs = docs.withColumn("row_id", F.monotonically_increasing_id())
    place = docs.columns.index(text)
    fields = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double",
              "rare": "array<long>"}
    schema = extended(docs, **fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = frequent.value
        for batch in batches:
            for part in W.text_slices(batch.column(place), filtered.slice_bytes):
                tokens, rows = _tokens(part)
                signed = tokens.view(np.int64)
                at = np.minimum(np.searchsorted(grams, signed), max(len(grams) - 1, 0))
                seen = grams[at] == signed if len(grams) else np.zeros(len(signed), dtype=bool)
                exact = np.log10(counts[at[seen]] + 1.0)

                distinct_tokens, places = np.unique(tokens, return_inverse=True)
                end, single, pair = np.split(
                    filtered.counts(np.concatenate([[END], distinct_tokens, _pairs(tokens)])),
                    [1, 1 + len(distinct_tokens)])
                single = single[places]
                before = np.concatenate([end, single[:-1]])
                pair = np.minimum(pair, before)
                weight = np.where(before > 0, PAIR_WEIGHT, 0.0)
                probability = (weight * pair / np.maximum(before, 1)
                               + (1 - weight) * (single + 1) / 10 ** scale)
                size = W.per_row(rows, part.rows)
                rare = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(W.per_row(rows[~seen], part.rows))]),
                             pa.int32()), pa.array(signed[~seen]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(part.first_row, part.rows).columns, pa.array(size),
                     pa.array(W.per_row(rows[seen], part.rows)),
                     pa.array(W.per_row(rows[seen], part.rows, exact) - size * scale),
                     pa.array(W.per_row(rows, part.rows, np.log10(np.minimum(probability, 1.0)))),
                     rare], names=schema.names)

    scored = stored(spark, docs.mapInArrow(run, schema).drop(*without), "language-scores")
    rare = scored.select("row_id", F.explode("rare").alias("gram")).join(known, "gram").groupBy(
        F.col("row_id").alias("rare_in")).agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_score"))
    more = scored.join(rare, F.col("row_id") == F.col("rare_in"), "left")
    kept = [c for c in scored.columns if c not in (*fields, "row_id")]
    return more.select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them; the others are held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out, without=("text",)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")
