"""Token counts: an exact histogram of encoded lengths that answers any context limit.

Each text is encoded once and only its length is kept. Documents are aggregated by that length,
and running sums from the longest length down answer, for any context limit, how many tokens a
corpus has, how many fit, how many documents are cut, and which length a quantile has.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm.storage import stored, table, vocabulary_path

#: Split pattern of the byte-level vocabularies: contractions, words, numbers, other characters.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Lengths per block of the running sums: blocks are summed first, so no task sorts all lengths.
BLOCK = 1024


#: White space from this length on is encoded apart: the split pattern steps back through it, and
#: the tokenizer library runs out of stack on about a million characters.
LONG_SPACE = 50_000
LONG_SPACES = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}")


def token_bytes(rank_file: bytes) -> list[bytes]:
    """The bytes that each token of a tiktoken rank file stands for."""
    ranks = {int(rank): base64.b64decode(token)
             for token, rank in map(bytes.split, rank_file.splitlines())}
    return [ranks.get(i, b"") for i in range(1 + max(ranks))]


@lru_cache(maxsize=4)
def encoding(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a tiktoken rank file, built once per Python worker."""
    ranks = {token: rank for rank, token in enumerate(token_bytes(rank_file)) if token}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def text_encoder(rank_file: bytes) -> Callable[[str], list[int]]:
    """A function that encodes any text; strings of special tokens in it are plain text."""
    ordinary = encoding(rank_file).encode_ordinary
    unsplit = encoding(rank_file, r"(?s).+").encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) < LONG_SPACE:
            return ordinary(text)
        ids: list[int] = []
        at = 0
        for run in LONG_SPACES.finditer(text):
            # All white space is one piece, but for the last character before other text.
            end = run.end() - (run.end() < len(text))
            ids += ordinary(text[at:run.start()])
            ids += unsplit(text[run.start():end])
            at = end
        return ids + ordinary(text[at:])

    return encode


def length_histogram(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Documents per encoded length: ``n_tokens``, ``documents``.

    A null or empty text has length 0. ``vocabulary`` is a tiktoken rank file of about 1 MB,
    whatever the corpus, which the driver reads and broadcasts. Every batch is counted before
    the shuffle. An empty table gives an empty histogram; other columns are not read.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks.value)
        for batch in batches:
            lengths = Counter(len(encode(value.as_py() or "")) for value in batch.column(0))
            yield pa.RecordBatch.from_pydict(
                {"n_tokens": pa.array(list(lengths), pa.int64()),
                 "documents": pa.array(list(lengths.values()), pa.int64())})

    counted = docs.select(docs[text]).mapInArrow(count, "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """Totals of the corpus for a context limit at each length that occurs.

    ``at_least`` and ``tokens_at_least`` cover documents of that length or more, ``cut`` counts
    the longer ones, ``truncated_tokens`` is what remains when every document is cut to the
    limit, and ``share`` is the part of all documents that fit.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    block = F.floor(F.col("n_tokens") / BLOCK)
    blocks = histogram.groupBy(block.alias("block")).agg(
        F.sum("documents").alias("docs"), F.sum(tokens).alias("toks"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding,
                                                 Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_later"),
        F.coalesce(F.sum("toks").over(later), F.lit(0)).alias("toks_later"),
        F.sum("docs").over(whole).alias("total_documents"),
        F.sum("toks").over(whole).alias("total_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_least = F.col("docs_later") + F.sum("documents").over(within)
    tokens_at_least = F.col("toks_later") + F.sum(tokens).over(within)
    return histogram.withColumn("block", block).join(blocks, "block").select(
        "n_tokens", "documents", at_least.alias("at_least"),
        tokens_at_least.alias("tokens_at_least"), "total_documents", "total_tokens",
    ).select(
        "n_tokens", "documents", "at_least", "tokens_at_least",
        (F.col("at_least") - F.col("documents")).alias("cut"),
        (F.col("total_tokens") - F.col("tokens_at_least")
         + F.col("n_tokens") * F.col("at_least")).alias("truncated_tokens"),
        (1 - (F.col("at_least") - F.col("documents")) / F.col("total_documents")).alias("share"),
        "total_documents", "total_tokens")


def totals_at(totals: DataFrame, limits: list[int]) -> DataFrame:
    """Totals for any context limits: ``context``, ``cut``, ``truncated_tokens``.

    Reads, for each limit, the totals of the smallest length that is longer.
    """
    asked = totals.sparkSession.createDataFrame([(int(x),) for x in limits], "context long")
    longer = F.min_by(F.struct("at_least", "tokens_at_least"), "n_tokens")
    found = asked.join(totals, F.col("n_tokens") > F.col("context")).groupBy("context").agg(
        longer.alias("next"))
    corpus = totals.agg(F.coalesce(F.max("total_tokens"), F.lit(0)).alias("all_tokens"))
    cut = F.coalesce("next.at_least", F.lit(0))
    return asked.join(found, "context", "left").join(F.broadcast(corpus)).select(
        "context", cut.alias("cut"),
        (F.col("all_tokens") - F.coalesce("next.tokens_at_least", F.lit(0))
         + F.col("context") * cut).alias("truncated_tokens"))


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return totals.where(F.col("share") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded lengths of all documents, with the corpus totals for a limit at each length."""
    histogram = length_histogram(table(spark, folder, "documents"),
                                 vocabulary_path("byte_bpe_50k.tiktoken"))
    return limit_totals(stored(spark, histogram, "token-lengths"))
