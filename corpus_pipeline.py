"""Prepare a training corpus: from raw documents to token ids.

Each stage takes the documents that the one before it kept. All but the last return the columns
of ``documents``, so stages can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.byte_pairs import encode_texts
from ledgerlark.llm.mixing import repeat_by_mix
from ledgerlark.llm.near_duplicates import find_duplicates
from ledgerlark.llm.quality import judge_quality
from ledgerlark.llm.secret_scan import scan_secrets
from ledgerlark.llm.storage import narrowed, stored, table, vocabulary_path, widened

#: Takes the place of a secret in a text.
SECRET_MARK = "[secret]"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the counts and lie within their language's perplexity band.

    Null and empty texts go.
    """
    needed = ("text", "lang")
    return widened(judge_quality(narrowed(docs, *needed)).where("kept"), docs, *needed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that has 80 percent of its five-word shingles in common.

    Documents without words are in no group and stay. Of rows that repeat an id and a text, one
    stays.
    """
    needed = ("doc_id", "text")
    judged = find_duplicates(narrowed(docs, *needed), size=5, percent=80)
    return widened(judged.where("kept").dropDuplicates(["doc_id", "set_id"]), docs, *needed)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and correct the length of texts that had some."""
    needed = ("text", "n_chars")
    masked = scan_secrets(narrowed(docs, *needed), vocabulary_path("byte_bpe_50k.tiktoken"),
                          mark=SECRET_MARK)
    length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    masked = masked.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return widened(masked, docs, *needed)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    needed = ("doc_id", "text", "source")
    return widened(repeat_by_mix(narrowed(docs, *needed)), docs, *needed)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text as packed 32-bit integers, and how many there are."""
    encoded = encode_texts(docs, vocabulary_path("byte_bpe_50k.json"))
    return encoded.drop("text").withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
