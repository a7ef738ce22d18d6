"""Every operator on documents over odd rows and over an empty table: rows and columns stay."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlark.llm import (byte_pairs, language_model, mixing, near_duplicates, quality,
                            secret_scan, token_counts, toxicity)
from tests.llm.rows import CLASHING, documents, odd_documents, vocabulary


def score_toxicity(docs):
    labels = docs.where("doc_id is not null").select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    field = toxicity.fit_on_labels(docs.select("doc_id", "text"), labels, F.lit(True))
    return toxicity.score_toxicity(docs, field)


OPERATORS = {
    "duplicates": lambda docs: near_duplicates.find_duplicates(docs),
    "bytes": lambda docs: byte_pairs.encode_texts(docs, vocabulary("byte_bpe_50k.json")),
    "secrets": lambda docs: secret_scan.scan_secrets(docs, vocabulary("byte_bpe_50k.tiktoken")),
    "quality": lambda docs: quality.judge_quality(docs),
    "toxicity": score_toxicity,
    "language": lambda docs: language_model.score_texts(docs, F.lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_stay(spark, name):
    docs = odd_documents(spark)
    result = OPERATORS[name](docs)
    kept = [c for c in CLASHING if c in result.columns and c not in ("kept",)]
    assert set(kept) == set(CLASHING) - {"kept"}
    rows = result.collect()
    assert len(rows) == 10
    assert all(row[c] == "mine" for row in rows if row.doc_id for c in kept)
    assert sum(row.text is None for row in rows) == 2
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_counts_and_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    path = vocabulary("byte_bpe_50k.tiktoken")
    counts = {r.n_tokens: r.documents for r in token_counts.length_histogram(docs, path).collect()}
    assert sum(counts.values()) == 10 and counts[0] == 3
    assert token_counts.limit_totals(token_counts.length_histogram(docs.limit(0), path)).count() == 0
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == 10 and all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_stages_keep_the_columns_of_documents(spark):
    rng = random.Random(14)
    words = ["".join(rng.choices(["lo", "ra", "mi", "ten", "sa"], k=3)) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    # Names that the operators use inside, and for their results.
    taken = ("owner", "of_set", "mixed_copies", "mixed_id", "kept", "set_id", "secrets", "n_words",
             "component_id", "sketch", "value", "other", "band_of", "source_size", "sort_key")
    docs = documents(spark, [None, "", *prose, prose[0]], clashing=True).selectExpr(
        "*", *(f"'mine' as `{c}`" for c in taken if c not in CLASHING))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns, name
        rows = result.collect()
        assert rows and all(row[c] == "mine" for row in rows for c in (*taken, *CLASHING)), name
        assert stage(spark, docs.limit(0), "").count() == 0, name
    assert "token_ids" in corpus_pipeline.encode_documents(spark, docs, "").columns
