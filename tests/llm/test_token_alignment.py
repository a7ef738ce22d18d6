"""Token alignment against a byte-by-byte comparison. Texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlark.llm import token_alignment, token_counts
from tests.llm.rows import CLASHING, documents, odd_documents, vocabulary

RANKS, MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def align(docs):
    return token_alignment.align_tokenizers(docs, vocabulary(RANKS), vocabulary(MODEL))


def brute_force(texts):
    """Token ids of the libraries, compared by the bytes they spell."""
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary(MODEL))
    with open(vocabulary(RANKS), "rb") as file:
        a_tokens = token_counts.token_bytes(file.read())
    linked, rows = Counter(), []
    for text in texts:
        row = ["", 0, 0, []]
        if text:
            a = library.encode(" " + text, add_special_tokens=False).ids
            b = pieces.encode(text)
            spelt = [[a_tokens[i] for i in a],
                     [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in ((i, pieces.id_to_piece(i)) for i in b)]]
            if b"".join(spelt[0]) == b"".join(spelt[1]) == (" " + text).encode():
                groups, links, ends = [[[], []]], [], [0, 0]
                left = [list(zip(a, spelt[0])), list(zip(b, spelt[1]))]
                while left[0] or left[1]:
                    side = 0 if ends[0] <= ends[1] and left[0] else 1
                    token, content = left[side].pop(0)
                    ends[side] += len(content)
                    groups[-1][side].append(token)
                    if ends[0] == ends[1]:
                        links.append((groups[-1][0][-1], groups[-1][1][-1]))
                        groups.append([[], []])
                row = [";".join("|".join(",".join(map(str, s)) for s in g) for g in groups[:-1]),
                       len(a), len(b), links]
                linked.update(links)
        rows.append(row)
    best = {b: max(n for (_, other), n in linked.items() if other == b) for _, b in linked}
    return [(n_a, n_b, groups, len(links), len(links), sum(linked[x] == best[x[1]] for x in links),
             sum(linked[x] for x in links)) for groups, n_a, n_b, links in rows]


def test_alignment_matches_brute_force(spark):
    rng = random.Random(31)
    signs = ["the ", "boat", " harbour", "é", "日本", "\n", "  ", "\U0001f600", "<|endoftext|>", "<s>",
             "1234", "isn't", "\t", "ing", "▁", "\x00", "<0x41>", "ﬁ"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(150)] + [None, "", " "]
    rows = sorted(align(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    names = ["n_a", "n_b", "groups", "n_groups", "n_links", "n_best", "count_sum"]
    expected = brute_force(texts)
    assert [tuple(row[name] for name in names) for row in rows] == expected
    assert sum(row[0] > 0 for row in expected) > 40 and sum(row[0] == 0 for row in expected) > 3


@pytest.mark.parametrize("count", [0, 1, 2, 9, 40, 5000])
def test_hash_is_perfect_and_minimal(count):
    rng = np.random.default_rng(count)
    keys = np.unique(rng.integers(0, 1 << 48, count))
    made = token_alignment.PerfectHash.build(keys)
    assert sorted(made.places(keys)) == list(range(len(keys)))
    assert (made.places(np.setdiff1d(rng.integers(0, 1 << 48, 100), keys)) == -1).all()


def test_odd_documents_keep_their_columns(spark):
    docs = odd_documents(spark).selectExpr("*", "'mine' a_ids", "'mine' row", "'mine' _")
    rows = align(docs).collect()
    assert len(rows) == 10
    assert all(row[c] == "mine" for row in rows for c in (*CLASHING, "a_ids", "row", "_") if row.doc_id)
    assert sum(row.n_a == 0 and row.groups == "" for row in rows) >= 3
    assert align(docs.limit(0)).count() == 0


def test_long_white_space_is_encoded_exactly(monkeypatch):
    """Texts with long white space equal the library, and no length overflows its stack."""
    with open(vocabulary(RANKS), "rb") as file:
        ranks = file.read()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rng = random.Random(32)
    mixed = "".join(rng.choices(" \n\t\r \x1c\x85", k=60_000))
    texts = [space + after for space in (" " * 60_000, "\n" * 60_000, mixed) for after in (
        "", "x", "\n1", " é" + " " * 55_000)]
    encode = token_counts.text_encoder(ranks)
    for text in texts:
        for before in ("", "a", "a. "):
            assert encode(before + text) == library.encode(before + text, add_special_tokens=False).ids
    for space in (" ", "\n", " \n"):
        assert len(encode("a" + space * (5_000_000 // len(space)) + "b")) > 1000
