"""The jobs over whole tables, each against a plain Python version. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlark.llm import (byte_pairs, language_model, mixing, near_duplicates, quality,
                            secret_scan, token_counts, toxicity, vector_graph, web_archive)
from tests.llm.rows import documents, vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
HEX = "0123456789abcdef"


def words_of(text):
    return WORD.findall(text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def made_up_texts():
    """Prose, near copies, credentials (made up) next to other characters, and odd texts."""
    rng = random.Random(21)
    words = ["".join(rng.choices("abdeilmnorstué", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 130))) for _ in range(60)]
    for text in texts[:25]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = rng.choice(["Other", "#1|", ""])
        texts.append(" ".join(changed))
    texts += [texts[3], texts[3].upper(), "x y z x y z x y z", "one\n\none\ntwo\none", "", None, " \t\n"]
    for _ in range(40):
        parts = [rng.choice(['password: "', "Secret=", "API_KEY = ", "apikey:", "token'=", "AKIA", "", "é"])
                 + "".join(rng.choices(rng.choice([HEX, HEX.upper() + "XYZ", "aB3/+_.=-"]),
                                       k=rng.randint(3, 45))) for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\U0001f600", '"', ";"]).join(parts))
    return texts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a table of documents and one of pages, and the texts by document."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = made_up_texts()
    docs = documents(spark, texts).repartition(5)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id as page_id", "concat('http://p', doc_id % 7, '.example/') as url",
                    "text as html").write.parquet(f"{folder}/pages.parquet")
    return folder, dict(enumerate(texts, start=1))


def by_document(frame, key="doc_id"):
    rows = frame.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_lengths_of_all_documents(spark, tables):
    folder, texts = tables
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    lengths = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts.values()]
    rows = token_counts.token_length_totals(spark, folder).collect()
    assert {r.n_tokens: r.documents for r in rows} == Counter(lengths)
    for row in rows:
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)


def test_near_duplicates_of_all_documents(spark, tables):
    folder, texts = tables
    sets = {}
    for doc, text in texts.items():
        words = words_of(lower(text))
        sets[doc] = ({tuple(words[i:i + 3]) for i in range(len(words) - 2)}
                     or ({tuple(words)} if words else set()))
    root = {doc: doc for doc in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(linked) > 10
    for _ in texts:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    got = by_document(near_duplicates.duplicate_documents(spark, folder))
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in got.items()} == {
        d: (len(sets[d]), root[d], root[d] == d) for d in texts}


def test_mix_of_all_documents(spark, tables):
    folder, texts = tables
    got = by_document(mixing.source_mix(spark, folder))
    size = {doc: len(words_of(text)) for doc, text in texts.items()}
    whole = Counter()
    for doc, n in size.items():
        whole[f"s{doc % 3}"] += n               # the sources of the table's rows
    taken, target = Counter(), {}
    assert got.keys() == texts.keys()
    for doc, row in got.items():
        assert (row["size"], row.source_size) == (size[doc], whole[row.source])
        assert row.taken <= 2 * row["size"]
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in target)


def test_encoding_of_all_documents(spark, tables):
    folder, texts = tables
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = by_document(byte_pairs.encode_and_decode(spark, folder))
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (got[doc].n_tokens, got[doc].ids_sha256, got[doc].decoded_sha256) == (
            len(ids), sha256(b"".join(i.to_bytes(4, "little") for i in ids)), sha256(decoded.encode()))


def test_archive_of_all_pages(spark, tables, monkeypatch):
    monkeypatch.setattr(web_archive, "HELD_BYTES", 3000)     # several batches of records in a task
    folder, texts = tables
    got = by_document(web_archive.archive_and_read(spark, folder), "page_id")
    first = {}
    for page, text in texts.items():
        first.setdefault((text or "").encode(), page)
    assert got.keys() == texts.keys()
    for page, text in texts.items():
        payload = (text or "").encode()
        stored = first[payload] if len(payload) >= 100 else page
        assert tuple(got[page]) == (page, len(payload), sha256(payload),
                                    "response" if stored == page else "revisit",
                                    None if stored == page else stored)


def test_secrets_of_all_documents(spark, tables):
    folder, texts = tables
    assign = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
    got = by_document(secret_scan.document_secrets(spark, folder))
    totals = Counter()
    for doc, text in texts.items():
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        kinds = ("assign", "access", "hex")
        listed = ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        count = Counter(kind for _, kind, _ in spans)
        totals += count
        row = got[doc]
        assert (row.n_assign, row.n_access, row.n_hex) == (count[0], count[1], count[2])
        assert row.base_sha256 == sha256(listed.encode())
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
    assert got.keys() == texts.keys() and min(totals[kind] for kind in range(3)) > 0


def test_quality_of_all_documents(spark, tables):
    folder, texts = tables
    got = by_document(quality.document_quality(spark, folder))
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        words = words_of(text)
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:]))
                    if times[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = got[doc]
        assert (row.n_words, row.n_repeat_words, row.base_failed) == (len(words), len(repeated), failed)
        assert not (failed and row.kept)


def test_language_scores_of_all_documents(spark, tables):
    folder, texts = tables
    held_out = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in texts}
    tokens = {doc: [*words_of(lower(text)), None] for doc, text in texts.items()}
    counts = Counter(t for doc in texts if not held_out[doc] for t in tokens[doc])
    total = sum(counts.values())
    got = by_document(language_model.document_scores(spark, folder))
    assert got.keys() == texts.keys() and 0 < sum(held_out.values()) < len(texts)
    for doc, row in got.items():
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[doc], len(tokens[doc]), sum(t in counts for t in tokens[doc]), total)
        assert row.base_score == pytest.approx(sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[doc]))
        assert row.score < 0


def test_toxicity_of_all_documents(spark, tmp_path):
    rng = random.Random(22)
    plain = ["".join(rng.choices("abcdeghilmnoprstu", k=rng.randint(2, 8))) for _ in range(600)]
    # Made-up insults in every fourth text.
    texts = [" ".join(rng.choices(plain, k=60) + (["zorkface", "blimfer!"] * 2 if i % 4 == 0 else []))
             for i in range(1, 301)]
    docs = documents(spark, [*texts, None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = by_document(toxicity.document_toxicity(spark, str(tmp_path)))
    assert sorted(got) == list(range(1, 302))
    for doc, row in got.items():
        assert row.held_out == (zlib.crc32(str(doc).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    right = [row.predicted == (doc % 4 == 0) for doc, row in got.items() if row.held_out]
    assert sum(right) / len(right) >= 0.95


def test_neighbours_of_every_twentieth_vector(spark, tmp_path):
    vectors = np.random.default_rng(23).normal(size=(400, 8)).astype(np.float32)
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                          "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = {}
    for row in vector_graph.embedding_neighbours(spark, str(tmp_path)).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    assert sorted(found) == list(range(0, 400, 20))
    exact, hits = vectors.astype(float) @ vectors.T.astype(float), 0
    for query, ranks in found.items():
        assert sorted(ranks) == list(range(1, 21))
        order = [ranks[rank] for rank in sorted(ranks)]
        assert order == sorted(order, key=lambda pair: (-pair[1], pair[0]))
        assert [score for _, score in order] == pytest.approx([exact[query, v] for v, _ in order])
        best = [v for v in np.argsort(-exact[query]) if v != query][:20]
        hits += len({v for v, _ in order} & set(best))
    assert hits >= 0.9 * 20 * len(found)
