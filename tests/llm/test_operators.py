"""Operators against brute force, exact round trips and held-out accuracy. Rows are made up."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlark.llm import (byte_pairs, components, language_model, mixing, quality, secret_scan,
                            token_counts, toxicity, vector_graph, web_archive)
from ledgerlark.llm import words as W
from ledgerlark.session import work_folder
from tests.llm.rows import documents, vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = "ab  \n\t'sé日\U0001f600\x1c\x85\xa0 19²!?A|#"


def random_texts(seed, count, longest=80):
    rng = random.Random(seed)
    return ["".join(rng.choices(ODD, k=rng.randint(0, longest))) for _ in range(count)]


# -- words and counts ---------------------------------------------------------------------

def test_words_match_the_pattern_across_slices():
    texts = [*random_texts(1, 300), None, "", "x" * 600_000, " a" * 3000]
    found = []
    for part in W.text_slices(pa.array(texts), slice_bytes=500):
        words = W.find_words(part)
        data = part.data.tobytes()
        for row in range(part.rows):
            found.append([data[a:b].decode() for a, b, r in zip(words.starts, words.ends, words.rows)
                          if r == row])
    assert found == [WORD.findall(text or "") for text in texts]


def test_length_totals_answer_any_limit(spark):
    lengths = [0, 3, 3, 5, 1030, 2500]
    histogram = spark.createDataFrame(list(Counter(lengths).items()), "n_tokens long, documents long")
    totals = token_counts.limit_totals(histogram)
    for row in totals.collect():
        assert row.cut == sum(n > row.n_tokens for n in lengths)
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
    limits = [1, 3, 4, 1024, 9000]
    got = {r.context: (r.cut, r.truncated_tokens)
           for r in token_counts.totals_at(totals, limits).collect()}
    assert got == {c: (sum(n > c for n in lengths), sum(min(n, c) for n in lengths)) for c in limits}
    assert token_counts.length_quantile(totals, 0.5).first()[0] == 3


def test_quality_counts_by_brute_force():
    texts = [*random_texts(2, 400, 30), "a b c a b c", "x\nx\n\n x\nx", None]
    found = []
    for part in W.text_slices(pa.array(texts), slice_bytes=300):
        counts = quality._rule_counts(part)
        found += list(zip(*(counts[name].tolist() for name in quality.COUNTS)))
    for text, got in zip(texts, found):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert got == (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                       len(lines) - len(set(lines)), len(repeated))


def test_trigram_model_is_a_distribution():
    rng = np.random.default_rng(4)
    codes, counts = np.unique(rng.integers(97, 103, (3000, 3)) @ [65536, 256, 1], return_counts=True)
    model = quality.TrigramModel.estimate(codes, counts)
    for context in (97 << 8 | 98, 1 << 8 | 2):          # a context that occurs, and one that does not
        total = np.exp(model.score((context << 8 | np.arange(256)).astype(np.uint32))).sum()
        assert total == pytest.approx(1, abs=1e-6)


def test_trigrams_count_every_occurrence_in_each_language(spark):
    docs = documents(spark, ["abababa", "aba", "ab", None]).unionByName(
        documents(spark, ["abab"], lang="fr")).unionByName(documents(spark, ["aba"], lang=None))
    got = {(r.language, r.code.to_bytes(3, "big")): r.n for r in quality.trigram_counts(docs).collect()}
    assert got == {("en", b"aba"): 4, ("en", b"bab"): 2, ("fr", b"aba"): 1, ("fr", b"bab"): 1,
                   (None, b"aba"): 1}


def plain_perplexities(texts):
    """Log perplexity per word of each text by modified Kneser-Ney trigrams, in plain Python."""
    grams = [[t.encode()[i:i + 3] for i in range(len(t.encode()) - 2)] for t in texts]
    counts = {3: Counter(g for found in grams for g in found)}
    counts[2] = Counter(g[1:] for g in counts[3])
    counts[1] = Counter(g[1:] for g in counts[2])
    discounts = {}
    for size in (2, 3):
        n = [max(sum(c == k for c in counts[size].values()), 1) for k in (1, 2, 3, 4)]
        ratio = n[0] / (n[0] + 2 * n[1])
        discounts[size] = [min(max(k - (k + 1) * ratio * n[k] / n[k - 1], 0.1), k - 0.1)
                           for k in (1, 2, 3)]

    def probability(gram):
        size = len(gram)
        if size == 1:
            return (counts[1][gram] + 1 / 256) / (counts[1].total() + 1)
        beside = [c for g, c in counts[size].items() if g[:-1] == gram[:-1]]
        spare = sum(discounts[size][min(c, 3) - 1] for c in beside)
        own = counts[size][gram] - discounts[size][min(counts[size][gram], 3) - 1]
        return (own + spare * probability(gram[1:])) / sum(beside)

    known = {g: math.log(probability(g)) for g in counts[3]}
    return [-sum(known[g] for g in found) / len(WORD.findall(t)) for t, found in zip(texts, grams)]


def test_perplexity_by_brute_force(spark):
    rng = random.Random(9)
    texts = {lang: [" ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(12))
                    for _ in range(8)] for lang, letters in (("en", "abcd"), ("fr", "bcdé"), (None, "xyz"))}
    for lang, found in texts.items():
        found.append(found[0] + " " + found[0])
    docs = [documents(spark, found, lang=lang) for lang, found in texts.items()]
    docs = docs[0].unionByName(docs[1]).unionByName(docs[2])
    got = {(r.lang, r.text): r.log_perplexity for r in quality.judge_quality(docs).collect()}
    for lang, found in texts.items():
        for text, expected in zip(found, plain_perplexities(found)):
            assert got[lang, text] == pytest.approx(expected)


def test_text_in_another_language_is_rejected(spark):
    rng = random.Random(10)
    # Made-up languages of the same letters: the syllables of one are those of the other reversed.
    syllables = {"en": ["lo", "ra", "mi", "ten", "sa"], "fr": ["ol", "ar", "im", "net", "as"]}
    texts = {lang: [" ".join("".join(rng.choices(parts, k=3)) for _ in range(120)) for _ in range(61)]
             for lang, parts in syllables.items()}
    docs = documents(spark, texts["en"][:60] + texts["fr"][60:]).unionByName(
        documents(spark, texts["fr"][:60], lang="fr"))
    rejected = [(r.lang, r.doc_id) for r in quality.judge_quality(docs).collect() if not r.kept]
    assert rejected == [("en", 61)]


def test_unusual_text_is_rejected_and_prose_kept(spark):
    rng = random.Random(5)
    prose = ["".join(rng.choices(["lo", "ra", "mi", "ten", "sa"], k=3)) for _ in range(300)]
    texts = [" ".join(rng.choices(prose, k=120)) for _ in range(60)]
    noise = " ".join("".join(rng.choices("zqxjkvw", k=7)) for _ in range(120))
    kept = {r.doc_id: r.kept for r in quality.judge_quality(
        documents(spark, [*texts, noise, "too short"])).collect()}
    assert [i for i, ok in kept.items() if not ok] == [61, 62]


def test_marked_up_prose_is_kept_and_symbol_noise_rejected(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices(["lo", "ra", "mi", "ten", "sa"], k=3)) for _ in range(300)]
    texts = [rng.choices(vocabulary, k=150) for _ in range(100)]
    plain = [" ".join(words) for words in texts[:60]]
    marked = [" ".join(f"**{w}**" if i % 8 == 0 else w for i, w in enumerate(words))
              for words in texts[60:92]]
    # Made-up noise: every word ends in symbols.
    noise = [" ".join(w + rng.choice(["###", "$$$", "%%%", "&&&"]) for w in words)
             for words in texts[92:]]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(
        documents(spark, plain + marked + noise)).collect()}
    assert [i for i, ok in kept.items() if not ok] == list(range(93, 101))


# -- encoding -----------------------------------------------------------------------------

def test_byte_pairs_equal_the_tokenizers_library():
    path = vocabulary("byte_bpe_50k.json")
    with open(path, "rb") as file:
        pairs = byte_pairs.BytePairs(file.read())
    library = Tokenizer.from_file(path)
    texts = [*random_texts(6, 500), "", "a<|endoftext|> b<|endoftext|>", "ab" * 3000, " " * 2500 + "x",
             "the quick fox isn't 1234 " * 50_000]
    for text, packed in zip(texts, pairs.encode(texts)):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert pairs.decode(packed) == library.decode(ids, skip_special_tokens=False)
    assert max(map(len, pairs.known)) <= byte_pairs.LONGEST_KEPT


# -- secrets --------------------------------------------------------------------------------

def test_secret_scan_takes_time_in_proportion_to_the_text():
    """A text of many secrets in one string and in many (made up)."""
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        tokens = token_counts.encoding(file.read())
    rng = random.Random(12)
    seconds = []
    for count in (2000, 16_000):
        keys = ["".join(rng.choices("0123456789abcdef", k=34)) for _ in range(count)]
        for between in (" ", "/"):
            found = secret_scan.find_secrets(between.join(keys), tokens)
            assert [(a, b) for a, b, kind in found if kind == "hex"] == [
                (35 * i, 35 * i + 34) for i in range(count)]
        start = time.process_time()
        secret_scan.find_secrets(" ".join(keys), tokens)
        secret_scan.find_secrets("/".join(keys), tokens)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 24 * seconds[0]


def test_secrets_of_each_kind():
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        tokens = token_counts.encoding(file.read())
    # The credentials are made up.
    digest = hashlib.md5(b"file").hexdigest()
    text = (f'é api_key: "zq81mvpw" Token=shortKey AKIAQ7XK2MZP91TTRA md5 {digest.upper()} {digest} '
            "x9Kq2LmZ7pRt4WvB8nYc3Fd run-the-regression-tests-2024 password = ab")
    found = [(kind, text[start:end]) for start, end, kind in secret_scan.find_secrets(text, tokens)]
    assert found == [("assign", 'api_key: "zq81mvpw'), ("access", "AKIAQ7XK2MZP91TTRA"),
                     ("hex", digest), ("random", "x9Kq2LmZ7pRt4WvB8nYc3Fd")]
    spans = secret_scan.find_secrets(text, tokens)
    assert "zq81mvpw" not in secret_scan.redact(text, spans, "*")
    assert secret_scan.redact("abcdef", [(0, 4, ""), (2, 5, "")], "*") == "*f"


def test_random_strings_joined_to_words():
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        tokens = token_counts.encoding(file.read())
    rng = random.Random(9)
    for before in ("connection/credentials=", "example.com/download/reports/"):
        for _ in range(100):
            # A made-up key.
            key = "7k" + "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=22))
            text = f"see {before}{key}/index.html"
            assert key not in secret_scan.redact(text, secret_scan.find_secrets(text, tokens), "*")
    identifiers = ("example.com/items/v1/550E8400-E29B-41D4-A716-446655440000/download "
                   "reports/archive/2024-01-15/monthly-summary-final.html")
    assert secret_scan.find_secrets(identifiers, tokens) == []


# -- mixing ---------------------------------------------------------------------------------

def test_targets_by_filling_up_step_by_step(spark):
    sizes = {"a": 10, "b": 500, "B": 90, None: 40, "é": 0, "z": 300}
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:                                # reshare what the full sources cannot take
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    assert got == pytest.approx(full | share)


def test_mix_comes_near_its_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE", 20)   # several ranges of keys even for few documents
    rng = random.Random(7)
    docs = documents(spark, ["w " * rng.randint(0, 60) for _ in range(600)]).withColumn(
        "source", F.when(F.col("doc_id") % 3 > 0, F.lit("big")).otherwise(F.col("source")))
    rows = mixing.mix_sources(docs).collect()
    taken, target = Counter(), {}
    for row in rows:
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken in (0, row["size"], 2 * row["size"])
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_light_documents_spread_evenly_over_ranges(spark):
    rng = np.random.default_rng(11)
    weights = np.repeat([0.05, 1.0], [9000, 1000])
    keys = spark.createDataFrame(pa.table({"key": rng.exponential(1 / weights)}))
    counts = F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(n).alias("n"))
                       for w, n in ((0.05, 9000), (1.0, 1000))])
    ranges = keys.groupBy(F.floor(mixing.expected_before(F.col("key"), counts) / 1000)).count()
    sizes = [row["count"] for row in ranges.collect()]
    assert len(sizes) == 10 and max(sizes) < 1150


# -- language model -------------------------------------------------------------------------

def test_base_scores_are_exact_and_the_model_prefers_known_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 3)      # most words take the joined path
    texts = ["The cat sat on the mat", "the dog sat on the cat", "a mat", None, "",
             "The cat sat on the mat", "mat the on sat cat the"]
    training = [WORD.findall((t or "").lower()) + [None] for t in texts[:5]]
    counts = Counter(word for words in training for word in words)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in language_model.score_texts(
        documents(spark, texts), F.col("doc_id") <= 5).collect()}
    for i, text in enumerate(texts, start=1):
        words = WORD.findall((text or "").lower()) + [None]
        exact = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert rows[i].base_score == pytest.approx(exact)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in counts for w in words))
        assert rows[i].train_tokens == total
    assert rows[6].score > rows[7].score                        # the same words in another order


def test_filter_keeps_every_gram_of_a_crowded_block(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_BYTES", 40_000)      # several groups to ask
    crowded = (5 << 52) + np.arange(60_000)
    others = np.arange(6, 12) << 52
    grams = np.concatenate([crowded, others])
    counts = spark.createDataFrame(pa.table({"gram": grams, "n": np.where(grams % 2, 1, 3)}))
    found = language_model.build_filter(counts)
    assert len(found.groups) > 2
    assert (found.counts(grams.astype(np.uint64)) >= np.where(grams % 2, 1, 2.5)).all()
    assert (found.counts((crowded + 100_000).astype(np.uint64)) > 0).mean() < 0.05


# -- toxicity -------------------------------------------------------------------------------

def test_marginals_match_all_labellings():
    rng = np.random.default_rng(8)
    field = toxicity.ToxicField(rng.normal(size=toxicity.BUCKETS), -0.3,
                                np.array([[0.8, 0.2], [0.4, 0.6]]), np.array([0.7, 0.3]), np.zeros(3))
    words, rows = rng.integers(0, 50, (24, 2)), np.repeat([0, 2, 3, 7], [5, 1, 8, 10])
    got = field.marginals(words, rows)
    for row in np.unique(rows):
        places = np.flatnonzero(rows == row)
        weight = np.exp(field.bias + field.weights[words[places]].sum(axis=1))
        total, toxic = 0.0, np.zeros(len(places))
        for code in range(2 ** len(places)):
            states = [(code >> k) & 1 for k in range(len(places))]
            value = field.start[states[0]]
            for k, state in enumerate(states):
                value *= (field.moves[states[k - 1], state] if k else 1) * (weight[k] if state else 1)
            total += value
            toxic += value * np.array(states)
        assert got[places] == pytest.approx(toxic / total)


def test_toxic_documents_are_found_in_held_out_rows(spark):
    rng = random.Random(9)
    plain = ["".join(rng.choices("abcdeghilmnoprstu", k=rng.randint(2, 8))) for _ in range(900)]
    texts = []
    for i in range(400):                       # every fourth text has some of three made-up insults
        words = rng.choices(plain, k=rng.randint(40, 150))
        if i % 4 == 0:
            for _ in range(5):
                words[rng.randrange(len(words))] = rng.choice(["zorkface", "Blimfer!", "quopsy"])
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 1).cast("int").alias("toxic"))
    field = toxicity.fit_on_labels(docs, labels, F.col("doc_id") <= 250)
    rows = toxicity.score_toxicity(docs, field).where("doc_id > 250").collect()
    right = [(r.toxicity >= 0.7) == (r.doc_id % 4 == 1) for r in rows]
    assert sum(right) / len(right) >= 0.95
    spans = {r.text[s.start:s.end] for r in rows for s in r.toxic_spans if r.doc_id % 4 == 1}
    assert {"zorkface", "Blimfer", "quopsy"} <= spans


# -- neighbours -----------------------------------------------------------------------------

def test_neighbours_reach_nine_tenths_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 300)
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, (900, 1))
    vectors[700:] = vectors[3]                                   # one vector held by many rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(901, None), (902, [0.0] * 12), (903, [None] + [1.0] * 11), (904, [float("nan")] * 12),
           (905, [float("inf")] * 12), (906, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = frame.where("vec_id % 50 = 0 or vec_id > 900")
    found = {}
    for r in vector_graph.nearest_vectors(frame, asked, most=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 900, 50))
    hits = []
    for query, got in found.items():
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(900) if i != query), key=lambda i: (-round(scores[i], 9), i))[:10]
        hits.append(len({i for i, _ in got} & set(best)) / 10)
        assert [s for _, s in got] == pytest.approx([scores[i] for i, _ in got])
    assert np.mean(hits) >= 0.9
    assert vector_graph.nearest_vectors(frame.limit(0), asked).count() == 0


def test_queries_of_another_length_than_the_table_take_no_part(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 6)],
                                    "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(7, [1.0]), (8, [2.0]), (9, [1.0, 0.0])], vectors.schema)
    found = vector_graph.nearest_vectors(vectors, asked, most=2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(9, 1, 5, 5.0), (9, 2, 4, 4.0)]


# -- archives -------------------------------------------------------------------------------

def test_pages_come_back_from_their_archives(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)           # several blocks for few captures
    same, other = "<p>é</p>" * 30, "<b>" + "x" * 200
    htmls = [same, "short", "short", None, same, other, "", same] + [f"<i>{i}</i>" * 40 for i in range(20)]
    urls = ["http://a.example/x?q=1", None, "not a url [", "HTTPS://WWW.b.example:99/ä b"]
    pages = spark.createDataFrame([(i, urls[i % 4], html) for i, html in enumerate(htmls, start=10)],
                                  "page_id long, url string, html string").repartition(4)
    folder = work_folder(spark, "archive-test")
    index = web_archive.write_index(web_archive.write_archives(pages, folder), folder)
    rows = {r.page_id: r for r in web_archive.fetch_pages(pages, index).collect()}
    assert sorted(rows) == list(range(10, 10 + len(htmls)))
    for page, html in enumerate(htmls, start=10):
        payload = (html or "").encode()
        assert rows[page].payload_bytes == len(payload)
        assert rows[page].payload_digest == hashlib.sha256(payload).hexdigest()
        revisit = html == same and page != 10
        assert (rows[page].record_type, rows[page].refers_to) == (
            ("revisit", 10) if revisit else ("response", None))
        assert revisit or rows[page].payload == payload
    assert web_archive.fetch_pages(pages, []).count() == 0


def test_url_keys_group_sites():
    assert web_archive.url_key("https://www.News.example.com/A?b=1") == "com,example,news)/a?b=1"


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 49)]
    got = {r.node: r.root for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 140)}, 49: 49, 50: 49}
