"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Only whole documents are labelled, so tokens get their labels first: in toxic documents, those with
a word or word stem that occurs in clearly more toxic than clean documents. The field then learns
how strongly each word, each stem, and the state of the neighbour speak for a toxic token; stems
carry over to forms that training never saw. Forward-backward marginals give
every token a probability; their sum and their share of a text make the document's score, and the
tokens that are more likely toxic than not are the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm import words as W
from ledgerlark.llm.storage import extended, table

#: Labelled documents of each class that the field is fitted to, drawn by a hash of their id.
TRAINING_DOCUMENTS = 1000
#: A toxic feature is this much more usual in toxic documents, and occurs in this share of them.
ODDS = 8.0
LEAST_SHARE = 0.02
#: Feature weights; features share them by hash. A token's features are its word, and the word's
#: first bytes in these lengths.
BUCKETS = 1 << 20
STEMS = (4, 5, 6)
STEPS = 60
RATE = 0.3
SHRINKAGE = 0.01

#: Bytes between words: all of ASCII but letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _messages(odds: np.ndarray, opens: np.ndarray, moves: np.ndarray,
              start: np.ndarray) -> np.ndarray:
    """Forward messages of two-state chains that follow each other, one column per state.

    ``odds`` is each token's evidence for state 1, and ``opens`` marks where a chain starts. The
    sequence is cut into blocks that advance side by side: once to learn how each block turns any
    incoming message into an outgoing one, and again with the message that really comes in.
    """
    count = len(odds)
    length = max(1, int(count ** 0.5))
    blocks = -(-count // length)
    padded = np.ones(blocks * length)
    padded[:count] = odds
    first = np.zeros(blocks * length, dtype=bool)
    first[:count] = opens
    padded, first = padded.reshape(blocks, length).T, first.reshape(blocks, length).T

    def advance(low: np.ndarray, high: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        both = low + high
        new_low = np.where(first[step], both * start[0], low * moves[0, 0] + high * moves[1, 0])
        new_high = np.where(first[step], both * start[1], low * moves[0, 1] + high * moves[1, 1])
        new_high = new_high * padded[step]
        size = (new_low + new_high).reshape(-1, blocks).sum(axis=0)
        return new_low / size, new_high / size

    low, high = np.repeat([[1.0], [0.0]], blocks, axis=1), np.repeat([[0.0], [1.0]], blocks, axis=1)
    for step in range(length):
        low, high = advance(low, high, step)
    incoming = np.empty((2, blocks))
    state = start
    for block in range(blocks):
        incoming[:, block] = state
        state = np.array([state @ low[:, block], state @ high[:, block]])
        state = state / state.sum()
    out = np.empty((2, length, blocks))
    low, high = incoming
    for step in range(length):
        low, high = advance(low, high, step)
        out[0, step], out[1, step] = low, high
    return out.transpose(2, 1, 0).reshape(-1, 2)[:count]


def _document_features(marginals: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """For each text a constant, its toxic tokens, and their share as if it had 50 more words."""
    total = W.per_row(rows, count, marginals)
    share = total / (W.per_row(rows, count) + 50)
    return np.column_stack([np.ones(count), np.log1p(total), np.log1p(100 * share)])


@dataclass
class ToxicField:
    """Weights of the field, and of the logistic step from marginals to a document's score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    start: np.ndarray
    scoring: np.ndarray

    def _chain(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        odds = np.exp(np.clip(self.bias + self.weights[words].sum(axis=1), -30, 30))
        edge = rows[1:] != rows[:-1]
        opens, closes = np.append(True, edge), np.append(edge, True)
        ahead = _messages(odds, opens, self.moves, self.start)
        back = _messages(odds[::-1], closes[::-1], self.moves.T, np.array([0.5, 0.5]))[::-1]
        return odds, opens, ahead, back

    def marginals(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The probability of each token to be toxic. ``rows`` tells the texts apart."""
        if not len(words):
            return np.zeros(0)
        odds, _, ahead, back = self._chain(words, rows)
        clean, toxic = ahead[:, 0] * back[:, 0], ahead[:, 1] * back[:, 1] / odds
        return toxic / (clean + toxic)

    def score(self, marginals: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """A score from 0 to 1 for each text, from the sum and the share of toxic tokens."""
        features = _document_features(marginals, rows, count)
        return 1 / (1 + np.exp(-np.clip(features @ self.scoring, -30, 30)))


def _features(part: W.TextSlice) -> tuple[W.Words, np.ndarray]:
    """The words of a slice, and a row of feature numbers for each."""
    found = W.find_words(part, fold_case=True, between=BETWEEN)
    hashes = [found.hashes]
    for length in STEMS:
        ends = np.minimum(found.starts + length, found.ends)
        hashes.append(W.mix(W.hash_ranges(part.data, found.starts, ends, W.FOLDED_LETTERS)
                            + np.uint64(length)))
    return found, np.column_stack([h % np.uint64(BUCKETS) for h in hashes]).astype(np.int32)


def _label_tokens(words: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Mark the tokens of toxic documents that have a toxic feature.

    A feature counts once for each document, and only where the word's neighbours are new:
    otherwise copies of one toxic document would make all of its words toxic.
    """
    word = words[:, 0].astype(np.uint64)
    window = W.mix(W.mix(W.mix(np.roll(word, 1)) + word) + np.roll(word, -1))
    _, new = np.unique(window, return_index=True)
    documents = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    marked = np.zeros(len(words), dtype=bool)
    for feature in words.T:
        _, once = np.unique(rows[new] * BUCKETS + feature[new], return_index=True)
        some = new[once]
        bad = toxic[rows[some]]
        in_toxic = np.bincount(feature[some][bad], minlength=BUCKETS)
        in_clean = np.bincount(feature[some][~bad], minlength=BUCKETS)
        likely = (in_toxic / documents[0] > ODDS * (in_clean + 0.5) / documents[1]) & (
            in_toxic >= max(3, LEAST_SHARE * documents[0]))
        marked |= likely[feature]
    return marked & toxic[rows]


def fit_field(texts: pa.Array, toxic: np.ndarray) -> ToxicField:
    """Fit the field to labelled texts by gradient steps on its likelihood."""
    tokens, owners = [], []
    for part in W.text_slices(texts):
        found, words = _features(part)
        tokens.append(words)
        owners.append(found.rows + part.first_row)
    words = np.concatenate([np.zeros((0, 1 + len(STEMS)), dtype=np.int32), *tokens])
    rows = np.concatenate([np.zeros(0, dtype=np.int64), *owners])
    field = ToxicField(np.zeros(BUCKETS), -3.0, np.full((2, 2), 0.5), np.array([0.5, 0.5]), np.zeros(3))
    if not len(words):
        return field
    labels = _label_tokens(words, rows, toxic)
    moves = np.zeros((2, 2))
    inside = rows[1:] == rows[:-1]
    wanted = np.zeros((2, 2))
    np.add.at(wanted, (labels[:-1][inside].astype(int), labels[1:][inside].astype(int)), 1)
    seen = np.bincount(words.ravel(), minlength=BUCKETS)
    for step in range(STEPS):
        odds, opens, ahead, back = field._chain(words, rows)
        toxic_part = ahead[:, 1] * back[:, 1] / odds
        marginal = toxic_part / (toxic_part + ahead[:, 0] * back[:, 0])
        missing = labels - marginal
        # Each weight moves by its mean error, so that rare words learn as fast as usual ones.
        change = np.bincount(words.ravel(), weights=np.repeat(missing, words.shape[1]),
                             minlength=BUCKETS) / (seen + 5)
        field.weights += RATE * (8 * change - SHRINKAGE * field.weights)
        field.bias += RATE * missing.sum() / (labels.sum() + 5)
        pairs = ahead[:-1, :, None] * field.moves * back[1:, None, :]
        pairs = (pairs / pairs.sum(axis=(1, 2), keepdims=True))[inside].sum(axis=0)
        moves += RATE * (wanted - pairs) / (wanted + pairs + 5)
        field.moves = np.exp(moves) / np.exp(moves).sum(axis=1, keepdims=True)
    field.scoring = _fit_scoring(field, words, rows, toxic)
    return field


def _fit_scoring(field: ToxicField, words: np.ndarray, rows: np.ndarray,
                 toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on a document's marginals, by Newton steps."""
    features = _document_features(field.marginals(words, rows), rows, len(toxic))
    scoring = np.zeros(3)
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(features @ scoring, -30, 30)))
        slope = features.T @ (toxic - guess) - 0.1 * scoring
        bend = (features * (guess * (1 - guess))[:, None]).T @ features + 0.1 * np.eye(3)
        scoring = scoring + np.linalg.solve(bend, slope)
    return scoring


def fit_on_labels(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id",
                  text: str = "text") -> ToxicField:
    """Fit the field to a bounded sample of labelled documents.

    ``labels`` holds ``toxic`` (0 or 1) by ``key``; only its rows where ``usable`` holds are read.
    The sample has at most TRAINING_DOCUMENTS of each class, so the driver can hold it.
    """
    drawn = Window.partitionBy("toxic").orderBy(F.xxhash64(key), key)
    sample = labels.where(usable & F.col("toxic").isin(0, 1)).select(
        F.col(key).alias("labelled"), "toxic", F.row_number().over(drawn).alias("place")).where(
        F.col("place") <= TRAINING_DOCUMENTS)
    found = docs.join(F.broadcast(sample), F.col(key) == F.col("labelled")).select(
        F.col(text).alias("text"), "toxic", "labelled").toArrow().sort_by("labelled")
    return fit_field(found["text"].combine_chunks(), found["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, field: ToxicField, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to every row.

    Spans have ``start`` and ``end`` (exclusive) in characters, one for each token that is more
    likely toxic than not. A null or empty text has no tokens and gets the lowest score. Existing
    columns with these names are replaced, the others stay; an empty table stays empty.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    place = docs.columns.index(text)
    schema = extended(docs, toxicity="double", toxic_spans="array<struct<start: int, end: int>>")
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch.column(place)):
                found, words = _features(part)
                marginals = shared.value.marginals(words, found.rows)
                bad = marginals > 0.5
                # Continuation bytes do not start a character.
                characters = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
                rows = found.rows[bad]
                base = characters[part.bounds[rows]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(characters[edge[bad]] - base, pa.int32())
                     for edge in (found.starts, found.ends)], names=["start", "end"])
                ends = np.cumsum(W.per_row(rows, part.rows))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(part.first_row, part.rows).columns,
                     pa.array(shared.value.score(marginals, found.rows, part.rows)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), spans)],
                    names=schema.names)

    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; the labels of every third one are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    field = fit_on_labels(docs, table(spark, folder, "labels"), ~held_out)
    return score_toxicity(docs, field).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_spans")
