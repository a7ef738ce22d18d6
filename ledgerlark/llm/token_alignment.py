"""Alignment of two tokenizers over the same texts: which tokens of one stand for which of the other.

Both token sequences spell the same bytes. Where a token of each ends at the same byte, the two are
linked, and these places cut the text into groups. How often each pair of ids is linked is counted
over all texts:

1. The distinct linked pairs get a minimal perfect hash, which gives each its own place in a dense
   vector of counts.
2. Every task counts its links into such a vector, and the vectors are summed in two layers.
3. A second pass aligns the texts again and looks the counts up. A place also holds its pair, which
   tells whether a looked-up pair is the one that was counted.

Linked tokens end with the same bytes, so the shorter one is the end of the longer. A vocabulary of
V tokens of L bytes has at most V * L such ends, which bounds the pairs by the vocabularies (about
600,000 for two of 50,000 and 32,000), whatever the corpus. Hash and counts can be broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.storage import extended, stored, table, vocabulary_path
from ledgerlark.llm.token_counts import text_encoder, token_bytes
from ledgerlark.llm.words import mix

#: Pairs of a bucket of the perfect hash, on average.
BUCKET = 2
#: Sums of the first layer that the second one adds up.
LANES = 64
#: Numbers of a count vector that travel as one row.
SEGMENT = 1 << 10
#: Texts whose results travel together.
TEXTS_TOGETHER = 500

#: Marks a seed of the perfect hash that is a place itself.
_DIRECT = np.uint64(1 << 63)


@dataclass
class PerfectHash:
    """A minimal perfect hash of 64-bit keys: each has its own place below their number.

    A key's bucket names a seed, and key and seed together name the place. Buckets choose their
    seeds in turn, the largest first, until no key falls on a taken place.
    """

    seeds: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Hash distinct keys."""
        count = len(keys)
        made = cls(np.zeros(count // BUCKET + 1, dtype=np.uint64), np.zeros(count, dtype=np.int64))
        buckets = made._buckets(keys)
        order = np.argsort(buckets, kind="stable")
        sizes = np.bincount(buckets, minlength=len(made.seeds))
        starts = np.cumsum(sizes) - sizes
        taken = np.zeros(count, dtype=bool)
        for size in range(int(sizes.max(initial=0)), 0, -1):
            waiting = np.flatnonzero(sizes == size)
            members = keys[order[starts[waiting][:, None] + np.arange(size)]]
            seed = 0
            while len(waiting):
                if size == 1 and seed > 64:
                    # Single keys left over take the free places in turn: seeds beyond the count.
                    free = np.flatnonzero(~taken)
                    made.seeds[waiting] = free.astype(np.uint64) | _DIRECT
                    made.keys[free] = members[:, 0]
                    break
                places = _places(members, np.array([seed], dtype=np.uint64), count)
                ordered = np.sort(places, axis=1)
                fits = ~taken[places].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                # Of buckets that want the same place, the first one gets it.
                claims = np.full(count, len(waiting))
                rows = np.flatnonzero(fits)
                np.minimum.at(claims, places[rows], rows[:, None])
                rows = rows[(claims[places[rows]] == rows[:, None]).all(axis=1)]
                taken[places[rows]] = True
                made.keys[places[rows]] = members[rows]
                made.seeds[waiting[rows]] = seed
                left = np.ones(len(waiting), dtype=bool)
                left[rows] = False
                waiting, members = waiting[left], members[left]
                seed += 1
        return made

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) % np.uint64(len(self.seeds))).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys that were not hashed."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        seeds = self.seeds[self._buckets(keys)]
        places = np.where(seeds >= _DIRECT, (seeds ^ _DIRECT).astype(np.int64),
                          _places(keys, seeds, len(self.keys)))
        places[places >= len(self.keys)] = 0
        return np.where(self.keys[places] == keys, places, -1)


def _places(keys: np.ndarray, seeds: np.ndarray, count: int) -> np.ndarray:
    mixed = mix(mix(keys.view(np.uint64) + np.uint64(1)) + seeds * np.uint64(0x9E3779B97F4A7C15))
    return (mixed % np.uint64(count)).astype(np.int64)


class Vocabularies:
    """Two tokenizers, and the bytes that their tokens stand for."""

    def __init__(self, ranks: bytes, model: bytes):
        self.encode_a = text_encoder(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_tokens = piece_bytes(self.pieces)
        self.a_lengths = np.array([len(t) for t in token_bytes(ranks)])
        self.b_lengths = np.array([len(t) for t in self.b_tokens])
        largest = max(len(self.a_lengths), len(self.b_lengths))
        self.packing = "<u2" if largest <= 1 << 16 else "<u4"
        # A decimal id with each of the signs that may follow it.
        self.decimals = [f"{i}{sign}" for i in range(largest) for sign in SIGNS]

    def encode(self, text: str | None) -> tuple[bytes | None, bytes | None]:
        """Packed ids of a text after a space; none if the tokens do not spell it."""
        if not text:
            return None, None
        # Byte-level tokens always spell the text; pieces leave out or change some characters.
        a, b = self.encode_a(" " + text), self.pieces.encode(text)
        if b"".join(map(self.b_tokens.__getitem__, b)) != (" " + text).encode():
            return None, None
        return np.array(a, self.packing).tobytes(), np.array(b, self.packing).tobytes()

    def align(self, batch: pa.RecordBatch) -> AlignedTexts:
        """Where the tokens of texts end together. Both sides of a text have equal bytes, so the
        texts are aligned as one."""
        ids, texts = [], []
        for column in (batch.column("a_ids"), batch.column("b_ids")):
            column = pc.fill_null(column, b"")
            ids.append(np.frombuffer(b"".join(v.as_buffer() for v in column), self.packing).astype(np.int64))
            texts.append(np.cumsum(pc.binary_length(column).to_numpy()) // np.dtype(self.packing).itemsize)
        ends = self.a_lengths[ids[0]].cumsum(), self.b_lengths[ids[1]].cumsum()
        marks = [np.zeros(int(ends[0][-1]) + 1 if len(ids[0]) else 1, dtype=bool) for _ in ends]
        for mark, some in zip(marks, ends):
            mark[some] = True
        return AlignedTexts(*ids, marks[1][ends[0]], marks[0][ends[1]], *texts)

    def write_groups(self, texts: AlignedTexts) -> Iterator[str]:
        """The ids of every group of each text in order: ``a1,a2|b1;a3|b2,b3``."""
        codes, groups = [], []
        for side, (ids, last) in enumerate(((texts.a, texts.last_a), (texts.b, texts.last_b))):
            codes.append(ids * len(SIGNS) + last * (1 + side))
            groups.append(2 * (np.cumsum(last) - last) + side)
        order = np.argsort(np.concatenate(groups), kind="stable")
        written = list(map(self.decimals.__getitem__, np.concatenate(codes)[order].tolist()))
        start = 0
        for end in (texts.ends_a + texts.ends_b).tolist():
            yield "".join(written[start:end])[:-1]
            start = end


#: What follows an id: another of its group, the other side of the group, or the next group.
SIGNS = ",|;"


@dataclass
class AlignedTexts:
    """Ids of both sides, whether each is the last of its group, and where each text ends in them."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        """The linked ids, each pair as one number."""
        return self.a[self.last_a] << 32 | self.b[self.last_b]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per link over each text."""
        links = np.concatenate([[0], np.cumsum(self.last_a)])[np.concatenate([[0], self.ends_a])]
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[links])


@dataclass
class PairCounts:
    """How often each pair is linked, and whether its B id is linked to no other A id more often."""

    hash: PerfectHash
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, pairs: PerfectHash, counts: np.ndarray) -> PairCounts:
        b = pairs.keys & 0xFFFFFFFF
        highest = np.zeros(int(b.max(initial=0)) + 1, dtype=np.int64)
        np.maximum.at(highest, b, counts)
        return cls(pairs, counts, counts == highest[b])


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model stands for."""
    return [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("\u2581", " ").encode() for i in range(len(pieces))]


@lru_cache(maxsize=2)
def vocabularies(ranks: bytes, model: bytes) -> Vocabularies:
    """Both tokenizers, loaded once per Python worker."""
    return Vocabularies(ranks, model)


def _encoded(docs: DataFrame, text: str, files: Broadcast) -> DataFrame:
    """``row``, all other columns of a document, and its packed ids ``a_ids`` and ``b_ids``."""
    others = [docs[c] for c in docs.columns if c != text]
    row = F.struct(*others) if others else F.lit(0)
    asked = docs.select(row.alias("row"), docs[text].alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(*files.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.slice(at, TEXTS_TOGETHER)
                ids = [both.encode(value.as_py()) for value in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *(pa.array(side, pa.binary()) for side in zip(*ids))],
                    names=["row", "a_ids", "b_ids"])

    return asked.mapInArrow(run, extended(asked.select("row"), a_ids="binary", b_ids="binary"))


def _hash_pairs(encoded: DataFrame, files: Broadcast) -> PerfectHash:
    """A perfect hash of all linked pairs, whose number the vocabularies bound."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(*files.value)
        known = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                found = both.align(batch.slice(at, TEXTS_TOGETHER)).pairs
                known = np.union1d(known, found)
        yield pa.RecordBatch.from_arrays([pa.array(known)], names=["pair"])

    pairs = encoded.select("a_ids", "b_ids").mapInArrow(run, "pair long").distinct()
    return PerfectHash.build(np.sort(pairs.toPandas()["pair"].to_numpy(dtype=np.int64)))


def _count_pairs(encoded: DataFrame, pairs: PerfectHash, files: Broadcast) -> np.ndarray:
    """How often each pair is linked, by its place."""
    shared = encoded.sparkSession.sparkContext.broadcast(pairs)
    schema = "lane int, segment int, counts binary"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, size = vocabularies(*files.value), len(shared.value.keys)
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                found = both.align(batch.slice(at, TEXTS_TOGETHER)).pairs
                counts += np.bincount(shared.value.places(found), minlength=size)
        lane = TaskContext.get().partitionId() % LANES
        starts = range(0, size, SEGMENT)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lane] * len(starts), pa.int32()), pa.array(range(len(starts)), pa.int32()),
             pa.array([counts[at:at + SEGMENT].tobytes() for at in starts], pa.binary())],
            names=["lane", "segment", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer(), np.int64) for part in group["counts"])
        return pa.table({"lane": pa.array([0], pa.int32()), "segment": group["segment"][:1],
                         "counts": pa.array([total.tobytes()], pa.binary())})

    lanes = encoded.select("a_ids", "b_ids").mapInArrow(count, schema).groupBy(
        "lane", "segment").applyInArrow(add, schema)
    total = lanes.groupBy("segment").applyInArrow(add, schema).orderBy("segment").collect()
    return np.frombuffer(b"".join(row.counts for row in total), np.int64)


def align_tokenizers(docs: DataFrame, ranks: str, model: str, text: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every whole text, and count the links between them.

    ``ranks`` is the path of a tiktoken rank file (A), ``model`` that of a sentencepiece model (B);
    both have about 1 MB, whatever the corpus, and the driver reads and broadcasts them. A text
    is encoded after a space, and strings of special tokens in it are plain text.

    In place of the text, each row gets ``n_a`` and ``n_b`` (tokens), ``groups`` (the ids between
    common ends, as ``a1,a2|b1;a3|b2,b3``), ``n_groups``, ``n_links``, ``n_best`` (links whose pair
    is the most frequent of its B id, ties included) and ``count_sum`` (how often the pairs of its
    links are linked in all texts, summed over the links). Own columns of these names are replaced.

    A null or empty text, and one that either tokenizer does not spell byte by byte, has no tokens:
    zeros and empty groups. Repeated rows count each time; an empty table stays empty.
    """
    spark = docs.sparkSession
    contents = []
    for path in (ranks, model):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = spark.sparkContext.broadcast(contents)
    results = {"n_a": "long", "n_b": "long", "groups": "string", "n_groups": "long", "n_links": "long",
               "n_best": "long", "count_sum": "long"}
    encoded = stored(spark, _encoded(docs.drop(*results), text, files), "aligned-tokens")
    pairs = _hash_pairs(encoded, files)
    known = spark.sparkContext.broadcast(PairCounts.of(pairs, _count_pairs(encoded, pairs, files)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, held = vocabularies(*files.value), known.value
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.slice(at, TEXTS_TOGETHER)
                aligned = both.align(part)
                places = held.hash.places(aligned.pairs)
                links = aligned.sums(np.ones(len(places)))
                found = [np.diff(aligned.ends_a, prepend=0), np.diff(aligned.ends_b, prepend=0),
                         list(both.write_groups(aligned)), links, links,
                         aligned.sums(held.best[places]), aligned.sums(held.counts[places])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *map(pa.array, found)],
                    names=["row", *results])

    schema = extended(encoded.select("row"), **results)
    others = ["row.*"] if len(docs.drop(text, *results).columns) else []
    return encoded.mapInArrow(run, schema).select(*others, *results)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece vocabulary align in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aligned = align_tokenizers(docs, vocabulary_path("byte_bpe_50k.tiktoken"),
                               vocabulary_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))
