"""Byte-pair encoding and decoding of whole texts with a public byte-level vocabulary.

A text is split into pieces, and each piece is merged on its own. A segment tree over the ranks
of a piece's adjacent pairs keeps the next merge at its root: the lowest rank, the leftmost of
equals. A merge changes three leaves, so it costs a logarithmic number of steps however long the
piece is. Pieces of similar length share numpy arrays and merge side by side.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.storage import extended, table, vocabulary_path
from ledgerlark.llm.token_counts import SPLIT_PATTERN

#: Pieces whose ids a Python worker remembers; it then starts anew. About 200 bytes each, since longer
#: pieces are forgotten once their texts are encoded.
PIECES_KEPT = 150_000
LONGEST_KEPT = 32
#: Characters of text whose unknown pieces are merged together.
CHARS_TOGETHER = 1 << 18
#: Cells of the tree arrays that merge side by side.
CELLS_TOGETHER = 1 << 18
#: Bytes from which a piece merges alone, in plain Python, which is then faster than arrays.
LONG_PIECE = 2048

_NO_PAIR = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder of one vocabulary file in the tokenizers format."""

    def __init__(self, file: bytes):
        content = json.loads(file)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for token, number in ids.items():
            self.token_bytes[number] = bytes(letters[c] for c in token)
            if len(token) == 1:
                self.byte_ids[letters[token]] = number
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.between = regex.compile(r"(?<=\S) (?=\S)")
        self.specials = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; a negative id or an unknown pair has none."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], _NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        """Ids of pieces of at most ``width`` bytes (a power of two), as packed integers."""
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=count)
        # One more column than the longest piece: it stands for "no neighbour" and stays -1.
        tokens = np.full((count, width + 1), -1, dtype=np.int64)
        tokens[:, :width][np.arange(width) < lengths[:, None]] = self.byte_ids[
            np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2), (count, 1))
        after[:, width] = width
        before = np.tile(np.arange(-1, width), (count, 1))

        def keys(ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
            return np.where(ranks == _NO_PAIR, _NO_PAIR, ranks * width + places)

        tree = np.full((count, 2 * width), _NO_PAIR, dtype=np.int64)
        tree[:, width:] = keys(self._pair_ranks(tokens[:, :-1], tokens[:, 1:]), np.arange(width))
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level:2 * level:2],
                                             tree[:, level + 1:2 * level:2])
            level = half
        rows = np.arange(count)
        while True:
            rows = rows[tree[rows, 1] != _NO_PAIR]
            if not len(rows):
                break
            root = tree[rows, 1]
            left, rank = root % width, root // width
            right = after[rows, left]
            beyond, previous = after[rows, right], before[rows, left]
            tokens[rows, left] = self.merged[rank]
            tokens[rows, right] = -1
            after[rows, left] = beyond
            before[rows, beyond] = left
            # Without a previous token, the left leaf is written twice with one value.
            first = np.where(previous >= 0, previous, left)
            second = np.where(previous >= 0, left, beyond)
            leaves = np.stack([right, left, first])
            tree[rows, width + right] = _NO_PAIR
            for place, mate in ((left, beyond), (first, second)):
                tree[rows, width + place] = keys(
                    self._pair_ranks(tokens[rows, place], tokens[rows, mate]), place)
            nodes = leaves + width
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        kept = tokens[:, :width] >= 0
        packed = tokens[:, :width][kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        start = 0
        for end in ends:
            yield packed[start:end]
            start = end

    def _merge_long(self, piece: bytes) -> bytes:
        """Ids of one long piece, by the same tree in plain lists."""
        size = 1 << (len(piece) - 1).bit_length()
        ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        merged = self.merged.tolist()
        tokens = [*self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist(), -1]
        end = len(piece)
        after, before = list(range(1, end + 2)), list(range(-1, end))
        tree = [_NO_PAIR] * (2 * size)

        def key(place: int) -> int:
            mate = after[place]
            rank = ranks.get(tokens[place] << 32 | tokens[mate]) if mate < end else None
            return _NO_PAIR if rank is None else rank * size + place

        tree[size:size + end] = map(key, range(end))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], size)
            right = after[left]
            tokens[left], tokens[right] = merged[rank], -1
            after[left] = after[right]
            before[after[left]] = left
            for place in {right, left, max(before[left], 0)}:
                node = size + place
                tree[node] = key(place) if tokens[place] >= 0 else _NO_PAIR
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([t for t in tokens if t >= 0], dtype="<u4").tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        """Merge pieces that are not known yet, those of similar length together."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            size = len(piece.encode())
            if size > LONG_PIECE:
                self.known[piece] = self._merge_long(piece.encode())
                continue
            by_width.setdefault(max(4, 1 << (size - 1).bit_length()), []).append(piece)
        for width, group in by_width.items():
            step = max(1, CELLS_TOGETHER // width)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                self.known.update(zip(part, self._merge([p.encode() for p in part], width)))

    def _parts(self, text: str) -> Iterator[str]:
        """Cut a long text at single spaces between words, where a piece always begins."""
        start = 0
        while len(text) - start > CHARS_TOGETHER:
            cut = self.between.search(text, start + CHARS_TOGETHER)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        """Encode texts without special tokens."""
        split = [self.pieces.findall(text) for text in texts]
        if len(self.known) > PIECES_KEPT:
            self.known.clear()
        new = {p for pieces in split for p in pieces if p not in self.known}
        self._learn(new)
        for pieces in split:
            yield b"".join(map(self.known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del self.known[piece]

    def _encode_sections(self, text: str) -> Iterator[bytes]:
        """Ids of a text that is long or holds special tokens, part by part."""
        for section in self.specials.split(text) if self.specials else [text]:
            if section in self.special:
                yield self.special[section].to_bytes(4, "little")
            else:
                for part in self._parts(section):
                    yield from self._encode_together([part])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            apart = len(text) > CHARS_TOGETHER or (
                self.specials is not None and self.specials.search(text) is not None)
            if apart or size > CHARS_TOGETHER:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
            if apart:
                yield b"".join(self._encode_sections(text))
            else:
                waiting.append(text)
                size += len(text)
        yield from self._encode_together(waiting)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are not valid UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(file: bytes) -> BytePairs:
    """The encoder of a vocabulary file, built once per Python worker."""
    return BytePairs(file)


def _map_column(df: DataFrame, path: str, source: str, target: str, kind: str, convert) -> DataFrame:
    """Add ``target``, made from the ``source`` column batch by batch.

    The vocabulary file has a few MB, whatever the corpus; the driver reads and broadcasts it.
    """
    with open(path, "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())
    df = df.drop(target)
    schema = extended(df, **{target: kind})
    place = df.columns.index(source)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(shared.value)
        for batch in batches:
            made = convert(pairs, batch.column(place))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=schema.names)

    return df.mapInArrow(run, schema)


def encode_texts(df: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the ids of each whole text, packed as little-endian unsigned 32-bit integers.

    Strings of special tokens in a text become their ids. A null or empty text has no ids (an
    empty value). Rows, their order within a partition and all other columns stay; an existing
    ``ids`` column is replaced. An empty table stays empty.
    """
    return _map_column(df, path, text, ids, "binary", lambda pairs, column: pa.array(
        pairs.encode(value.as_py() or "" for value in column), pa.binary()))


def decode_texts(df: DataFrame, path: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Add the text of packed ids, special tokens included. Null ids read as none."""
    return _map_column(df, path, ids, text, "string", lambda pairs, column: pa.array(
        (pairs.decode(value.as_py() or b"") for value in column), pa.string()))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    path = vocabulary_path("byte_bpe_50k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, path).drop("text")
    return decode_texts(encoded, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
