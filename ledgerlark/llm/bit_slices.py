"""Exact top-k search by integer inner product over a bit-sliced index.

Components are quantised to whole numbers. The index keeps them by bit: one bitmap for each bit of
each component, with a place for every row of a block. A query adds up the bitmaps that its own bits
select, with carries, so that 64 rows are scored by each machine operation and the sum is again a
number in bit slices. The best rows are read from its most significant slice downward, and rows
that are still equal at the last slice are told apart by id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm.storage import stored, table

#: Rows of an index block. A block of 64 components of 9 bits takes 1.2 MB.
BLOCK = 1 << 14


def quantise(vectors: list[list[float]], scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component. A shorter vector goes on with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    out = np.floor(out * scale)
    if (np.abs(out) >= 2.0 ** 63).any():
        raise OverflowError("a quantised component does not fit 64 bits")
    return out.astype(np.int64)


def _pack(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of the last axis, in words of 64 rows."""
    words = -(-bits.shape[-1] // 64)
    padded = np.zeros((*bits.shape[:-1], 64 * words), dtype=bool)
    padded[..., :bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _places(bitmap: np.ndarray, most: int | None = None) -> np.ndarray:
    """Positions of the first ``most`` set bits."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))[:most]


@dataclass
class SlicedBlock:
    """Rows in order of id; component ``c`` of a row is ``low[c]`` plus its bits in ``slices[c]``."""

    ids: np.ndarray
    low: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> SlicedBlock:
        """Index rows that are sorted by id."""
        low = values.min(axis=0)
        above = values.astype(np.uint64) - low.astype(np.uint64)
        depth = int(above.max()).bit_length() if above.size else 0
        slices = np.zeros((values.shape[1], depth, -(-len(ids) // 64)), dtype=np.uint64)
        for bit in range(depth):
            slices[:, bit] = _pack((above >> np.uint64(bit) & np.uint64(1)).astype(bool).T)
        return cls(ids, low, slices)

    def total(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The inner product of every row with ``query``: bit slices, and a constant to add.

        A negative factor counts what its component lacks to the highest value, so that only sums
        of positive numbers are formed.
        """
        width = min(len(query), len(self.low))
        depth = self.slices.shape[1]
        factors = [int(x) for x in query[:width]]
        fixed = sum(f * (int(low) + (((1 << depth) - 1) if f < 0 else 0))
                    for f, low in zip(factors, self.low))
        size = np.array([abs(f) for f in factors], dtype=np.uint64)
        below = np.array([f < 0 for f in factors], dtype=bool)
        columns: list[list[np.ndarray]] = []
        for shift in range(int(size.max()).bit_length() if width else 0):
            chosen = (size >> np.uint64(shift) & np.uint64(1)).astype(bool)
            for bit in range(depth):
                while len(columns) <= shift + bit:
                    columns.append([])
                columns[shift + bit] += [self.slices[:width][chosen & ~below, bit],
                                         ~self.slices[:width][chosen & below, bit]]
        return self._add(columns), fixed

    def _add(self, columns: list[list[np.ndarray]]) -> list[np.ndarray]:
        """Add bitmaps of equal weight three at a time: a sum stays, a carry moves one column up."""
        total = []
        place = 0
        while place < len(columns):
            stack = np.concatenate(columns[place]) if columns[place] else self.slices[:0, 0]
            carries = []
            while len(stack) > 1:
                third = max(len(stack) // 3, 1)
                a, b = stack[:third], stack[third:2 * third]
                either = a ^ b
                if len(stack) == 2:
                    carries.append(a & b)
                    stack = either
                else:
                    c = stack[2 * third:3 * third]
                    carries.append((a & b) | (c & either))
                    stack = np.concatenate([either ^ c, stack[3 * third:]])
            if carries:
                if place + 1 == len(columns):
                    columns.append([])
                columns[place + 1] += carries
            total.append(stack[0] if len(stack) else np.zeros(self.slices.shape[2], np.uint64))
            place += 1
        return total

    def best(self, query: np.ndarray, own: int, most: int) -> list[tuple[int, int]]:
        """Up to ``most`` pairs of score and id: highest scores, then smallest ids, without ``own``."""
        total, fixed = self.total(query)
        open_rows = _pack(self.ids != own)
        sure = np.zeros_like(open_rows)
        for slice_ in reversed(total):
            high = open_rows & slice_
            reached = int(np.bitwise_count(sure | high).sum())
            if reached >= most:
                open_rows = high
            else:
                sure |= high
                open_rows = open_rows & ~slice_
        chosen = _places(sure)
        chosen = np.concatenate([chosen, _places(open_rows, most - len(chosen))])
        found = []
        for row in chosen.tolist():
            bits = [int(s[row >> 6]) >> (row & 63) & 1 for s in total]
            found.append((fixed + sum(bit << place for place, bit in enumerate(bits)), int(self.ids[row])))
        return found


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part."""
    numbers = vectors.select(F.col(key).cast("long").alias("id"),
                             F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return numbers.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                scale: int = 256) -> DataFrame:
    """One row per block of the bit-sliced index: ``block``, ``ids``, ``low``, ``slices``.

    Every row with an id and a vector of finite numbers is in it, zero vectors too; rows that repeat
    an id and its vector count once. The table is written to shared storage and can answer any
    number of query sets. Without usable rows it is empty.
    """
    fit = _usable(vectors, key, vector)
    blocks = max(1, -(-fit.count() // BLOCK))
    dealt = fit.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"))

    def pack(now: int, ids: list[int], held: list[list[float]]) -> pa.RecordBatch:
        made = SlicedBlock.build(np.array(ids, dtype=np.int64), quantise(held, scale))
        return pa.RecordBatch.from_pydict({
            "block": pa.array([now], pa.int32()), "ids": [made.ids.tobytes()],
            "low": [made.low.tobytes()], "slices": [made.slices.tobytes()]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, held = None, [], []
        for batch in batches:
            for name, values, block in zip(*(c.to_pylist() for c in batch.columns)):
                if block != now and ids:
                    yield pack(now, ids, held)
                    ids, held = [], []
                if not ids or name != ids[-1] or values != held[-1]:
                    ids.append(name)
                    held.append(values)
                now = block
        if ids:
            yield pack(now, ids, held)

    packed = dealt.repartitionById(blocks, "block").sortWithinPartitions(
        "block", "id", "vector").mapInArrow(run, "block int, ids binary, low binary, slices binary")
    return stored(vectors.sparkSession, packed, "bit-slices")


def search_index(index: DataFrame, queries: DataFrame, most: int = 5, key: str = "vec_id",
                 vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``most`` rows of highest integer inner product for each query, its own id excluded.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and
    with fewer candidates all are returned. Queries without a usable vector get no rows. Of queries
    that share an id, the one with the smallest vector is asked; rows that share an id but not a
    vector are candidates of their own. Of vectors of unequal length the shorter counts as going on
    with zeros. A component or score beyond 64 bits is an overflow error. Every query is sent to
    every block once, so a task holds one block and a batch of queries.
    """
    asked = _usable(queries, key, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = 1 + (index.agg(F.max("block")).first()[0] or 0)
    empty = "cast(null as binary)"
    sent = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).selectExpr(
        "block", "id", "vector", f"{empty} ids", f"{empty} low", f"{empty} slices")
    held = index.selectExpr("block", "cast(null as long) id", "cast(null as array<double>) vector",
                            "ids", "low", "slices")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = block = None
        for batch in batches:
            names, numbers = batch.column("id").to_pylist(), batch.column("block").to_pylist()
            vectors = batch.column("vector")
            found = []
            for row, name in enumerate(names):
                if name is None:
                    ids, low, slices = (np.frombuffer(batch.column(c)[row].as_buffer(), kind) for c, kind
                                        in (("ids", "i8"), ("low", "i8"), ("slices", "u8")))
                    words = -(-len(ids) // 64)
                    depth = len(slices) // max(len(low) * words, 1)
                    now, block = numbers[row], SlicedBlock(
                        ids, low, slices.reshape(len(low), depth, words))
                elif numbers[row] == now:
                    query = quantise([vectors[row].as_py()], scale)[0]
                    found += [(name, other, score) for score, other in block.best(query, name, most)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                names=["query_id", "vec_id", "score"])

    found = held.unionByName(sent).repartitionById(blocks, "block").sortWithinPartitions(
        "block", F.col("id").asc_nulls_first()).mapInArrow(
        run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score")


def embedding_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 embeddings of highest integer inner product with every fiftieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return search_index(build_index(vectors), vectors.where("vec_id % 50 = 0"))
