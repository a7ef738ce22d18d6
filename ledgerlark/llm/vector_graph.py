"""Approximate nearest neighbours by largest inner product, on robust-pruned graphs.

Vectors are dealt into shards of a fixed size, and each shard gets a directed graph. A greedy
search of the growing graph proposes neighbours for a new vector. Pruning keeps the nearest and
drops those that lie much nearer to a kept neighbour than to the vector, so that edges point in
diverse directions. A query runs a beam search in every shard, and the best of all shards win.

An inner product becomes a distance with one more coordinate that fills every vector up to the
longest one's length. Searches and prunings of many vectors run side by side in numpy.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm.storage import stored, table

#: Vectors of a shard, edges of a vector, and the beam's width when building and when searching.
SHARD = 4000
EDGES = 24
BUILD_BEAM = 48
SEARCH_BEAM = 64
#: A candidate goes if it is this much nearer to a kept neighbour than to the vector itself.
RELAXED = 1.2
#: Vectors that are inserted, pruned or searched side by side.
TOGETHER = 256
#: Queries that travel as one row.
QUERY_BLOCK = 2048


class VectorGraph:
    """The search graph of one shard."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray, entry: int):
        self.vectors = vectors.astype(np.float32)
        self.norms = (self.vectors ** 2).sum(axis=1)
        self.edges = edges
        self.entry = entry

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 7) -> VectorGraph:
        """Insert all vectors twice: first into a random graph, then into the pruned one."""
        count = len(vectors)
        vectors = vectors / np.abs(vectors).max()
        lengths = (vectors ** 2).sum(axis=1)
        filled = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))])
        random = np.random.default_rng(seed)
        edges = random.integers(0, count, (count, EDGES)).astype(np.int32)
        middle = int(((filled - filled.mean(axis=0)) ** 2).sum(axis=1).argmin())
        graph = cls(filled, edges, middle)
        for _ in range(2):
            order = random.permutation(count)
            for at in range(0, count, TOGETHER):
                graph._insert(order[at:at + TOGETHER])
        return graph

    def _distances(self, targets: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distance of each target to its own row of nodes, but for the target's norm."""
        return self.norms[nodes] - 2 * np.einsum("qd,qnd->qn", targets, self.vectors[nodes])

    def search(self, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search: the nearest nodes found for each target, and their distances."""
        count = len(targets)
        rows = np.arange(count)
        seen = np.zeros((count, len(self.vectors) + 1), dtype=bool)
        nodes = np.full((count, beam), len(self.vectors), dtype=np.int64)
        distances = np.full((count, beam), np.inf, dtype=np.float32)
        done = np.ones((count, beam), dtype=bool)
        nodes[:, 0], done[:, 0] = self.entry, False
        distances[:, 0] = self._distances(targets, nodes[:, :1])[:, 0]
        seen[:, self.entry] = True
        while len(rows):
            best = np.where(done[rows], np.inf, distances[rows]).argmin(axis=1)
            open_rows = ~done[rows, best]
            rows, best = rows[open_rows], best[open_rows]
            if not len(rows):
                break
            done[rows, best] = True
            around = np.sort(self.edges[nodes[rows, best]], axis=1)
            fresh = ~seen[rows[:, None], around]
            fresh[:, 1:] &= around[:, 1:] != around[:, :-1]
            seen[rows[:, None], around] = True
            found = np.where(fresh, self._distances(targets[rows], around), np.inf)
            all_distances = np.concatenate([distances[rows], found], axis=1)
            kept = np.argpartition(all_distances, beam - 1, axis=1)[:, :beam]
            distances[rows] = np.take_along_axis(all_distances, kept, axis=1)
            nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], around], axis=1), kept, axis=1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], ~fresh], axis=1), kept, axis=1)
        return nodes, distances

    def _prune(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """At most EDGES diverse neighbours for each point; its own number fills free places."""
        candidates = np.sort(candidates, axis=1)
        vectors = self.vectors[np.minimum(candidates, len(self.vectors) - 1)]
        distances = ((vectors - self.vectors[points][:, None]) ** 2).sum(axis=2)
        unfit = (candidates == points[:, None]) | (candidates >= len(self.vectors))
        unfit[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        distances[unfit] = np.inf
        norms = (vectors ** 2).sum(axis=2)
        rows = np.arange(len(points))
        chosen = np.tile(points[:, None], (1, EDGES)).astype(np.int32)
        for place in range(EDGES):
            best = distances.argmin(axis=1)
            found = np.isfinite(distances[rows, best])
            if not found.any():
                break
            chosen[found, place] = candidates[rows, best][found]
            to_best = norms + norms[rows, best][:, None] - 2 * np.einsum(
                "qnd,qd->qn", vectors, vectors[rows, best])
            distances[RELAXED ** 2 * to_best <= distances] = np.inf
            distances[rows, best] = np.inf
        return chosen

    def _insert(self, points: np.ndarray) -> None:
        """Connect points with what a search for them finds, in both directions."""
        found, _ = self.search(self.vectors[points], BUILD_BEAM)
        self.edges[points] = self._prune(points, np.concatenate([found, self.edges[points]], axis=1))
        ends, starts = self.edges[points].ravel(), np.repeat(points, EDGES)
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        targets, first, size = np.unique(ends, return_index=True, return_counts=True)
        # Points far from a target come back with another batch, so a fixed width is enough here.
        width = min(int(size.max()), 2 * EDGES)
        places = first[:, None] + np.arange(width)
        new = np.where(np.arange(width) < size[:, None], starts[np.minimum(places, len(starts) - 1)],
                       len(self.vectors))
        for at in range(0, len(targets), TOGETHER):
            some = targets[at:at + TOGETHER]
            self.edges[some] = self._prune(some, np.concatenate(
                [self.edges[some], new[at:at + TOGETHER]], axis=1))

    def dump(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, vectors=self.vectors, edges=self.edges, entry=self.entry)
        return file.getvalue()

    @classmethod
    def load(cls, content: bytes) -> VectorGraph:
        held = np.load(io.BytesIO(content))
        return cls(held["vectors"], held["edges"], int(held["entry"]))


def usable_vectors(vectors: DataFrame, key: str, vector: str, length: int | None = None) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector takes part.

    Null vectors, zero vectors, and those with a null or non-finite component do not, nor do
    vectors of another ``length``; without one, that of most vectors counts.
    """
    numbers = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    fit = numbers.where("id is not null and vector is not null").where(
        finite & F.exists("vector", lambda x: x != 0))
    if length is None:
        length = fit.agg(F.mode(F.size("vector"))).first()[0] or 0
    return fit.where(F.size("vector") == length)


def build_graphs(fit: DataFrame, most: int) -> DataFrame:
    """One row per shard: its graph, original vectors, and the ids of each vector.

    Equal vectors are one node with its smallest ``most`` + 1 ids, all that a result can hold, so
    a vector that repeats without end fills neither a shard nor a list.
    """
    spark = fit.sparkSession
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    nodes = stored(spark, fit.withColumn("place", place).where(F.col("place") <= most + 1).groupBy(
        "vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "graph-nodes")
    shards = max(1, -(-nodes.count() // SHARD))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(first=group["ids"].str[0]).sort_values("first")
        vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
        sizes = group["ids"].str.len().to_numpy()
        return pd.DataFrame({"graph": [VectorGraph.build(vectors).dump()],
                             "vectors": [vectors.tobytes()],
                             "ids": [np.concatenate(group["ids"].to_numpy()).astype("i8").tobytes()],
                             "sizes": [sizes.astype("i8").tobytes()]})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return stored(spark, dealt.repartition(4 * shards, "shard").groupBy("shard").applyInPandas(
        build, "graph binary, vectors binary, ids binary, sizes binary"), "graphs")


def _pack_queries(queries: DataFrame) -> DataFrame:
    """Pack queries into rows of up to QUERY_BLOCK: ``query_ids``, ``targets``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                part = batch.slice(at, QUERY_BLOCK)
                yield pa.RecordBatch.from_pydict({
                    "query_ids": [part.column("id").to_numpy().astype("i8").tobytes()],
                    "targets": [part.column("vector").flatten().to_numpy().astype("f8").tobytes()]})

    return queries.mapInArrow(run, "query_ids binary, targets binary")


def _search_shard(graph: bytes, vectors: bytes, ids: bytes, sizes: bytes, query_ids: bytes,
                  targets: bytes, most: int) -> Iterator[pd.DataFrame]:
    """The nearest rows of one shard for each query of a block, by exact inner products."""
    shard = VectorGraph.load(graph)
    sizes, ids = np.frombuffer(sizes, "i8"), np.frombuffer(ids, "i8")
    starts = np.cumsum(sizes) - sizes
    queries = np.frombuffer(query_ids, "i8")
    targets = np.frombuffer(targets, "f8").reshape(len(queries), -1)
    originals = np.frombuffer(vectors, "f8").reshape(len(sizes), -1)
    scaled = targets / np.abs(targets).max(axis=1, keepdims=True)
    for at in range(0, len(queries), TOGETHER):
        some = slice(at, at + TOGETHER)
        nodes, distances = shard.search(
            np.column_stack([scaled[some], np.zeros(len(scaled[some]))]).astype(np.float32),
            max(SEARCH_BEAM, 2 * most))
        place, column = np.nonzero(np.isfinite(distances))
        nodes = nodes[place, column]
        scores = np.einsum("nd,nd->n", originals[nodes], targets[some][place])
        repeats = sizes[nodes]
        within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        found = pd.DataFrame({"query_id": np.repeat(queries[some][place], repeats),
                              "vec_id": ids[np.repeat(starts[nodes], repeats) + within],
                              "score": np.repeat(scores, repeats)})
        found = found[found["query_id"] != found["vec_id"]].sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True])
        yield found.groupby("query_id").head(most)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, most: int = 20, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``most`` rows of ``vectors`` nearest to each row of ``queries``, itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id. With fewer candidates, all are returned. Rows named by
    :func:`usable_vectors` take no part on either side; rows that repeat an id and vector count
    once. Queries have the length of most ``vectors``. Without usable rows the result is empty.
    Queries meet the shards in blocks.
    """
    fit = usable_vectors(vectors, key, vector)
    graphs = build_graphs(fit, most)
    one = fit.select(F.size("vector")).first()
    asked = _pack_queries(usable_vectors(queries, key, vector, one[0] if one else 0).dropDuplicates(["id"]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for found in _search_shard(**row, most=most):
                    yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    found = graphs.repartition(max(1, graphs.count())).crossJoin(asked).mapInArrow(
        run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
