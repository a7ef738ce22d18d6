"""Newest-version-wins streams for change feeds.

A feed row is a full new version of a key, ordered by one or two integer
order columns (a source sequence number, or a time and an id). Whatever the
batching, arrival order or repeated delivery, the current version of a key
is the emitted row with the greatest order.

Each micro-batch is reduced per Arrow batch to one row per key (a vectorized
``mapInPandas``, so a key holding a large share of the feed writes one row
per batch, not all of its rows) and appended to a Parquet file sink, whose
commit log makes every batch count exactly once, also after a restart from
the checkpoint. Readers take the newest emitted row per key inside the JVM
(a per-partition group limit before the shuffle), so a late row never
undoes a newer one and a replayed batch changes nothing.

With ``stateful=True`` the stream also keeps, per key, the greatest order
applied so far (``applyInPandasWithState``) and emits a row only when a key's
current version changes. That costs one Python call per key and batch, so it
suits feeds with few keys, such as currency pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerlark.operators.latest import latest_per_key

ORDER_COLS = ("__order_0", "__order_1")
#: The first batch of the run that emitted a row; no later run starts with a smaller one.
RUN = "__run"

# The per-batch functions below run in Python workers; shipping them by value
# means executors need pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _with_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    cols = [c.cast("long").alias(ORDER_COLS[i]) for i, c in enumerate(order)]
    return df.select("*", *cols)


def _newest_in_frame(pdf: pd.DataFrame, keys: list[str], order: list[str]) -> pd.DataFrame:
    ranked = pdf.sort_values(order, kind="mergesort")
    return ranked.groupby(keys, sort=False, dropna=False).tail(1)


def _top_position(pdf: pd.DataFrame, order: list[str]) -> tuple[int, tuple[int, ...]]:
    """Row position and order tuple of the greatest order in ``pdf``."""
    columns = [pdf[c].to_numpy(dtype=np.int64) for c in order]
    i = int(columns[0].argmax()) if len(columns) == 1 else int(np.lexsort(columns[::-1])[-1])
    return i, tuple(int(c[i]) for c in columns)


def newest_versions(stream: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    stateful: bool = False) -> DataFrame:
    """A stream of candidate newest versions per key (see the module docstring).

    ``order`` holds one or two integer-valued columns; a row is newer when
    its order tuple is greater. The result has the input's columns plus the
    order columns.
    """
    keys = list(keys)
    ordered = _with_order(stream, order)
    order_cols = list(ORDER_COLS[:len(order)])
    schema = ordered.schema

    def reduce_batches(frames):
        for pdf in frames:
            if len(pdf):
                yield _newest_in_frame(pdf, keys, order_cols)

    reduced = ordered.mapInPandas(reduce_batches, schema)
    if not stateful:
        return reduced
    state_schema = T.StructType([T.StructField(c, T.LongType()) for c in order_cols])

    def advance(key, frames, state):
        best, newest = None, None
        for pdf in frames:
            if not len(pdf):
                continue
            i, order = _top_position(pdf, order_cols)
            if newest is None or order > newest:
                best, newest = pdf.iloc[[i]], order
        if best is None or (state.exists and tuple(state.get) >= newest):
            return
        state.update(newest)
        yield best

    return reduced.groupBy(*keys).applyInPandasWithState(
        advance, schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def matching(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose key columns are in ``keys``; with ``left_anti``, the others. Nulls match nulls."""
    wanted = keys.select(*(F.col(c).alias(f"__wanted_{c}") for c in keys.columns))
    same = [F.col(c).eqNullSafe(F.col(f"__wanted_{c}")) for c in keys.columns]
    return rows.join(wanted, reduce(lambda a, b: a & b, same), how)


@dataclass
class VersionStream:
    """A running newest-version stream from a feed into a sink folder.

    ``run_available`` processes everything that has arrived (possibly as
    several micro-batches) and stops; a later call resumes from the
    checkpoint. ``latest`` reads the committed sink and returns the newest
    version per key, with the order columns dropped.
    """

    spark: SparkSession
    feed: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column, ...]
    sink: str
    checkpoint: str
    stateful: bool = False

    def run_available(self, timeout_seconds: float | None = None) -> None:
        last = self.last_committed_batch()
        versions = newest_versions(self.feed, self.keys, self.order, self.stateful).withColumn(
            RUN, F.lit(0 if last is None else last + 1).cast("long"))
        query = (versions.writeStream.format("parquet")
                 .option("path", self.sink)
                 .option("checkpointLocation", self.checkpoint)
                 .outputMode("append")
                 .trigger(availableNow=True)
                 .start())
        try:
            finished = query.awaitTermination(timeout_seconds) if timeout_seconds else \
                query.awaitTermination()
            if finished is False:
                raise TimeoutError(f"stream into {self.sink} did not finish in time")
        finally:
            if query.isActive:
                query.stop()
        if query.exception() is not None:
            raise query.exception()

    def last_committed_batch(self) -> int | None:
        """Id of the last micro-batch whose output is committed, from the checkpoint."""
        jvm = self.spark.sparkContext._jvm
        commits = jvm.org.apache.hadoop.fs.Path(f"{self.checkpoint}/commits")
        fs = commits.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(commits):
            return None
        ids = [int(st.getPath().getName()) for st in fs.listStatus(commits)
               if st.getPath().getName().isdigit()]
        return max(ids) if ids else None

    def emitted(self) -> DataFrame:
        """Every committed version row, helper columns included."""
        schema = _with_order(self.feed, self.order).schema.add(RUN, "long")
        return self.spark.read.schema(schema).parquet(self.sink)

    def changed_keys(self, after: int | None = None) -> DataFrame:
        """Keys that got a row after batch ``after``, or ever."""
        rows = self.emitted()
        return (rows if after is None else rows.where(F.col(RUN) > after)).select(*self.keys).distinct()

    def latest(self, after: int | None = None) -> DataFrame:
        """The newest version per key, without the helper columns.

        With ``after``, only keys that got a row after that batch; what they had before still counts, so
        a late row does not undo a newer one.
        """
        rows = self.emitted()
        if after is not None:
            rows = matching(rows, self.changed_keys(after))
        order_cols = [c for c in ORDER_COLS if c in rows.columns]
        newest = latest_per_key(rows, list(self.keys), [F.col(c).desc() for c in order_cols])
        return newest.drop(*ORDER_COLS, RUN)
