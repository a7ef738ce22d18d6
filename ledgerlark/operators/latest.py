"""The newest row per key (``DISTINCT ON`` with a sort)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__latest_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep, per ``keys``, the first row under ``order_by``.

    ``row_number() == 1`` lets Spark run a per-partition group limit before
    the shuffle, so a key holding a large share of the rows sends only its
    local winners across the network. Exactly repeated rows are one row.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn(_RANK, F.row_number().over(window))
              .filter(F.col(_RANK) == 1)
              .drop(_RANK))


def newest_by_seq(df: DataFrame, keys: Sequence[str], seq: str = "seq") -> DataFrame:
    """The change with the greatest sequence number per key.

    Arrival order and change time play no part, so a late delivery never
    undoes a newer change, and repeated deliveries collapse to one row.
    """
    return latest_per_key(df, keys, [F.col(seq).desc()])


def latest_observation(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str = "id") -> DataFrame:
    """The row with the greatest ``ts`` per key, ties broken by greater ``tiebreak``."""
    return latest_per_key(df, keys, [F.col(ts).desc_nulls_last(), F.col(tiebreak).desc()])
