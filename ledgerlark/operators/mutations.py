"""Table changes expressed as new DataFrames: append, upsert, update, delete."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.operators.ids import assign_ids, max_id
from ledgerlark.operators.quality import apply_defaults

#: Boolean column marking rows an operator inserted or changed.
CHANGED = "__changed"
INSERTED = "__inserted"


def append_rows(target: DataFrame, rows: DataFrame, spec=None, as_of=None,
                id_order: Sequence[str] | None = None) -> DataFrame:
    """``INSERT ... SELECT``: the target followed by the new rows, by column name.

    With ``spec``, columns the rows omit take their declared defaults (the
    run time for ``"as_of"`` defaults); with ``id_order``, the new rows get
    consecutive ids above the target's greatest id in that order.
    """
    if spec is not None:
        rows = apply_defaults(rows, spec, as_of)
    if id_order is not None:
        rows = assign_ids(rows.drop("id"), max_id(target), list(id_order))
    return target.unionByName(rows.select(*target.columns))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column],
                 mark: bool = False) -> DataFrame:
    """``UPDATE ... SET ... WHERE cond``.

    A row whose condition is null is left unchanged, as in SQL. With ``mark``
    the result carries a boolean ``__changed`` column for counting.
    """
    hit = F.coalesce(cond, F.lit(False))
    out = df.withColumn(CHANGED, hit) if mark else df
    test = F.col(CHANGED) if mark else hit
    return out.withColumns({c: F.when(test, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_expired(df: DataFrame, ts_col: str, cutoff: Column) -> DataFrame:
    """``DELETE WHERE ts < cutoff``: keeps rows at the cutoff and null times."""
    ts = F.col(ts_col)
    return df.filter(ts.isNull() | (ts >= cutoff))


def expired(df: DataFrame, ts_col: str, cutoff: Column) -> DataFrame:
    """The rows that :func:`delete_expired` deletes; the filter reaches the files' statistics."""
    return df.filter(F.col(ts_col) < cutoff)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str], check_source_keys: bool = True) -> DataFrame:
    """``INSERT ... ON CONFLICT (keys) DO UPDATE SET update_cols``.

    Target rows whose key appears in ``source`` take the source's values of
    ``update_cols`` and keep their other columns; source rows with a new key
    are inserted, with nulls in the columns the source lacks (the caller fills
    ids and defaults, see ``__inserted``); all other target rows stay as they
    are. Values are picked by a match marker, not ``coalesce``, so a null in
    the source overwrites. A source holding a key twice fails the query, as
    one statement must never change a row twice.
    """
    src_cols = [c for c in source.columns if c not in keys]
    renamed = {c: f"__src_{c}" for c in src_cols}
    src = source.select(*keys, *[F.col(c).alias(renamed[c]) for c in src_cols],
                        F.lit(True).alias("__in_source"))
    if check_source_keys:
        dup = Window.partitionBy(*keys)
        src = src.withColumn(
            "__in_source",
            F.when(F.count(F.lit(1)).over(dup) > 1,
                   F.raise_error(F.lit("upsert source holds a key more than once")).cast("boolean"))
             .otherwise(F.col("__in_source")))
    tgt = target.withColumn("__in_target", F.lit(True))
    joined = tgt.join(src, list(keys), "full_outer")
    in_source = F.coalesce(F.col("__in_source"), F.lit(False))
    in_target = F.coalesce(F.col("__in_target"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.when(in_source, F.col(renamed[c])).otherwise(F.col(c)).alias(c))
        elif c in renamed:
            cols.append(F.when(in_target, F.col(c)).otherwise(F.col(renamed[c])).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, (~in_target).alias(INSERTED))
