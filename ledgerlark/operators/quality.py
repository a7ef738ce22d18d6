"""The schema's rules as table-level Spark checks.

Parquet files enforce none of the schema's rules, so they run as jobs before
a table is published. Each check returns one row
per violation; the row-local rules (nulls, lengths, overflow, domains) are
evaluated together in a single scan per table, and the two rules that need
other rows (uniqueness, foreign keys) aggregate before they shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions.clock import Clock, instant
from ledgerlark.sources.schemas import TableSpec

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
           T.FloatType, T.DoubleType)

RULES = ("length", "overflow", "not_null", "unique", "foreign_key", "domain")


def _row_id(spec: TableSpec) -> Column:
    return F.col(spec.key[0]).cast("long").alias("row_id")


def _explode_hits(df: DataFrame, spec: TableSpec, hits: list[Column]) -> DataFrame:
    """One row per non-null element of ``hits`` (structs), with the row id."""
    return (df.select(_row_id(spec), F.explode(F.array_compact(F.array(*hits))).alias("hit"))
              .select("row_id", "hit.*"))


def _empty(df: DataFrame, ddl: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], ddl)


NOT_NULL_COLUMNS = "table_name string, column_name string, row_id bigint"
DOMAIN_COLUMNS = "table_name string, column_name string, row_id bigint, value string"
TYPE_COLUMNS = "table_name string, column_name string, row_id bigint, rule string, length int"
FK_COLUMNS = "table_name string, column_name string, row_id bigint, missing_value bigint"


# -- row-local rules -----------------------------------------------------------------

def check_not_null(df: DataFrame, spec: TableSpec, distinct: bool = True) -> DataFrame:
    """Nulls in required columns: ``table_name, column_name, row_id``.

    Empty strings are values. Exactly repeated rows give one output row;
    with ``distinct=False`` the caller removes repeats (once, over a union).
    """
    hits = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name")))
            for c in spec.required]
    if not hits:
        return _empty(df, NOT_NULL_COLUMNS)
    out = _explode_hits(df, spec, hits)
    out = out.distinct() if distinct else out
    return out.select(F.lit(spec.name).alias("table_name"), "column_name", "row_id")


def check_domain(df: DataFrame, spec: TableSpec, distinct: bool = True) -> DataFrame:
    """Values outside their allowed lists, compared exactly; nulls are not checked."""
    hits = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
            for c, allowed in spec.domains.items()]
    if not hits:
        return _empty(df, DOMAIN_COLUMNS)
    out = _explode_hits(df, spec, hits)
    out = out.distinct() if distinct else out
    return out.select(F.lit(spec.name).alias("table_name"), "column_name", "row_id", "value")


def _fits(column: str, stored: T.DataType, declared: T.DataType) -> Column | None:
    """False where a stored number does not fit the declared type, else None."""
    if not isinstance(declared, NUMERIC) or stored == declared:
        return None
    c = F.col(column)
    return c.isNull() | c.try_cast(declared).isNotNull()


def check_types(raw: DataFrame, spec: TableSpec, distinct: bool = True) -> DataFrame:
    """Over-long strings ('length', with the length in code points, trailing
    spaces counted) and numbers that do not fit their declared type
    ('overflow', null length). ``raw`` holds the columns as stored, so wider
    stored types can be checked before they are cast."""
    stored = {f.name: f.dataType for f in raw.schema.fields}
    hits = []
    for c, limit in spec.lengths.items():
        if c in stored:
            n = F.char_length(F.col(c))
            hits.append(F.when(n > limit, F.struct(
                F.lit(c).alias("column_name"), F.lit("length").alias("rule"),
                n.cast("int").alias("length"))))
    for field in spec.schema.fields:
        if field.name in stored:
            fits = _fits(field.name, stored[field.name], field.dataType)
            if fits is not None:
                hits.append(F.when(~fits, F.struct(
                    F.lit(field.name).alias("column_name"), F.lit("overflow").alias("rule"),
                    F.lit(None).cast("int").alias("length"))))
    if not hits:
        return _empty(raw, TYPE_COLUMNS)
    out = _explode_hits(raw, spec, hits)
    out = out.distinct() if distinct else out
    return out.select(F.lit(spec.name).alias("table_name"), "column_name", "row_id", "rule",
                      "length")


def conform_types(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast stored columns to the declared types (nulls where a value overflows)."""
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                        for f in spec.schema.fields])


# -- rules across rows ------------------------------------------------------------------

def check_unique(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by two or more rows, for the primary and unique keys.

    Values compare exactly; rows with a null in the key are skipped. Output:
    ``table_name, key_columns, key_value, rows`` with composite values joined
    by '|' and dates as yyyy-MM-dd. Each key is counted on its typed columns
    (fixed-width hashing, partial counts before the shuffle, so a hot key
    collapses map-side); only the repeated values are turned into text.
    """
    outs = []
    for key in (spec.key, *spec.unique):
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        counts = df.filter(present).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
        outs.append(counts.filter(F.col("rows") > 1).select(
            F.lit(spec.name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
            value.alias("key_value"), "rows"))
    return reduce(DataFrame.unionByName, outs)


def check_foreign_keys(child: DataFrame, spec: TableSpec,
                       parents: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent key.

    The distinct references are anti-joined with the distinct parent keys
    first, so a reference shared by many children costs one row in that
    shuffle; the child rows are then picked with a semi-join on the (usually
    few) missing values. Output: ``table_name, column_name, row_id, missing_value``.
    """
    outs = []
    for fk in spec.foreign_keys:
        if fk.parent not in parents:
            continue
        ref = F.col(fk.column)
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias("__pk")).distinct()
        refs = child.select(ref.alias("__ref")).filter(F.col("__ref").isNotNull()).distinct()
        missing = refs.join(keys, F.col("__ref") == F.col("__pk"), "left_anti")
        rows = child.join(missing, ref == F.col("__ref"), "left_semi")
        outs.append(rows.select(F.lit(spec.name).alias("table_name"),
                                F.lit(fk.column).alias("column_name"), _row_id(spec),
                                ref.cast("long").alias("missing_value")).distinct())
    if not outs:
        return _empty(child, FK_COLUMNS)
    return reduce(DataFrame.unionByName, outs)


# -- defaults ---------------------------------------------------------------------------------

def apply_defaults(rows: DataFrame, spec: TableSpec, as_of: Clock) -> DataFrame:
    """Fill declared columns that ``rows`` omits with their defaults.

    Only omitted columns are filled: an explicit null stays null, as in an
    ``INSERT`` with a partial column list. ``"as_of"`` defaults take the run
    time; columns without a default become null (and fail the null check).
    """
    present = set(rows.columns)
    cols = []
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        default = spec.defaults.get(f.name)
        value = instant(as_of) if default == "as_of" else F.lit(default)
        cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


# -- all rules --------------------------------------------------------------------------------

def row_local_violations(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """All row-local violations of one table in a single scan.

    One row per violating row, rule and column (and value, for domains):
    ``table_name, rule, column_name, row_id, value``. Nulls, lengths and
    overflow are judged on the values as stored, so an overflowing number
    counts as overflow, not as a null.
    """
    stored = {f.name: f.dataType for f in raw.schema.fields}

    def hit(rule: str, column: str, cond, value=None):
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                     (value if value is not None else F.lit(None).cast("string"))
                                     .alias("value")))

    hits = []
    for c in spec.required:
        hits.append(hit("not_null", c, F.col(c).isNull()))
    for c, limit in spec.lengths.items():
        hits.append(hit("length", c, F.char_length(F.col(c)) > limit))
    for field in spec.schema.fields:
        fits = _fits(field.name, stored[field.name], field.dataType)
        if fits is not None:
            hits.append(hit("overflow", field.name, ~fits))
    for c, allowed in spec.domains.items():
        hits.append(hit("domain", c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed),
                        F.col(c).cast("string")))
    out = _explode_hits(raw, spec, hits).distinct()
    return out.select(F.lit(spec.name).alias("table_name"), "rule", "column_name", "row_id",
                      "value")


def fill_omitted(raw: DataFrame, spec: TableSpec, as_of: Clock) -> DataFrame:
    """All declared columns: those that ``raw`` has as they are stored, the others by default."""
    omitted = {c: spec.defaults.get(c) for c in spec.columns if c not in raw.columns}
    return raw.withColumns({c: (instant(as_of) if value == "as_of" else F.lit(value)).cast(
        spec.type_of(c)) for c, value in omitted.items()}).select(*spec.columns)


def row_totals(raw: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and violations of one table, every stored row counted: ``table_name, n_rows, violations``.

    ``raw`` has all declared columns. Nulls, over-long texts, values outside their lists and numbers
    that overflow count once per row and column, in the pass that counts the rows. A reference
    without a parent counts once per row, and a key of several rows once.
    """
    faults = [F.col(c).isNull() for c in spec.required]
    faults += [F.char_length(F.col(c)) > limit for c, limit in spec.lengths.items()]
    faults += [~F.col(c).isin(*allowed) for c, allowed in spec.domains.items()]
    fits = [_fits(f.name, raw.schema[f.name].dataType, f.dataType) for f in spec.schema.fields]
    faults += [~fit for fit in fits if fit is not None]
    at_fault = reduce(lambda a, b: a + b, [F.coalesce(c.cast("long"), F.lit(0)) for c in faults])
    typed = conform_types(raw, spec)
    found = [raw.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(at_fault).alias("violations")),
             check_unique(typed, spec).agg(F.lit(0).alias("n_rows"), F.count(F.lit(1)).alias("violations"))]
    for fk in spec.foreign_keys:
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias("parent")).distinct()
        held = typed.groupBy(F.col(fk.column).alias("reference")).agg(F.count(F.lit(1)).alias("n"))
        found.append(held.where("reference is not null").join(
            keys, F.col("reference") == F.col("parent"), "left_anti").agg(
            F.lit(0).alias("n_rows"), F.sum("n").alias("violations")))
    return reduce(DataFrame.unionByName, found).agg(
        F.lit(spec.name).alias("table_name"), F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum("violations"), F.lit(0)).alias("violations"))


def violation_counts(raw: DataFrame, spec: TableSpec,
                     parents: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rule, violations`` for one table, absent rules omitted.

    The row-local rules share one scan of ``raw``; uniqueness and foreign
    keys run on ``raw`` cast to the declared types.
    """
    typed = conform_types(raw, spec)
    parts = [
        row_local_violations(raw, spec).select("table_name", "rule"),
        check_unique(typed, spec).select("table_name", F.lit("unique").alias("rule")),
        check_foreign_keys(typed, spec, parents).select("table_name",
                                                         F.lit("foreign_key").alias("rule")),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"))
