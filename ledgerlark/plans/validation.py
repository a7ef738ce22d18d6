"""Rule checks over the eight schema tables, and the checked bulk load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.clock import SNAPSHOT_CLOCK, Clock
from ledgerlark.operators import quality as Q
from ledgerlark.plans.trade import orders_without_customer
from ledgerlark.session import work_folder
from ledgerlark.sources.scan import (SchemaMismatch, file_schemas, read_raw, read_table, retyped,
                                     table_path)
from ledgerlark.sources.schemas import MASTER_TABLES, SCHEMA_TABLES, TRADE_TABLES, TableSpec, spec_for
from ledgerlark.sources.store import TableStore

PARENTS = ("products", "sales_orders")
#: Stands for the count of a table's rows among the counts of its violations.
ALL_ROWS = "rows"
#: What a checked load reports for each table.
LOAD_COLUMNS = "table_name string, rows_read bigint, violations bigint, status string"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _typed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, tables_dir, s.name) for s in SCHEMA_TABLES}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every null in a required column of the eight schema tables."""
    t = _typed(spark, tables_dir)
    return _union([Q.check_not_null(t[s.name], s, distinct=False) for s in SCHEMA_TABLES]).distinct()


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every primary or unique key value held by more than one row."""
    t = _typed(spark, tables_dir)
    return _union([Q.check_unique(t[s.name], s) for s in SCHEMA_TABLES])


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose reference matches no parent row."""
    t = _typed(spark, tables_dir)
    parents = {p: t[p] for p in PARENTS}
    return _union([Q.check_foreign_keys(t[s.name], s, parents)
                   for s in SCHEMA_TABLES if s.foreign_keys])


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status values outside their allowed lists."""
    t = _typed(spark, tables_dir)
    return _union([Q.check_domain(t[s.name], s, distinct=False)
                   for s in SCHEMA_TABLES if s.domains]).distinct()


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings over their length limits and numbers that overflow their type."""
    return _union([Q.check_types(read_raw(spark, tables_dir, s.name), s, distinct=False)
                   for s in SCHEMA_TABLES]).distinct()


def _raw_checked(spark: SparkSession, tables_dir: str, spec: TableSpec,
                 as_of: Clock | None = None) -> DataFrame:
    """A table as stored; omitted columns take their declared defaults.

    A column without a default that a file omits fails the load, as an
    insert without a value for a required column would. So does a column
    stored with another type, unless both are numbers: a text that should
    be a time may not parse, and would load as a null. All files of a table
    must hold the same declared columns.
    """
    problems = set()
    schemas = file_schemas(spark, table_path(tables_dir, spec.name))
    for schema in schemas:
        problems.update(retyped(schema, spec))
    held = {frozenset(c for c in spec.columns if c in schema.names) for schema in schemas}
    for column in sorted(frozenset.union(*held) - frozenset.intersection(*held)):
        problems.add(f"{spec.name}.{column} is missing in some files")
    if problems:
        raise SchemaMismatch("; ".join(sorted(problems)))
    raw = read_raw(spark, tables_dir, spec.name)
    absent = [c for c in spec.columns if c not in raw.columns]
    if not absent:
        return raw
    unfilled = [c for c in absent if c not in spec.defaults and c not in spec.nullable]
    if unfilled:
        raise ValueError("; ".join(f"{spec.name}.{c} is missing" for c in unfilled))
    filled = Q.apply_defaults(raw.select(*[c for c in raw.columns if c in spec.columns]),
                              spec, as_of or SNAPSHOT_CLOCK)
    stored = {f.name: f.dataType for f in raw.schema.fields}
    # Present columns keep their stored types, so the type rules still see them.
    return filled.select(*[F.col(c).cast(stored[c]).alias(c) if c in stored else F.col(c)
                           for c in spec.columns])


def _counts_and_raw(spark: SparkSession, tables_dir: str, as_of: Clock | None = None,
                    specs: tuple[TableSpec, ...] = SCHEMA_TABLES, parents: tuple[str, ...] = PARENTS
                    ) -> tuple[DataFrame, dict[str, DataFrame]]:
    raws = {s.name: _raw_checked(spark, tables_dir, s, as_of) for s in specs}
    held = {p: Q.conform_types(raws[p] if p in raws else read_raw(spark, tables_dir, p), spec_for(p))
            for p in parents}
    counts = _union([Q.violation_counts(raws[s.name], s, held) for s in specs])
    return counts, raws


def validate_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per table and rule, over every rule of the eight tables."""
    return _counts_and_raw(spark, tables_dir)[0]


def load_tables(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                as_of: Clock | None = None, specs: tuple[TableSpec, ...] = SCHEMA_TABLES,
                parents: tuple[str, ...] = PARENTS) -> DataFrame:
    """Read, check and publish the eight schema tables, parents first.

    A table is written whole to ``store`` only when its checks find nothing;
    children are checked against their parents as read, whether or not the
    parents load. Returns ``table_name, rows_read, violations, status``. The
    per-table figures (sixteen numbers) are the only values brought to the
    driver; they decide which tables are written.
    """
    counts, raws = _counts_and_raw(spark, tables_dir, as_of, specs, parents)
    rows = _union([raws[s.name].agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(s.name).alias("table_name"), F.lit(ALL_ROWS).alias("rule"), "violations") for s in specs])
    is_rule = F.col("rule") != ALL_ROWS
    figures = {r["table_name"]: r for r in counts.unionByName(rows).groupBy("table_name").agg(
        F.coalesce(F.sum(F.when(is_rule, F.col("violations"))), F.lit(0)).alias("found"),
        F.sum(F.when(~is_rule, F.col("violations"))).alias("read")).collect()}
    if store is None:
        store = TableStore(spark, work_folder(spark, "load-tables"))
    results = []
    for spec in specs:
        violations = figures[spec.name]["found"]
        status = "loaded" if violations == 0 else "rejected"
        if status == "loaded":
            store.replace(spec.name, Q.conform_types(raws[spec.name], spec))
        results.append((spec.name, figures[spec.name]["read"], violations, status))
    return spark.createDataFrame(results, LOAD_COLUMNS)


def load_master_tables(spark: SparkSession, frames: Mapping[str, DataFrame],
                       parents: Mapping[str, DataFrame], store: TableStore | None = None,
                       as_of: Clock | None = None) -> DataFrame:
    """Check and publish departments, categories, employees, suppliers and order lines.

    ``frames`` holds the rows of each table as they came in, without the columns that take their
    defaults, and ``parents`` the tables that order lines refer to. Every stored row counts, exact
    repeats too. A table that breaks a rule is not written at all. Returns ``table_name, rows_read,
    violations, status``.
    """
    store = store or TableStore(spark, work_folder(spark, "load-master"))
    filled = {s.name: Q.fill_omitted(frames[s.name], s, as_of or SNAPSHOT_CLOCK) for s in MASTER_TABLES}
    totals = _union([Q.row_totals(filled[s.name], s, {**filled, **parents}) for s in MASTER_TABLES])
    results = []
    for row in totals.collect():
        status = "rejected" if row.violations else "loaded"
        if status == "loaded":
            store.replace(row.table_name, Q.conform_types(filled[row.table_name], spec_for(row.table_name)))
        results.append((row.table_name, row.n_rows, row.violations, status))
    return spark.createDataFrame(results, LOAD_COLUMNS)


def load_trade_tables(spark: SparkSession, tables_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Read, check and publish customers, purchase orders, their lines, and payments.

    Works as :func:`load_tables`. The orders whose customer has no row are written beside the tables,
    in the store's ``orders_without_customer``.
    """
    store = store or TableStore(spark, work_folder(spark, "load-trade"))
    loaded = load_tables(spark, tables_dir, store, specs=TRADE_TABLES,
                         parents=("purchase_orders", "products", "invoices"))
    orders_without_customer(read_table(spark, tables_dir, "sales_orders"),
                            read_table(spark, tables_dir, "customers")).write.mode("append").parquet(
        f"{store.root}/orders_without_customer")
    return loaded
