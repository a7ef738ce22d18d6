"""Typed scans: read a table's Parquet files with its declared schema.

A table named ``t`` lives at ``<folder>/t.parquet``, a single file or a folder
of part files. A scan fails when the files lack a declared column or hold it
with another type, so later jobs always see exactly the declared names and
types; values are never trimmed, case-folded or filtered.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlark.sources.schemas import TableSpec, spec_for


class SchemaMismatch(ValueError):
    """The files of a table do not hold its declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def schema_problems(found: T.StructType, spec: TableSpec) -> list[str]:
    """Declared columns that are missing or typed differently in ``found``."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for column in spec.schema.fields:
        if column.name not in by_name:
            problems.append(f"{spec.name}.{column.name} is missing")
        elif by_name[column.name] != column.dataType:
            problems.append(
                f"{spec.name}.{column.name} is {by_name[column.name].simpleString()}, "
                f"declared {column.dataType.simpleString()}")
    return problems


def retyped(found: T.StructType, spec: TableSpec) -> list[str]:
    """Declared columns stored with another type, numbers for numbers excepted."""
    declared = {f.name: f.dataType for f in spec.schema.fields}
    return [f"{spec.name}.{f.name} is {f.dataType.simpleString()}, "
            f"declared {declared[f.name].simpleString()}"
            for f in found.fields if f.name in declared and f.dataType != declared[f.name]
            and not (isinstance(f.dataType, T.NumericType)
                     and isinstance(declared[f.name], T.NumericType))]


def file_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """Every schema that occurs among the files of ``path``.

    Spark infers a table's schema from one file and fills columns that another lacks with nulls, so
    each file's own footer is read. Files with equal footers are looked at once.
    """
    read = spark.read.parquet(path)
    files = read.inputFiles()
    if len(files) < 2:
        return [read.schema]
    parquet = spark.sparkContext._jvm.org.apache.parquet.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def footer(file: str) -> str:
        source = parquet.util.HadoopInputFile.fromPath(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                spark.sparkContext._jvm.java.net.URI(file)), conf)
        reader = parquet.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(max_workers=16) as pool:
        one_of_each = dict(zip(pool.map(footer, files), files))
    return [spark.read.parquet(file).schema for file in one_of_each.values()]


def scan_table(spark: SparkSession, spec: TableSpec | str, path: str) -> DataFrame:
    """Read ``path`` with the declared schema of ``spec``.

    Fails if any file lacks a declared column or holds it with another type.
    """
    if isinstance(spec, str):
        spec = spec_for(spec)
    problems = {p for schema in file_schemas(spark, path) for p in schema_problems(schema, spec)}
    if problems:
        raise SchemaMismatch("; ".join(sorted(problems)))
    return spark.read.schema(spec.schema).parquet(path)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table as its files hold it, types as stored (for the type checks)."""
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``folder`` with its declared schema."""
    return scan_table(spark, spec_for(name), table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream with its declared schema.

    The stream source watches ``folder`` for files named ``name.parquet`` or,
    when ``name.parquet`` is a folder, for its part files. New files are
    picked up as they arrive; ``max_files_per_trigger`` bounds a micro-batch.
    """
    spec = spec_for(name)
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
