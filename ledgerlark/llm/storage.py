"""Intermediate tables of the operators, written to the shared folder of the cluster."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlark.session import work_folder


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the written table.

    Later steps read it instead of computing ``df`` again, and a lost executor costs a reread.
    """
    folder = work_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Holds the columns of a row that an operator does not need.
OTHERS = "other_columns"


def narrowed(df: DataFrame, *needed: str) -> DataFrame:
    """``df`` with the needed columns alone, and all others in one struct.

    An operator can then use any names of its own; :func:`widened` brings the columns back.
    """
    others = [df[c] for c in df.columns if c not in needed]
    return df.select(*(df[c] for c in needed), (F.struct(*others) if others else F.lit(0)).alias(OTHERS))


def widened(result: DataFrame, like: DataFrame, *needed: str) -> DataFrame:
    """The columns of ``like``, from rows that :func:`narrowed` made out of it."""
    return result.select(*(F.col(c) if c in needed else F.col(OTHERS)[c].alias(c) for c in like.columns))


def extended(df: DataFrame, **kinds: str) -> StructType:
    """The schema of ``df`` with more columns, given as name=type."""
    added = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))
    return StructType([*df.schema.fields, *added.fields])
