"""A folder of tables whose new states are always written to new locations.

Parquet files cannot be changed in place, and overwriting a folder while it is being read empties
it. So a table ``t`` of the store lives at ``<root>/t/v00000001``, ``v00000002``, ... and its current
state is the highest version that Spark's committer finished (it holds ``_SUCCESS``). A job writes a
whole new version (``replace``) or adds files to the current one (``append``); readers never see a
half-written version.

Tables not yet replaced are read from a read-only ``seed`` folder of ``<name>.parquet`` files. Rows
appended to such a table lie in version 0 and are read together with the seed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.sources.scan import read_table, scan_table
from ledgerlark.sources.schemas import spec_for


VERSION = re.compile(r"v(\d{8})")


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout -----------------------------------------------------------
    def version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:08d}"

    def _folders(self, table: str, committed: bool = True) -> dict[int, str]:
        """Path of each version, finished ones only or all."""
        folder = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(folder):
            return {}
        found = {}
        for status in self._fs.listStatus(folder):
            match = VERSION.fullmatch(status.getPath().getName())
            if match and (not committed or self._fs.exists(
                    self._Path(status.getPath(), "_SUCCESS"))):
                found[int(match[1])] = f"{self.root}/{table}/{match[0]}"
        return found

    def versions(self, table: str) -> list[int]:
        """Committed versions of ``table``, oldest first; 0 holds rows added to the seed."""
        return sorted(self._folders(table))

    def current_path(self, table: str) -> str | None:
        """Folder of the newest state written, or None while the seed is part of it."""
        folders = self._folders(table)
        return folders[max(folders)] if folders and max(folders) > 0 else None

    # -- reads ------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is not None:
            return scan_table(self.spark, spec_for(table), path)
        if self.seed is None:
            raise FileNotFoundError(f"table {table!r} has no version in {self.root}")
        seed = read_table(self.spark, self.seed, table)
        return seed.unionByName(self.added(table)) if self._folders(table) else seed

    def added(self, table: str) -> DataFrame:
        """The rows appended to the seed so far."""
        spec = spec_for(table)
        if 0 not in self._folders(table):
            return self.spark.createDataFrame([], spec.schema)
        return scan_table(self.spark, spec, self.version_path(table, 0))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def snapshot(self, *names: str) -> dict[str, DataFrame]:
        """The tables as they are now, to be compared with their later states.

        They are read by their present files: within one query Spark takes two reads of a folder
        for the same rows, even if files were added between them.
        """
        found = self.tables(*names)
        to_uri = self.spark.sparkContext._jvm.java.net.URI
        for name, df in found.items():
            files = [self._Path(to_uri(file)).toString() for file in df.inputFiles()]
            if files:
                found[name] = self.spark.read.schema(spec_for(name).schema).parquet(*files)
        return found

    # -- writes -----------------------------------------------------------
    @staticmethod
    def _write(df: DataFrame, spec, path: str, mode: str, mark: bool = True) -> None:
        out = df.select(*spec.columns)
        if spec.sort_by:
            out = out.sortWithinPartitions(*spec.sort_by)
        writer = out.write.mode(mode)
        if not mark:
            writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(path)

    def _next_version(self, table: str) -> int:
        """One above every version folder, finished or not, so a folder left by a failed run is
        never reused."""
        return max(self._folders(table, committed=False), default=0) + 1

    def replace(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``table`` and return its path.

        The version becomes current only once the write commits, so a failed
        write leaves the previous state in place.
        """
        return self.replace_together({table: df})[table]

    def replace_together(self, frames: dict[str, DataFrame]) -> dict[str, str]:
        """Write new versions of several tables, then publish them all.

        Each version is written without its ``_SUCCESS`` marker; the markers are created, one
        after the other, once every write succeeded. A failed write therefore switches no table. A
        crash between two markers switches only the tables that have theirs.
        """
        staged = {}
        for table, df in frames.items():
            path = self.version_path(table, self._next_version(table))
            self._write(df, spec_for(table), path, "errorifexists", mark=False)
            staged[table] = path
        for path in staged.values():
            self._fs.create(self._Path(path, "_SUCCESS"), False).close()
        return staged

    def append(self, table: str, rows: DataFrame) -> str:
        """Add ``rows`` to the current state of ``table``; nothing that is stored is copied."""
        path = self.current_path(table) or self.version_path(table, 0)
        self._write(rows, spec_for(table), path, "append")
        return path
