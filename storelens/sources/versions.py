"""Tables that are replaced or extended together, in one step.

A store is a folder with a list of versions.  A version is a small file that
names, for each table, the folders its rows lie in.  New rows are first
written to folders that no version names; the version that names them is then
put in place under the next number, which either happens or doesn't.  So a stop at any
point leaves the version before, and whoever comes second with the same number
fails instead of undoing the first.  Older versions stay readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.sinks import write_table

#: Folders of a table before its smaller ones are merged.
MOST_PARTS = 40


class VersionedStore:
    """Named tables below ``root``, all as of the newest version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._paths = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._paths(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.number, self.tables = self._newest()

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        folder = self._paths(f"{self.root}/versions")
        if not self._files.exists(folder):
            return 0, {}
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        numbers = [int(name[:-5]) for name in names if name[:-5].isdigit() and name.endswith(".json")]
        if not numbers:
            return 0, {}
        stream = self._files.open(self._paths(f"{self.root}/versions/{max(numbers):010d}.json"))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return max(numbers), json.loads(text)

    def read(self, name: str) -> DataFrame | None:
        """The table's rows, or None if no version has it."""
        return self.spark.read.parquet(*self.tables[name]) if name in self.tables else None

    def write(self, name: str, rows: DataFrame) -> str:
        """Store ``rows`` in a new folder, which belongs to no version yet."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        write_table(rows, folder)
        return folder

    def commit(self, replaced: dict[str, list[str]] | None = None, extended: dict[str, str] | None = None) -> None:
        """Make the next version: tables that lie in other folders from now on, and tables with one more folder."""
        tables = self.tables | (replaced or {})
        for name, folder in (extended or {}).items():
            tables[name] = self._merged(name, [*tables.get(name, []), folder])
        number = self.number + 1
        draft = self._paths(f"{self.root}/drafts/{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps(tables, indent=1).encode()))
        stream.close()
        final = self._paths(f"{self.root}/versions/{number:010d}.json")
        self._files.mkdirs(final.getParent())
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"version {number} of {self.root} was made by another run; start again from it")
        self.number, self.tables = number, tables

    def _merged(self, name: str, folders: list[str]) -> list[str]:
        """The first folder, which holds most rows, and one for all that were added since, if these are many."""
        if len(folders) <= MOST_PARTS:
            return folders
        return [folders[0], self.write(name, self.spark.read.parquet(*folders[1:]))]
