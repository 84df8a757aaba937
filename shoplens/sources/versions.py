"""Several tables published as one: readers see either all new tables or all old ones.

Each version is a folder of its own below ``versions``.  It counts once a marker named after it lies in
``published``, and readers take the version with the highest marker.  Creating one small file is the whole
switch, which every file system does at once.  If writing or checking fails, no marker is made and the old tables stay.
Versions are never deleted here; remove the older ones when no reader uses them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class PublishedTables:
    """The tables published below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _files(self):
        context = self.spark.sparkContext
        marks = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/published")
        return marks, marks.getFileSystem(context._jsc.hadoopConfiguration())

    def _published(self) -> list[str]:
        """Names of the markers, the latest last: a number of fixed width, then the version's own name."""
        marks, files = self._files()
        return sorted(f.getPath().getName() for f in files.listStatus(marks)) if files.exists(marks) else []

    def read(self, name: str) -> DataFrame:
        """A table of the latest published version."""
        published = self._published()
        if not published:
            raise FileNotFoundError(f"nothing is published in {self.folder}")
        return self.spark.read.parquet(f"{self.folder}/versions/{published[-1]}/{name}")

    def publish(self, tables: dict[str, DataFrame], check: Callable[[dict[str, DataFrame]], None]) -> None:
        """Write all ``tables``, call ``check`` with what was written, and publish them unless it raises."""
        published = self._published()
        number = int(published[-1].split("-")[0]) + 1 if published else 1
        version = f"{number:09d}-{uuid.uuid4().hex[:12]}"
        written = {}
        for name, table in tables.items():
            path = f"{self.folder}/versions/{version}/{name}"
            table.write.parquet(path)
            written[name] = self.spark.read.schema(table.schema).parquet(path)
        check(written)
        marks, files = self._files()
        files.create(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marks, version), False).close()
