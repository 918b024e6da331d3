"""Fitted tables and models that later runs find again.

Each save makes a new version folder, `<root>/<name>/<time>-<id>`, and marks it once
it is complete.  Readers take the latest marked version, so they never see half a
table, a failed run costs nothing, and an earlier version can be loaded again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_COMPLETE"


class FittedStore:
    """Versions of named tables and pipeline models under one folder.

    The folder may be in any store that Spark writes to.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table or model, oldest first."""
        path, files = self._path(name)
        if not files.exists(path):
            return []
        found = [status.getPath().getName() for status in files.listStatus(path)]
        return sorted(v for v in found if files.exists(self._path(name, v, COMPLETE)[0]))

    def _save(self, name: str, write: Callable[[str], None]) -> str:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write(f"{self.root}/{name}/{version}/data")
        mark, files = self._path(name, version, COMPLETE)
        files.create(mark).close()
        return version

    def _latest(self, name: str, version: str | None) -> str:
        known = self.versions(name)
        if not known or version not in (None, *known):
            raise LookupError(f"no saved {name} {version or ''} in {self.root}")
        return f"{self.root}/{name}/{version or known[-1]}/data"

    def save_table(self, name: str, table: DataFrame) -> str:
        """Save a table as a new version and return the version's name."""
        return self._save(name, table.write.parquet)

    def load_table(self, name: str, version: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self._latest(name, version))

    def save_model(self, name: str, model: PipelineModel) -> str:
        """Save a fitted pipeline as a new version and return the version's name."""
        return self._save(name, model.save)

    def load_model(self, name: str, version: str | None = None) -> PipelineModel:
        return PipelineModel.load(self._latest(name, version))

    def table(self, name: str, fit: Callable[[], DataFrame]) -> DataFrame:
        """The latest saved table; fitted and saved first if there is none."""
        if not self.versions(name):
            self.save_table(name, fit())
        return self.load_table(name)

    def model(self, name: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
        """The latest saved model; fitted and saved first if there is none."""
        if not self.versions(name):
            self.save_model(name, fit())
        return self.load_model(name)
