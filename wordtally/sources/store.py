"""A versioned table kept as Parquet folders plus a commit log.

Each commit writes a complete new version to a fresh folder below
``<root>/data`` and then one small record of it to ``<root>/_log/v=<n>``.  Readers take the highest version
that has a log record, so they see either the old or the new table, never a
mix: a half-written data folder has no record, and Spark's commit protocol
makes a record appear only once its file is complete.  Records also name the
batch that produced the version, so replaying a batch after a stop is a
no-op.  Everything is written and read through Spark, so the root can be any
shared file system Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    """Versioned table under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.json(f"{self.root}/_log")
        except AnalysisException:
            return None

    def _records(self) -> list[tuple[int, str]]:
        log = self._log()
        if log is None:
            return []
        return [(int(r["v"]), r["batch_id"]) for r in log.select("v", "batch_id").collect()]

    def version(self) -> int:
        """Latest committed version, 0 when nothing was committed."""
        return max((v for v, _ in self._records()), default=0)

    def applied(self, batch_id: str) -> bool:
        """True when a version produced by ``batch_id`` was committed."""
        return any(b == batch_id for _, b in self._records())

    def applied_batches(self) -> set[str]:
        return {b for _, b in self._records()}

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: latest), or ``None`` if empty."""
        version = self.version() if version is None else version
        if version == 0:
            return None
        record = self._log().where(F.col("v") == version).select("folder").first()
        return self.spark.read.parquet(f"{self.root}/data/{record['folder']}")

    def commit(self, df: DataFrame, batch_id: str) -> int:
        """Write ``df`` as the next version, produced by ``batch_id``.

        A batch that was already committed is skipped.  Data that a stopped
        commit left without a record is never read.  Of two writers racing for
        the same version the second fails on the existing record.
        """
        if self.applied(batch_id):
            return self.version()
        version = self.version() + 1
        folder = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.root}/data/{folder}")
        record = self.spark.createDataFrame([(batch_id, folder)], "batch_id STRING, folder STRING")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_log/v={version}")
        return version
