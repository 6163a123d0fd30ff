"""Batch-versioned output folders for streaming sinks.

Each micro-batch writes its complete result to a new folder ``<root>/v=<batch id>``; Spark's
``_SUCCESS`` marker, written at job commit, marks a version complete. Readers always take the
newest complete version, so a batch that fails half-way never hides the previous complete
output, and a replayed batch (same id after a restart) finds its version complete and skips
the write, which makes the sink idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsnap.sinks.files import exists, list_names, remove_own

PREFIX = "v="
KEEP_OWN_VERSIONS = 2


class VersionedOutput:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{PREFIX}{batch_id:012d}"

    def is_complete(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self.path(batch_id)}/_SUCCESS")

    def complete_versions(self) -> list[int]:
        ids = [int(n[len(PREFIX):]) for n in list_names(self.spark, self.root) if n.startswith(PREFIX)]
        return sorted(i for i in ids if self.is_complete(i))

    def latest_path(self, before: int | None = None) -> str | None:
        versions = [i for i in self.complete_versions() if before is None or i < before]
        return self.path(versions[-1]) if versions else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version, of those before the batch ``before`` if it is given."""
        latest = self.latest_path(before)
        return self.spark.read.parquet(latest) if latest else None

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as version ``batch_id`` unless that version is already complete."""
        if self.is_complete(batch_id):
            return False
        # A complete-mode batch has one partition per state-store partition however small the
        # state is; rebalancing lets adaptive execution merge small ones and split large ones.
        df.hint("rebalance").write.mode("overwrite").parquet(self.path(batch_id))
        self._written.append(batch_id)
        for old in self._written[:-KEEP_OWN_VERSIONS]:
            remove_own(self.spark, self.path(old))
        self._written = self._written[-KEEP_OWN_VERSIONS:]
        return True
