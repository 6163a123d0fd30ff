"""Partitioned, manifest-versioned outputs for keyed streams: rewrite only touched partitions.

The table holds one row per key and is the stream's only state. It is split by a partition
expression derived from the key (for dated keys, the month), and a batch rewrites only the
partitions its keys fall into: their old rows and the new ones, combined to one row per key. Daily
loads with restatements reaching back a few weeks touch a few months, so a batch costs the
size of those months instead of the whole table.

Layout under the output root::

    data/batch=<id>/output_part=<p>/...   partition folders written by batch <id>
    manifest/v=<id>.json                  partition -> folder for every partition

A manifest is written last, through a temporary name and a rename, so readers always see a
complete set of folders. A replayed batch finds its manifest and writes nothing; a batch that
fails before its manifest leaves the previous manifest in force.

Folders that later manifests no longer name stay behind, since a reader may still hold an older
manifest. ``sweep`` keeps those of the newest manifests and deletes the others that this object wrote;
``outdated`` lists all of them, for a retention job that looks after the output of earlier runs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadsnap.sinks.files import exists, list_names, read_text, remove_own, write_text_atomically

PART = "output_part"
NULL_PART = "none"


def part_of(partition: Column) -> Column:
    return F.coalesce(partition.cast("string"), F.lit(NULL_PART))


class PartitionedVersions:
    """``stored`` names the columns in the files if they are more than those that readers see (``schema``)."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, stored: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.stored = stored or schema
        self._written: set[int] = set()

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self.root}/manifest/v={batch_id:012d}.json"

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.root}/data/batch={batch_id:012d}"

    def has(self, batch_id: int) -> bool:
        return exists(self.spark, self._manifest_path(batch_id))

    def manifests(self) -> list[int]:
        names = list_names(self.spark, f"{self.root}/manifest")
        return sorted(int(n[2:-5]) for n in names if n.startswith("v=") and n.endswith(".json"))

    def current(self, before: int | None = None) -> dict[str, str]:
        ids = [i for i in self.manifests() if before is None or i < before]
        if not ids:
            return {}
        return json.loads(read_text(self.spark, self._manifest_path(ids[-1])))

    def read(
        self, parts: Sequence[str] | None = None, before: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        manifest = self.current(before)
        folders = [f for p, f in manifest.items() if parts is None or p in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _write_manifest(self, batch_id: int, parts: dict[str, str]) -> None:
        write_text_atomically(self.spark, self._manifest_path(batch_id), json.dumps(parts, sort_keys=True))

    def replace(self, batch_id: int, touched: Sequence[str], rows: DataFrame, partition: Column) -> None:
        """Make ``rows`` the whole content of the ``touched`` partitions as of ``batch_id``."""
        previous = self.current(before=batch_id)
        out = self._batch_path(batch_id)
        self._written.add(batch_id)
        tagged = rows.select(*self.stored.fieldNames(), part_of(partition).alias(PART))
        # Rebalancing on the partition lets adaptive execution write one file for a small
        # partition and split a large one over several tasks.
        tagged.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(out)
        written = {n.split("=", 1)[1] for n in list_names(self.spark, out) if n.startswith(f"{PART}=")}
        parts = dict(previous)
        for p in touched:
            if p in written:
                parts[p] = f"{out}/{PART}={p}"
            else:
                parts.pop(p, None)
        self._write_manifest(batch_id, parts)

    def touched(self, rows: DataFrame, partition: Column) -> list[str]:
        return [r[0] for r in rows.select(part_of(partition)).distinct().collect()]

    def merge(
        self, rows: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame], partition: Column
    ) -> list[str]:
        """Add ``rows`` to the table; ``combine`` makes one row per key of old and new ones. Returns the touched partitions."""
        touched = self.touched(rows, partition)
        old = self.read(touched, before=batch_id, schema=self.stored)
        both = old.unionByName(rows.select(*self.stored.fieldNames()))
        self.replace(batch_id, touched, combine(both), partition)
        return touched

    def outdated(self, keep: int = 2) -> dict[int, list[str]]:
        """By batch, the folders and manifests that the ``keep`` newest manifests do not need.

        Folders of a batch that stopped before its manifest are among them, unless a later run may still
        complete it: those of the newest batch stay until the next one is published.
        """
        ids = self.manifests()
        kept = ids[-keep:]
        needed = {f for i in kept for f in json.loads(read_text(self.spark, self._manifest_path(i))).values()}
        found: dict[int, list[str]] = {i: [self._manifest_path(i)] for i in ids if i not in kept}
        for name in list_names(self.spark, f"{self.root}/data"):
            batch = int(name.split("=", 1)[1]) if name.startswith("batch=") else None
            if batch is None or not ids or batch > ids[-1]:
                continue
            parts = [f"{self._batch_path(batch)}/{n}" for n in list_names(self.spark, self._batch_path(batch))]
            stale = [p for p in parts if f"/{PART}=" in p and p not in needed]
            if batch not in kept and not needed & set(parts):
                stale = [self._batch_path(batch)]
            if stale:
                found.setdefault(batch, []).extend(stale)
        return found

    def sweep(self, keep: int = 2) -> list[str]:
        """Delete what is ``outdated`` and was written by this object; returns the deleted paths.

        Manifests go before the folders that they name, so no reader finds one that it cannot follow.
        """
        gone = [path for batch, paths in self.outdated(keep).items() if batch in self._written for path in paths]
        for path in sorted(gone, key=lambda p: not p.endswith(".json")):
            remove_own(self.spark, path)
        return gone
