"""Readers for load-history tables, from a catalog namespace or from Parquet files.

A tenant's tables are named ``<prefix><entity>`` (prefix ``input_`` by default). They live
either in a catalog namespace (``spark.read.table``) or as Parquet under an input root
(``<root>/<prefix><entity>.parquet``, a file or a folder of part files). Reads are lazy and
read the whole table; Catalyst prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from loadsnap.plans.entities import ENTITIES, EntitySpec


class TableSource:
    """Where one tenant's load-history tables live."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        prefix: str = "input_",
    ):
        if (root is None) == (database is None):
            raise ValueError("give exactly one of root (files) or database (catalog)")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.database = database
        self.prefix = prefix

    def path(self, entity: str) -> str:
        return f"{self.root}/{self.prefix}{entity}.parquet"

    def read(self, entity: str) -> DataFrame:
        """The whole load history of one entity."""
        if self.database is not None:
            return read_table(self.spark, self.database, entity, self.prefix)
        return self.spark.read.parquet(self.path(entity))

    def history(self, spec: EntitySpec | str) -> DataFrame:
        """The entity's history under its snapshot column names, with the version column."""
        spec = ENTITIES[spec] if isinstance(spec, str) else spec
        return spec.conform(self.read(spec.name))

    def read_all(self, entities: Iterable[str] | None = None) -> dict[str, DataFrame]:
        return {e: self.read(e) for e in (entities or ENTITIES)}

    def exists(self, entity: str) -> bool:
        if self.database is not None:
            return self.spark.catalog.tableExists(f"{self.database}.{self.prefix}{entity}")
        from loadsnap.sinks.files import exists

        return exists(self.spark, self.path(entity))


def read_table(spark: SparkSession, database: str, entity: str, prefix: str = "input_") -> DataFrame:
    """Read ``<database>.<prefix><entity>`` from the session catalog in full."""
    return spark.read.table(f"{database}.{prefix}{entity}")


def register_views(frames: Mapping[str, DataFrame], prefix: str = "vw_") -> list[str]:
    """Expose each frame to SQL as a temporary view ``<prefix><entity>``."""
    names = []
    for entity, df in frames.items():
        name = f"{prefix}{entity}"
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
