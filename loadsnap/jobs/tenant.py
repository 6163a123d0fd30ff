"""Tenant refresh: all twelve snapshots computed, written and published in one run.

Phases, so a failure never damages what readers already use:

1. read every ``<prefix><entity>`` table (catalog or files) and expose it as ``vw_<entity>``;
2. compute each snapshot from its view and replace ``<root>/<entity>/<entity>_current/``;
3. compact each written snapshot into exactly one Parquet file in a staging folder;
4. only when all twelve are staged, move each file to ``<root>/<entity>/<entity>_current.parquet``.

Phases 2 and 3 submit the twelve tables' Spark jobs concurrently from a small thread pool,
so small tables do not leave the cluster idle while a large one runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loadsnap.jobs.current import published_path, snapshot_path
from loadsnap.plans.current import current
from loadsnap.plans.entities import ENTITIES
from loadsnap.session import work_dir
from loadsnap.sinks.files import (
    export_single_file,
    publish_staged,
    remove_own,
    stage_single_file,
    staging_folder,
    write_snapshot,
)
from loadsnap.sources.tables import TableSource, register_views

# Inputs of a tenant that are exposed to SQL but have no known key and get no snapshot.
EXTRA_VIEWS = ("price_location",)

REFRESH_SCHEMA = StructType(
    [
        StructField("entity", StringType(), False),
        StructField("input_rows", LongType(), False),
        StructField("current_rows", LongType(), False),
    ]
)


def in_parallel(fn, items: Iterable, workers: int) -> list:
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(fn, items))


def publish_snapshots(spark: SparkSession, root: str, entities: Iterable[str], workers: int = 12) -> None:
    """Publish the written snapshots of ``entities`` as one file each.

    All files are staged before any is moved to its name, so a failure leaves every published file as
    it was.
    """
    staging = {e: staging_folder(published_path(root, e)) for e in entities}
    try:
        staged = in_parallel(
            lambda e: stage_single_file(
                spark.read.parquet(snapshot_path(root, e)), published_path(root, e), staging[e]
            ),
            staging,
            workers,
        )
    except Exception:
        for folder in staging.values():
            remove_own(spark, folder)
        raise
    publish_staged(spark, staged)


def refresh_tenant(
    spark: SparkSession,
    output_root: str,
    input_root: str | None = None,
    database: str | None = None,
    prefix: str = "input_",
    entities: Iterable[str] | None = None,
    single_file: bool = True,
    workers: int = 12,
    extra_views: Iterable[str] = EXTRA_VIEWS,
    keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Refresh every snapshot of one tenant; returns (entity, input_rows, current_rows).

    ``extra_views`` names further inputs exposed to SQL as ``vw_<name>`` when they exist,
    without a snapshot of their own. ``keys`` names business keys that differ from the usual ones.
    """
    names = list(entities or ENTITIES)
    source = TableSource(spark, root=input_root, database=database, prefix=prefix)
    register_views(source.read_all(names))
    register_views({e: source.read(e) for e in extra_views if source.exists(e)})
    root = output_root.rstrip("/")

    def write(entity: str) -> tuple[str, int, int]:
        history = spark.table(f"vw_{entity}")
        write_snapshot(current(history, entity, (keys or {}).get(entity)), snapshot_path(root, entity))
        return entity, history.count(), spark.read.parquet(snapshot_path(root, entity)).count()

    counts = in_parallel(write, names, workers)

    if single_file:
        publish_snapshots(spark, root, names, workers)

    return spark.createDataFrame(counts, REFRESH_SCHEMA)


def tenant_current_refresh(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Refresh the tenant whose tables lie under ``input_root``.

    Without ``output_root`` the snapshots go to a new folder under the session's shared
    checkpoint folder.
    """
    return refresh_tenant(spark, output_root or work_dir(spark, "tenant"), input_root=input_root)


def current_single_file_export(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Publish current sales as exactly one Parquet file ``<root>/sales/sales_current.parquet``.

    Returns the published file's rows, read alone.
    """
    root = (output_root or work_dir(spark, "export")).rstrip("/")
    target = published_path(root, "sales")
    export_single_file(current(TableSource(spark, input_root).read("sales"), "sales"), target)
    return spark.read.parquet(target)


def _counts_sql(entity: str) -> str:
    spec = ENTITIES[entity]
    keys = ", ".join(spec.sources.get(k, k) for k in spec.keys)
    return (
        f"SELECT '{entity}' AS entity, count(*) AS input_rows, "
        f"count(DISTINCT row({keys})) AS current_rows FROM {spec.table}"
    )


TENANT_CURRENT_COUNTS_SQL = "\nUNION ALL\n".join(_counts_sql(e) for e in ENTITIES)
