"""Runnable snapshot jobs: read one entity's load history, compute the snapshot and write it.

Each job takes the input root holding ``input_<entity>.parquet``. The snapshot replaces
``<output_root>/<entity>/<entity>_current/`` (a new folder under the session's shared
checkpoint folder when no root is given) and the written rows are returned, read back so
nothing is computed twice. For a lazy snapshot to build on, use ``plans.current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsnap.plans.current import current
from loadsnap.session import work_dir
from loadsnap.sinks.files import write_snapshot
from loadsnap.sources.tables import TableSource


def snapshot_path(output_root: str, entity: str) -> str:
    return f"{output_root.rstrip('/')}/{entity}/{entity}_current"


def published_path(output_root: str, entity: str) -> str:
    return f"{output_root.rstrip('/')}/{entity}/{entity}_current.parquet"


def run_snapshot(spark: SparkSession, input_root: str, entity: str, output_root: str | None = None) -> DataFrame:
    snapshot = current(TableSource(spark, input_root).read(entity), entity)
    path = snapshot_path(output_root or work_dir(spark, "snapshots"), entity)
    write_snapshot(snapshot, path)
    return spark.read.parquet(path)


def inventory_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "inventory", output_root)


def location_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "location", output_root)


def passenger_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "passenger", output_root)


def price_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "price", output_root)


def product_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "product", output_root)


def product_market_price_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "product_market_price", output_root)


def promotion_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "promotion", output_root)


def sales_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "sales", output_root)


def supplier_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "supplier", output_root)


def employee_count_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "employee_count", output_root)


def cash_register_count_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "cash_register_count", output_root)


def location_area_current(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    return run_snapshot(spark, input_root, "location_area", output_root)
