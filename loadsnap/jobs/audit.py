"""Runnable audit and data-quality jobs over one tenant's load histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsnap.plans import audit
from loadsnap.plans.current import current
from loadsnap.plans.entities import ENTITIES, SALES
from loadsnap.session import work_dir
from loadsnap.sinks.files import write_snapshot
from loadsnap.sources.tables import TableSource


def load_audit_by_load(spark: SparkSession, input_root: str) -> DataFrame:
    return audit.load_audit_by_load(TableSource(spark, input_root).read_all())


def load_quality_report(spark: SparkSession, input_root: str) -> DataFrame:
    return audit.load_quality_report(TableSource(spark, input_root).read_all())


def column_profile(spark: SparkSession, input_root: str) -> DataFrame:
    return audit.column_profile(TableSource(spark, input_root).read_all())


def referential_integrity_report(spark: SparkSession, input_root: str) -> DataFrame:
    source = TableSource(spark, input_root)
    needed = {e for ref in audit.REFERENCES for e in (ref[0], ref[2])}
    snapshots = {e: current(source.read(e), e) for e in needed}
    return audit.referential_integrity_report(snapshots)


def sales_quarantine(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Quarantined sales rows with their reason.

    The valid rows are written unchanged to ``<root>/sales/clean/`` and the quarantined rows
    with their reason to ``<root>/sales/quarantine/`` (``root`` defaults to a new folder under
    the session's shared checkpoint folder); the quarantined rows are returned.
    """
    valid, quarantined = audit.split_quarantine(TableSource(spark, input_root).read("sales"), SALES)
    root = (output_root or work_dir(spark, "quarantine")).rstrip("/")
    write_snapshot(valid, f"{root}/sales/clean")
    write_snapshot(quarantined, f"{root}/sales/quarantine")
    return spark.read.parquet(f"{root}/sales/quarantine")


def sales_tied_keys(spark: SparkSession, input_root: str) -> DataFrame:
    return audit.tied_keys(TableSource(spark, input_root).history(ENTITIES["sales"]), SALES)
