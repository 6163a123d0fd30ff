"""Runnable jobs on the deliveries of one tenant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadsnap.jobs.tenant import EXTRA_VIEWS, in_parallel, refresh_tenant
from loadsnap.plans import deliveries
from loadsnap.plans.entities import ENTITIES
from loadsnap.session import saved, work_dir
from loadsnap.sinks.files import write_snapshot
from loadsnap.sources.tables import TableSource


def load_freshness_by_table(spark: SparkSession, input_root: str, at: dt.datetime | None = None) -> DataFrame:
    """Newest load, recent loads and age of every table, to notice a missing delivery."""
    return deliveries.load_freshness(TableSource(spark, input_root).read_all([*ENTITIES, *EXTRA_VIEWS]), at)


def sales_restatement_lag(spark: SparkSession, input_root: str) -> DataFrame:
    return deliveries.sales_restatement_lag(TableSource(spark, input_root).history("sales"))


def business_key_gaps(spark: SparkSession, input_root: str) -> DataFrame:
    return deliveries.business_key_gaps(TableSource(spark, input_root).read_all())


def load_history_compact(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Write every history without repeated rows and unchanged deliveries; returns the counts.

    Each goes to ``<root>/input_<entity>.parquet``, so the root can serve as an input root itself.
    ``output_root`` defaults to a new folder under the session's shared checkpoint folder.
    """
    source = TableSource(spark, input_root)
    target = TableSource(spark, output_root or work_dir(spark, "compacted"))
    def compact(entity: str) -> tuple[str, int, int, int, int]:
        spec, history = ENTITIES[entity], source.read(entity)
        distinct = saved(history.distinct(), "distinct-rows")
        unchanged = saved(deliveries.unchanged_loads(distinct, spec, repeats=False), "unchanged-loads")
        write_snapshot(deliveries.compacted(distinct, unchanged, spec, repeats=False), target.path(entity))
        rows, dropped, kept = history.count(), unchanged.count(), target.read(entity).count()
        return entity, rows, rows - dropped - kept, dropped, kept

    counts = in_parallel(compact, ENTITIES, len(ENTITIES))
    return spark.createDataFrame(
        counts, "entity string, input_rows long, repeated_rows long, unchanged_rows long, kept_rows long"
    )


def load_withdrawal(
    spark: SparkSession, input_root: str, load: dt.datetime | None = None, output_root: str | None = None
) -> DataFrame:
    """Take one faulty load out of all tables and publish the snapshots as if it had never come.

    ``load`` defaults to the load with the most sales rows. Under the root, ``history/`` gets the
    remaining rows, ``withdrawn/`` those of the load and ``current/`` the snapshots. ``output_root``
    defaults to a new folder under the session's shared checkpoint folder.
    """
    source = TableSource(spark, input_root)
    root = (output_root or work_dir(spark, "withdrawal")).rstrip("/")
    remaining, withdrawn = TableSource(spark, f"{root}/history"), TableSource(spark, f"{root}/withdrawn")
    load = load or deliveries.fullest_load(source.read("sales"))

    def split(entity: str) -> None:
        rows = source.read(entity)
        write_snapshot(rows.where(~deliveries.of_load(load)), remaining.path(entity))
        write_snapshot(rows.where(deliveries.of_load(load)), withdrawn.path(entity))

    in_parallel(split, ENTITIES, len(ENTITIES))
    current = refresh_tenant(spark, f"{root}/current", input_root=f"{root}/history").select("entity", "current_rows")
    effects = None
    for entity, spec in ENTITIES.items():
        effect = deliveries.withdrawal_effect(source.read(entity), spec, load)
        effects = effect if effects is None else effects.unionByName(effect)
    return effects.join(current, "entity")
