"""Incremental tenant refresh: fold only new load files into kept per-key state, then publish.

Every entity's load files arrive in its own folder. One streaming query per entity takes all files not
yet taken (``availableNow``) and stops (see ``streaming.maintain``). Their rows are merged into the entity's
kept state (keys, newest row, its ``load_date`` and the key's row count) under ``<state_root>/<entity>/``,
where only the months that they fall in are rewritten.

When all entities are folded, the snapshots of those that changed are written, staged and published
together, as the full refresh does it. A record under ``<state_root>/`` names the state that each
published snapshot shows. A run that stopped between folding and publishing is therefore completed by
the next one, even if no new file has arrived, and a run without anything new changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsnap.jobs.current import snapshot_path
from loadsnap.jobs.tenant import REFRESH_SCHEMA, in_parallel, publish_snapshots
from loadsnap.plans.entities import ENTITIES
from loadsnap.sinks.files import exists, list_files, read_text, write_snapshot, write_text_atomically
from loadsnap.streaming.maintain import ROWS, maintain_state
from loadsnap.streaming.partitioned import PartitionedVersions

PUBLISHED = "published.json"


def fold_entity(
    spark: SparkSession, entity: str, source: str, state_root: str, checkpoint_root: str
) -> PartitionedVersions | None:
    """The entity's kept state with all files of ``source`` folded in; None before its first file."""
    if not list_files(spark, source):
        return None
    return maintain_state(spark, entity, source, f"{state_root}/{entity}", f"{checkpoint_root}/{entity}")


def _totals(entity: str, state: PartitionedVersions | None) -> tuple[str, int, int]:
    if state is None:
        return entity, 0, 0
    totals = state.read().agg(F.coalesce(F.sum(ROWS), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("keys")).first()
    return entity, int(totals["rows"]), int(totals["keys"])


def refresh_incremental(
    spark: SparkSession,
    sources: Mapping[str, str],
    output_root: str,
    state_root: str,
    checkpoint_root: str,
    workers: int = 12,
) -> DataFrame:
    """Fold new files of every entity (``sources`` maps entity to its file folder) and publish.

    Returns the rows taken so far and the keys among them, by entity.
    """
    output_root, state_root, checkpoint_root = (p.rstrip("/") for p in (output_root, state_root, checkpoint_root))
    folded = in_parallel(
        lambda item: (item[0], fold_entity(spark, *item, state_root, checkpoint_root)), sources.items(), workers
    )
    states = dict(folded)
    record = f"{state_root}/{PUBLISHED}"
    published = json.loads(read_text(spark, record)) if exists(spark, record) else {}
    newest = {e: state.manifests()[-1] for e, state in states.items() if state is not None}
    changed = [e for e, version in newest.items() if published.get(e) != version]
    if changed:
        in_parallel(
            lambda e: write_snapshot(states[e].read().select(*ENTITIES[e].columns), snapshot_path(output_root, e)),
            changed,
            workers,
        )
        publish_snapshots(spark, output_root, changed, workers)
        write_text_atomically(spark, record, json.dumps(published | newest, sort_keys=True))
    return spark.createDataFrame(in_parallel(lambda item: _totals(*item), states.items(), workers), REFRESH_SCHEMA)
