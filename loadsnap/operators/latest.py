"""Latest row per business key: version ranking, the rank filter and the projection.

A load history holds every delivered version of a business key. The current snapshot keeps,
for each distinct key (NULL key parts grouping together), the whole row carrying the greatest
version (``load_date``), a NULL version ranking below every value. Rows tied on the version are
resolved deterministically by the tie-break columns, descending with NULLs last; by default
these are all remaining output columns, so the winner is always one whole delivered row and
the result does not depend on input order or partitioning.

Plan shape: ``row_number() OVER (PARTITION BY key ORDER BY version DESC ...)`` filtered to 1.
Catalyst turns the literal ``= 1`` filter into a partial ``WindowGroupLimit`` that keeps one
row per key in every map partition *before* the hash exchange, so a hot key ships at most one
row per input partition, then a final ``WindowGroupLimit`` after the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from loadsnap.session import checkpoint_dir

RANK_COLUMN = "_version_rank"


def _columns(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def version_order(
    df: DataFrame,
    keys: Sequence[str],
    version: str = "load_date",
    tiebreak: Sequence[str] | None = None,
) -> list[Column]:
    """Newest-first ordering: version descending (NULL last), then the tie-break columns."""
    if tiebreak is None:
        skip = {c.lower() for c in keys} | {version.lower()}
        tiebreak = [
            f.name
            for f in df.schema.fields
            if f.name.lower() not in skip and not isinstance(f.dataType, MapType)
        ]
    return [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]


def rank_versions(
    df: DataFrame,
    keys: Sequence[str],
    version: str = "load_date",
    tiebreak: Sequence[str] | None = None,
    rank_col: str = RANK_COLUMN,
) -> DataFrame:
    """Number each key's rows 1..n, newest first (``row_number``; no gaps or repeats)."""
    window = Window.partitionBy(*_columns(keys)).orderBy(*version_order(df, keys, version, tiebreak))
    return df.withColumn(rank_col, F.row_number().over(window))


def keep_newest(ranked: DataFrame, rank_col: str = RANK_COLUMN) -> DataFrame:
    """Keep rank 1. The comparison stays a literal so Catalyst can infer the group limit."""
    return ranked.where(F.col(rank_col) == F.lit(1)).drop(rank_col)


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep a fixed, ordered column list."""
    return df.select(*_columns(columns))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str = "load_date",
    columns: Sequence[str | Column] | None = None,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """The newest whole row of every distinct key, projected to ``columns``.

    ``columns`` defaults to every input column except the version. Pass the version in
    ``columns`` to keep it (incremental state needs it).
    """
    if columns is None:
        columns = [c for c in df.columns if c.lower() != version.lower()]
    return project(keep_newest(rank_versions(df, keys, version, tiebreak)), columns)


def rank_versions_split(
    df: DataFrame,
    keys: Sequence[str],
    version: str = "load_date",
    tiebreak: Sequence[str] | None = None,
    rank_col: str = RANK_COLUMN,
) -> DataFrame:
    """``rank_versions`` for keys with very many rows: the same ranks, spread over tasks.

    Rows are range-partitioned in rank order, with their place in the input as the last criterion, so
    a key of any size is cut into even pieces, whether its rows are versions, ties or exact copies.
    Each piece is numbered by itself and starts after the rows that the key has in earlier partitions.
    Only the first key of a partition can have any, so there is at most one such offset for each
    partition, and their table is safe to broadcast.

    ``df`` must give its rows in the same order when a task is repeated, as a scan of files does. The
    partitioned rows are checkpointed, so all later steps see the same pieces.
    """
    checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    newest_first = [*version_order(df, keys, version, tiebreak), F.col("_place")]
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    pieces = placed.repartitionByRange(n, *_columns(keys), *newest_first)
    pieces = pieces.withColumn("_piece", F.spark_partition_id()).checkpoint()

    key = F.struct(*_columns(keys))  # never NULL itself, so NULL key parts match like values
    first = pieces.groupBy("_piece").agg(F.min(key).alias("_key")).select("_key").distinct()
    counts = pieces.select("_piece", key.alias("_key")).join(F.broadcast(first), "_key", "left_semi")
    earlier = Window.partitionBy("_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.groupBy("_key", "_piece")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_key", F.col("_piece").alias("_of"), F.sum("_rows").over(earlier).alias("_offset"))
        .where("_offset > 0")
    )
    within = F.row_number().over(Window.partitionBy("_piece", *_columns(keys)).orderBy(*newest_first))
    numbered = pieces.withColumn("_within", within)
    ranked = numbered.join(F.broadcast(offsets), (F.col("_piece") == F.col("_of")) & (key == F.col("_key")), "left")
    rank = F.col("_within") + F.coalesce("_offset", F.lit(0))
    return ranked.select(*df.columns, rank.cast("int").alias(rank_col))
