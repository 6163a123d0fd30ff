"""Version-history operators: one row per load, change detection and validity intervals.

All of them first reduce a history to one row per (key, load) with a partial group limit,
which collapses repeats and same-load ties map-side; the following per-key window then sees
at most one row per load of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsnap.operators.latest import keep_newest, rank_versions


def one_row_per_load(
    history: DataFrame,
    keys: Sequence[str],
    version: str = "load_date",
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per (key, non-NULL load); same-load rows resolved by the tie-break."""
    dated = history.where(F.col(version).isNotNull())
    return keep_newest(rank_versions(dated, list(keys) + [version], version, tiebreak))


def differs(columns: Sequence[str], window: Window) -> Column:
    """True when any column differs from the previous row of the window (NULL equals NULL)."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.lag(F.col(c)).over(window))
    return ~same


def changes(
    history: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    version: str = "load_date",
) -> DataFrame:
    """Per key, each load whose row differs in ``compared`` from the previous load's row.

    Adds ``previous_<version>`` and ``previous_<c>`` for every compared column.
    """
    per_load = one_row_per_load(history, keys, version)
    by_load = Window.partitionBy(*keys).orderBy(F.col(version).asc())
    out = per_load.withColumn("_first", F.row_number().over(by_load) == 1)
    out = out.withColumn("_changed", differs(compared, by_load))
    out = out.withColumn(f"previous_{version}", F.lag(version).over(by_load))
    for c in compared:
        out = out.withColumn(f"previous_{c}", F.lag(c).over(by_load))
    return out.where(~F.col("_first") & F.col("_changed")).drop("_first", "_changed")


def validity_intervals(
    history: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    version: str = "load_date",
) -> DataFrame:
    """Slowly changing dimension type 2: one row per distinct consecutive version of a key.

    A version equal (NULL-safe, exact) in every non-key column to the version kept before it
    is dropped; ``valid_from`` is its load, ``valid_to`` the next kept version's load (NULL for
    the last) and ``is_current`` marks the open interval.
    """
    payload = [c for c in columns if c not in keys]
    per_load = one_row_per_load(history, keys, version)
    by_load = Window.partitionBy(*keys).orderBy(F.col(version).asc())
    flagged = per_load.withColumn(
        "_keep", (F.row_number().over(by_load) == 1) | differs(payload, by_load)
    )
    kept = flagged.where(F.col("_keep")).drop("_keep")
    valid_to = F.lead(version).over(by_load)
    return kept.select(
        *columns,
        F.col(version).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
