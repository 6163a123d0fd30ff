"""Interval islands: merge overlapping or touching date intervals within groups.

Gaps-and-islands with two running windows over one sort: the running maximum end of all
earlier intervals of the group, and a running count of interval starts that lie more than
one day after that maximum. Each group's intervals are sorted once; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, group: Sequence[str], start: str, end: str, island: str = "_island") -> DataFrame:
    """Add ``island``: a number shared by intervals that overlap or touch (transitively).

    ``start`` and ``end`` are date columns of inclusive day intervals.
    """
    order = Window.partitionBy(*group).orderBy(F.col(start), F.col(end))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.max(end).over(earlier)
    starts_island = (reach.isNull() | (F.datediff(F.col(start), reach) > 1)).cast("int")
    with_flag = df.withColumn("_starts_island", starts_island)
    return with_flag.withColumn(island, F.sum("_starts_island").over(upto)).drop("_starts_island")
