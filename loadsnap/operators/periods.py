"""Which of many overlapping periods counts at a point: periods resolved to a timeline, and lookups on it.

Points are integers from 0, such as ``yyyyMMdd`` numbers or days. Comparing every point with every period of
its group would multiply a group of many periods with its points. Here each costs its own share only:

1. A period is covered by blocks whose lengths are powers of two and that start at multiples of their length,
   at most two of a length. Of the periods that share a block only the best one matters, so a grouping keeps that one,
   and a group of very many periods shrinks before the shuffle.
2. Blocks are nested or apart. Along the sorted block edges, the last block begun of each length tells what covers the
   stretch up to the next edge, and the best of those counts. This gives stretches that never overlap.
3. A point looks up the last stretch begun at or before it, in one pass over both in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Points are below 2**27, which covers ``yyyyMMdd`` numbers up to the year 9999.
LENGTHS = 28


def _blocks(start: Column, end: Column) -> Column:
    """The blocks (size, at) that cover ``start`` to ``end``, the end included; none if that is no period."""
    blocks = []
    for size in range(LENGTHS):
        low = F.shiftright(start + ((1 << size) - 1), size)
        high = F.shiftright(end + 1, size)
        block = lambda at: F.struct(F.lit(size).alias("size"), F.shiftleft(at, size).alias("at"))
        blocks.append(F.when((low < high) & (low % 2 == 1), block(low)))
        blocks.append(F.when((low + low % 2 < high) & (high % 2 == 1), block(high - 1)))
    return F.array_compact(F.array(*blocks))


def resolve_periods(periods: DataFrame, group: Sequence[str], start: str, end: str, best: str) -> DataFrame:
    """``group``, ``start``, ``end`` and ``best`` of stretches that do not overlap; NULLs in ``group`` are values.

    ``best`` is a struct column: the greatest of those that cover a point counts there. Points that no period covers are in no
    stretch. A period with a NULL bound, or that ends before it starts, covers nothing.
    """
    keys = [F.col(c) for c in group]
    bounds = [F.greatest(F.col(c).cast("long"), F.lit(low)) for c, low in ((start, 0), (end, -1))]
    known = periods.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    blocks = known.select(*keys, F.explode(_blocks(*bounds)).alias("_block"), F.col(best).alias("_best"))
    blocks = blocks.groupBy(*keys, "_block").agg(F.max("_best").alias("_best"))
    until = F.col("_block.at") + F.pow(F.lit(2), F.col("_block.size")).cast("long")
    edges = blocks.select(*keys, "_block.size", F.col("_block.at").alias("_at"), F.struct(until.alias("until"), "_best").alias("_open"))
    ends = edges.select(*keys, F.lit(None).cast("int").alias("size"), F.col("_open.until"), F.lit(None).cast(edges.schema["_open"].dataType))
    in_order = Window.partitionBy(*keys).orderBy("_at")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    begun = [F.last(F.when(F.col("size") == n, F.col("_open")), ignorenulls=True).over(so_far) for n in range(LENGTHS)]
    stretches = edges.union(ends).select(
        *keys, "_at", F.lead("_at").over(in_order).alias("_next"), *[b.alias(f"_{n}") for n, b in enumerate(begun)]
    )
    over = [F.when(F.col(f"_{n}.until") > F.col("_at"), F.col(f"_{n}._best")) for n in range(LENGTHS)]
    stretches = stretches.where("_next > _at").select(*keys, "_at", "_next", F.greatest(*over).alias(best))
    kinds = {f.name: f.dataType for f in periods.schema}
    return stretches.where(F.col(best).isNotNull()).select(
        *keys, F.col("_at").cast(kinds[start]).alias(start), (F.col("_next") - 1).cast(kinds[end]).alias(end), best
    )


def look_up(rows: DataFrame, point: str, group: Sequence[str], **timelines: DataFrame) -> DataFrame:
    """``rows`` with one column for each of ``timelines``: what it says at ``point`` for the row's group, or NULL.

    A timeline has the columns of ``group`` and then start, end and value, as ``resolve_periods`` gives them.
    """
    keys = [F.col(c) for c in group]
    others = F.struct(*[c for c in rows.columns if c not in group]).alias("_row")
    asked = rows.select(*keys, F.col(point).cast("long").alias("_at"), F.lit(1).alias("_turn"), others)
    for name, timeline in timelines.items():
        start, end, value = timeline.columns[len(group) :]
        stretch = F.struct(F.col(end).alias("end"), F.col(value).alias("value")).alias(f"_{name}")
        stretches = timeline.select(*keys, F.col(start).cast("long").alias("_at"), F.lit(0).alias("_turn"), stretch)
        asked = asked.unionByName(stretches, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = [F.last(f"_{name}", ignorenulls=True).over(so_far).alias(f"_{name}") for name in timelines]
    found = asked.select(*keys, "_at", "_row", *last).where("_row is not null")
    return found.select(
        *[F.col(c if c in group else f"_row.{c}") for c in rows.columns],
        *[F.when(F.col(f"_{n}.end") >= F.col("_at"), F.col(f"_{n}.value")).alias(n) for n in timelines],
    )
