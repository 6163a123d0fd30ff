"""Running totals over a global order, computed in parallel.

A window without ``PARTITION BY`` runs in one task. Here the rows are range-partitioned on
the order instead, each partition computes its local running sums, and a tiny table of
per-partition totals (one row per partition, so its size is bounded by the partition count
and it is safe to broadcast) supplies the offsets. The range-partitioned rows are
checkpointed first, so both uses see the same partition assignment even if a task is
retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_range_part"


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``running_total`` (inclusive), ``position`` (1-based) and ``grand_total``.

    ``order`` must be a total order (break ties with a unique column).
    """
    spark = df.sparkSession
    from loadsnap.session import checkpoint_dir

    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)

    local = Window.partitionBy(PART).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.withColumn("_local_total", F.sum(value).over(upto)).withColumn(
        "_local_position", F.row_number().over(local)
    )

    parts = ranged.groupBy(PART).agg(
        F.coalesce(F.sum(value), F.lit(0)).alias("_part_total"),
        F.count(F.lit(1)).alias("_part_rows"),
    )
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = parts.select(
        PART,
        F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset_total"),
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_offset_rows"),
        F.sum("_part_total").over(everything).alias("grand_total"),
    )
    return (
        with_local.join(F.broadcast(offsets), PART)
        .withColumn("running_total", F.col("_local_total") + F.col("_offset_total"))
        .withColumn("position", F.col("_local_position") + F.col("_offset_rows"))
        .drop(PART, "_local_total", "_local_position", "_offset_total", "_offset_rows")
    )
