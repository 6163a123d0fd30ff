"""Reading corpus tables, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A table of at most this many narrow rows (a few numbers each) is broadcast; it takes some
#: tens of MB. A larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_side(table: DataFrame) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if its row count allows it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not in the one-column table ``ids``; NULL keys stay."""
    gone = small_side(ids.select(F.col(key).alias("_gone")))
    return docs.join(gone, docs[key] == gone["_gone"], "left_anti")
