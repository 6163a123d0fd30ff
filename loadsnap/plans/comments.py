"""Comment metrics: unique authors and average upvotes, exact and approximate.

Both exact metrics come from one aggregation over one scan: the distinct count is planned
as a two-level aggregation (per author, then global), both levels partial before their
shuffle. The approximate distinct count merges fixed-size HyperLogLog sketches, so its
memory per task stays bounded however large the dump is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's bucket count: relative standard error about 0.8%.
SKETCH_LG_K = 14


def comment_metrics(comments: DataFrame, author: str = "author", upvotes: str = "ups") -> DataFrame:
    return comments.agg(
        F.count_distinct(author).alias("unique_authors"),
        F.avg(upvotes).cast("double").alias("average_upvotes"),
    )


def comment_metrics_by_day(comments: DataFrame) -> DataFrame:
    """Comments, unique authors and average upvotes of each day; comments without a time form the NULL day."""
    return comments.groupBy("day").agg(
        F.count("*").alias("comments"),
        F.count_distinct("author").alias("unique_authors"),
        F.avg("ups").cast("double").alias("average_upvotes"),
    )


def unique_authors(comments: DataFrame, author: str = "author") -> DataFrame:
    return comments.agg(F.count_distinct(author).alias("unique_authors"))


def average_upvotes(comments: DataFrame, upvotes: str = "ups") -> DataFrame:
    return comments.agg(F.avg(upvotes).cast("double").alias("average_upvotes"))


def approx_unique_authors(comments: DataFrame, author: str = "author", lg_k: int = SKETCH_LG_K) -> DataFrame:
    sketch = F.hll_sketch_agg(F.col(author), lg_k)
    return comments.agg(F.hll_sketch_estimate(sketch).cast("double").alias("unique_authors_estimate"))


COMMENT_METRICS_SQL = """
SELECT count(DISTINCT author) AS unique_authors, avg(ups)::DOUBLE AS average_upvotes FROM comments
"""
UNIQUE_AUTHORS_SQL = "SELECT count(DISTINCT author) AS unique_authors FROM comments"
AVERAGE_UPVOTES_SQL = "SELECT avg(ups)::DOUBLE AS average_upvotes FROM comments"
