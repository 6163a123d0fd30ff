"""Runnable comment-metric jobs over a JSON Lines comment dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsnap.plans import comments
from loadsnap.sinks.files import write_snapshot
from loadsnap.sources.comments import COMMENT_TYPES, parse_comments, read_comments


def comment_metrics_daily(spark: SparkSession, dump_path: str, output_root: str | None = None) -> DataFrame:
    """Both metrics from one read of the dump; with ``output_root`` the row is written there."""
    result = comments.comment_metrics(read_comments(spark, dump_path))
    if output_root is None:
        return result
    path = f"{output_root.rstrip('/')}/comment_metrics"
    write_snapshot(result.coalesce(1), path)
    return spark.read.parquet(path)


def comment_unique_authors(spark: SparkSession, dump_path: str) -> DataFrame:
    return comments.unique_authors(read_comments(spark, dump_path))


def comment_average_upvotes(spark: SparkSession, dump_path: str) -> DataFrame:
    return comments.average_upvotes(read_comments(spark, dump_path))


def approx_comment_unique_authors(spark: SparkSession, dump_path: str) -> DataFrame:
    return comments.approx_unique_authors(read_comments(spark, dump_path))


def ingest_comments(spark: SparkSession, dump_path: str, output_root: str) -> DataFrame:
    """Turn a JSON Lines dump into a table by day, and return the comment metrics of each day.

    ``<root>/comments`` holds the typed comments in a folder for each day; ``<root>/broken`` holds the lines that
    are no JSON object, unchanged. Every line goes to one of the two. A rerun replaces both.
    """
    root = output_root.rstrip("/")
    lines = parse_comments(spark.read.option("lineSep", "\n").text(dump_path))
    lines.where("not whole").select("value").write.mode("overwrite").option("lineSep", "\n").text(f"{root}/broken")
    # Rebalancing gives a small day one file and lets several tasks share a very large one.
    typed = lines.where("whole").select(*COMMENT_TYPES, "day").hint("rebalance", "day")
    write_snapshot(typed, f"{root}/comments", partition_by=["day"])
    return comments.comment_metrics_by_day(spark.read.schema(typed.schema).parquet(f"{root}/comments"))
