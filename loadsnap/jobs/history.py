"""Runnable history jobs: change log, SCD2 histories, version ranks and as-of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsnap.plans import history
from loadsnap.sources.tables import TableSource


def sales_change_log(spark: SparkSession, input_root: str) -> DataFrame:
    return history.sales_change_log(TableSource(spark, input_root).history("sales"))


def product_history(spark: SparkSession, input_root: str) -> DataFrame:
    return history.product_history(TableSource(spark, input_root).history("product"))


def location_history(spark: SparkSession, input_root: str) -> DataFrame:
    return history.location_history(TableSource(spark, input_root).history("location"))


def inventory_history(spark: SparkSession, input_root: str) -> DataFrame:
    return history.inventory_history(TableSource(spark, input_root).history("inventory"))


def price_current_diff(spark: SparkSession, input_root: str) -> DataFrame:
    return history.price_current_diff(TableSource(spark, input_root).history("price"))


def sales_version_rank(spark: SparkSession, input_root: str) -> DataFrame:
    return history.sales_version_rank(TableSource(spark, input_root).read("sales"))


def sales_current_as_of(spark: SparkSession, input_root: str, cutoff: str = history.DEFAULT_AS_OF) -> DataFrame:
    return history.sales_current_as_of(TableSource(spark, input_root).history("sales"), cutoff)


def sales_current_diff(
    spark: SparkSession,
    input_root: str,
    since: str = history.DEFAULT_DIFF_FROM,
    until: str = history.DEFAULT_DIFF_TO,
) -> DataFrame:
    return history.sales_current_diff(TableSource(spark, input_root).history("sales"), since, until)
