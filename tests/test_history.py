"""History reports against SQL and their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadsnap.jobs import current as current_jobs
from loadsnap.jobs import history as jobs
from loadsnap.plans import history
from tests.conftest import assert_same_rows


def test_sales_change_log(spark, sf_dir, duck):
    assert_same_rows(jobs.sales_change_log(spark, sf_dir), duck, history.SALES_CHANGE_LOG_SQL)


def test_location_history(spark, sf_dir, duck):
    assert_same_rows(jobs.location_history(spark, sf_dir), duck, history.LOCATION_HISTORY_SQL)


def test_inventory_history(spark, sf_dir, duck):
    assert_same_rows(jobs.inventory_history(spark, sf_dir), duck, history.INVENTORY_HISTORY_SQL)


def test_price_current_diff(spark, sf_dir, duck):
    assert_same_rows(jobs.price_current_diff(spark, sf_dir), duck, history.PRICE_CURRENT_DIFF_SQL)


def test_product_history(spark, sf_dir, duck):
    df = jobs.product_history(spark, sf_dir)
    assert_same_rows(df, duck, history.PRODUCT_HISTORY_SQL)
    # Law: current rows equal the snapshot for keys that have a dated load.
    snapshot = current_jobs.product_current(spark, sf_dir)
    current_rows = df.where("is_current").drop("valid_from", "valid_to", "is_current")
    dated = spark.read.parquet(f"{sf_dir}/input_product.parquet").where("load_date IS NOT NULL")
    dated_keys = dated.select("product_code").distinct()
    expected = snapshot.join(dated_keys, snapshot.product_code.eqNullSafe(dated_keys.product_code), "left_semi")
    assert current_rows.exceptAll(expected).count() == 0
    assert expected.exceptAll(current_rows).count() == 0


def test_sales_version_rank(spark, sf_dir, duck):
    df = jobs.sales_version_rank(spark, sf_dir)
    raw = spark.read.parquet(f"{sf_dir}/input_sales.parquet")
    assert df.count() == raw.count()
    keys = ["product_code", "location_code", "sales_date"]
    stats = df.groupBy(*keys).agg(F.count("*").alias("n"), F.max("version_rank").alias("mx"),
                                  F.count_distinct("version_rank").alias("d"), F.min("version_rank").alias("mn"))
    assert stats.where("n != mx OR n != d OR mn != 1").count() == 0
    assert_same_rows(df, duck, history.SALES_VERSION_RANK_SQL)
    top = df.where("version_rank = 1").drop("version_rank", "load_date")
    assert top.exceptAll(current_jobs.sales_current(spark, sf_dir)).count() == 0


def test_sales_current_as_of(spark, sf_dir, duck):
    assert_same_rows(jobs.sales_current_as_of(spark, sf_dir), duck, history.SALES_CURRENT_AS_OF_SQL)
    late = jobs.sales_current_as_of(spark, sf_dir, "2100-01-01 00:00:00")
    assert late.exceptAll(current_jobs.sales_current(spark, sf_dir)).count() == 0


def test_sales_current_diff(spark, sf_dir, duck):
    assert_same_rows(jobs.sales_current_diff(spark, sf_dir), duck, history.SALES_CURRENT_DIFF_SQL)
