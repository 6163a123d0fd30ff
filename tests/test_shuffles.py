"""Reports read and shuffle their tables no more often than they need to."""

from __future__ import annotations

from loadsnap.jobs import reports
from loadsnap.plans import deliveries, facts
from loadsnap.plans.entities import SALES


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_read_sales_and_stock_once(spark, small_dir):
    both = [reports.snapshot(spark, small_dir, e) for e in ("sales", "inventory")]
    others = ("price", "promotion", "location", "product", "passenger")
    others = [reports.snapshot(spark, small_dir, e).localCheckpoint() for e in others]
    assert plan(facts.store_product_day_facts(*both, *others)).count("FileScan parquet") == 2


def test_known_prices_need_only_the_keys_of_sales(spark, small_dir):
    assert "sales_revenue" not in plan(reports.price_known_at_sale(spark, small_dir))


def test_key_gaps_read_the_history_once(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/input_sales.parquet")
    assert plan(deliveries.key_gaps(sales, SALES)).count("FileScan parquet") == 1


def test_unchanged_loads_of_distinct_rows_take_one_shuffle(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/input_sales.parquet").distinct().localCheckpoint()
    assert plan(deliveries.unchanged_loads(sales, SALES, repeats=False)).count("Exchange ") == 1
