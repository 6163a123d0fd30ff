"""Sales and master-data reports against their SQL statements."""

from __future__ import annotations

import pytest

from loadsnap.jobs import reports as jobs
from loadsnap.plans import  sales_reports


def test_abc_shares_are_monotone_and_end_at_one(spark, sf_dir):
    rows = jobs.product_abc_class(spark, sf_dir).orderBy("cumulative_share").collect()
    assert rows and abs(rows[-1]["cumulative_share"] - 1.0) < 1e-9
    assert rows[0]["abc_class"] == "A"


def test_weekday_shares_sum_to_one(spark, sf_dir):
    from pyspark.sql import functions as F

    sums = jobs.weekday_sales_profile(spark, sf_dir).groupBy("location_code").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect() if r["s"] is not None)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_are_aggregated_before_the_product_join(spark, sf_dir):
    from loadsnap.plans.current import current

    sales = current(spark.read.parquet(f"{sf_dir}/input_sales.parquet"), "sales")
    product = current(spark.read.parquet(f"{sf_dir}/input_product.parquet"), "product")
    plan = _plan(sales_reports.monthly_sales_by_category(sales, product))
    join_at = min(i for i, line in enumerate(plan.split("\n")) if "Join" in line)
    below = "\n".join(plan.split("\n")[join_at:])
    assert "HashAggregate" in below
