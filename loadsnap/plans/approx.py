"""Approximate reports over current sales, for data too large for exact distinct counts.

* Distinct products per store and month merge HyperLogLog sketches (``hll_sketch_agg``);
  a sketch has a fixed size, is built partially before the shuffle and, for small
  cardinalities, holds the exact list of hashed values, so small counts come out exact.
* Quantiles use ``percentile_approx``, whose mergeable summaries guarantee a rank error of
  at most n / accuracy.
* Heavy hitters count rows per product with map-side partial aggregation, so the shuffle
  carries at most one row per product and input partition, and compare each count with the
  grand total, a scalar subquery evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsnap.functions.normalize import month_id
from loadsnap.plans.current import PRODUCT_CURRENT_SQL, SALES_CURRENT_SQL

DISTINCT_SKETCH_LG_K = 12
QUANTILE_ACCURACY = 10000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_products_per_location(sales: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    return (
        sales.withColumn("sales_month", month_id("sales_date"))
        .groupBy("location_code", "sales_month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("product_code"), lg_k)).cast("double").alias("products_estimate"))
    )


def approx_sales_quantity_quantiles(
    sales: DataFrame, product: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    categories = product.where(F.col("product_code").isNotNull()).select("product_code", "hierarchy_1_code")
    values = sales.where(F.col("sales_quantity").isNotNull()).select("product_code", "sales_quantity")
    quantiles = F.percentile_approx("sales_quantity", [0.5, 0.9, 0.99], accuracy)
    per_category = (
        values.join(categories, "product_code", "left")
        .groupBy("hierarchy_1_code")
        .agg(F.count(F.lit(1)).alias("values"), quantiles.alias("_q"))
    )
    return per_category.select(
        "hierarchy_1_code",
        "values",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_hitter_products(sales: DataFrame, threshold: float = HEAVY_HITTER_SHARE) -> DataFrame:
    total = sales.select(F.count(F.lit(1))).scalar()
    counts = sales.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    share = (F.col("_rows") / total).cast("double")
    return counts.where(share >= threshold).select("product_code", share.alias("share_estimate"))


APPROX_DISTINCT_PRODUCTS_EXACT_SQL = f"""
SELECT location_code, (year(sales_date) * 100 + month(sales_date))::INTEGER AS sales_month,
       count(DISTINCT product_code)::DOUBLE AS products_estimate
FROM ({SALES_CURRENT_SQL}) s GROUP BY 1, 2
"""

APPROX_QUANTILE_VALUES_SQL = f"""
SELECT p.hierarchy_1_code, s.sales_quantity
FROM ({SALES_CURRENT_SQL}) s LEFT JOIN ({PRODUCT_CURRENT_SQL}) p ON p.product_code = s.product_code
WHERE s.sales_quantity IS NOT NULL
"""

HEAVY_HITTER_EXACT_SQL = f"""
SELECT product_code, count(*)::DOUBLE / (SELECT count(*) FROM ({SALES_CURRENT_SQL}) t) AS share
FROM ({SALES_CURRENT_SQL}) s WHERE product_code IS NOT NULL GROUP BY product_code
"""
