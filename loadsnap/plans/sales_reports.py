"""Sales reports over the current snapshots.

Inputs are snapshots as ``plans.current`` builds them. Currency codes are trimmed and
upper-cased before grouping, and amounts in different currencies are never added. Reports
that need product attributes first aggregate sales down to one row per product (and the
report's other grouping columns), then join the product snapshot, so the join and its
shuffle see aggregated rows rather than sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsnap.functions.normalize import (
    change_ratio,
    date_from_id,
    iso_weekday,
    month_id,
    normalized_code,
    ratio,
)
from loadsnap.operators.running import running_total
from loadsnap.plans.current import PRODUCT_CURRENT_SQL, SALES_CURRENT_SQL

TOP_K = 10


def _with_currency(sales: DataFrame) -> DataFrame:
    return sales.withColumn("currency", normalized_code("currency_code"))


def _category_of(product: DataFrame) -> DataFrame:
    return product.where(F.col("product_code").isNotNull()).select("product_code", "hierarchy_1_code")


def daily_sales_by_location(sales: DataFrame) -> DataFrame:
    return (
        _with_currency(sales)
        .groupBy("location_code", "sales_date", "currency")
        .agg(
            F.sum("sales_quantity").alias("quantity"),
            F.sum("sales_revenue").cast("decimal(28,4)").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def monthly_sales_by_category(sales: DataFrame, product: DataFrame) -> DataFrame:
    per_product = (
        _with_currency(sales)
        .withColumn("sales_month", month_id("sales_date"))
        .groupBy("sales_month", "product_code", "currency")
        .agg(F.sum("sales_quantity").alias("quantity"), F.sum("sales_revenue").alias("revenue"))
    )
    return (
        per_product.join(_category_of(product), "product_code", "left")
        .groupBy("sales_month", "hierarchy_1_code", "currency")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
            F.count("product_code").alias("products"),
        )
    )


def top_products_per_location(sales: DataFrame, k: int = TOP_K) -> DataFrame:
    totals = (
        sales.where(F.col("location_code").isNotNull() & F.col("product_code").isNotNull())
        .groupBy("location_code", "product_code")
        .agg(F.sum("sales_quantity").alias("total_quantity"))
        .where(F.col("total_quantity").isNotNull())
    )
    order = Window.partitionBy("location_code").orderBy(F.col("total_quantity").desc(), F.col("product_code").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(k)).select(
        "location_code", F.col("rank").cast("int"), "product_code", "total_quantity"
    )


def gross_margin_by_category(sales: DataFrame, product: DataFrame) -> DataFrame:
    per_product = (
        _with_currency(sales)
        .where(F.col("sales_revenue").isNotNull() & F.col("purchase_amount").isNotNull())
        .groupBy("product_code", "currency")
        .agg(F.sum("sales_revenue").alias("revenue"), F.sum("purchase_amount").alias("purchase"))
    )
    grouped = (
        per_product.join(_category_of(product), "product_code", "left")
        .groupBy("hierarchy_1_code", "currency")
        .agg(
            F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
            F.sum("purchase").cast("decimal(28,4)").alias("purchase"),
        )
    )
    margin = (F.col("revenue") - F.col("purchase")).cast("decimal(28,4)")
    return grouped.select(
        "hierarchy_1_code",
        "currency",
        "revenue",
        "purchase",
        margin.alias("margin"),
        ratio(margin, "revenue").alias("margin_rate"),
    )


def product_abc_class(sales: DataFrame) -> DataFrame:
    """A/B/C class of each product by cumulative share of total lira revenue."""
    revenue = (
        _with_currency(sales)
        .where(
            (F.col("currency") == "TRY") & F.col("product_code").isNotNull() & F.col("sales_revenue").isNotNull()
        )
        .groupBy("product_code")
        .agg(F.sum("sales_revenue").cast("decimal(28,4)").alias("revenue"))
    )
    ranked = running_total(revenue, [F.col("revenue").desc(), F.col("product_code").asc()], "revenue")
    share = ratio("running_total", "grand_total")
    abc = (
        F.when((share <= 0.8) | (F.col("position") == 1), F.lit("A"))
        .when(share <= 0.95, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select("product_code", "revenue", share.alias("cumulative_share"), abc.alias("abc_class"))


def sales_trailing_7day(sales: DataFrame) -> DataFrame:
    keyed = sales.where(
        F.col("product_code").isNotNull() & F.col("location_code").isNotNull() & F.col("sales_date").isNotNull()
    ).withColumn("_day", F.unix_date("sales_date"))
    week = Window.partitionBy("product_code", "location_code").orderBy("_day").rangeBetween(-6, 0)
    return keyed.select(
        "product_code", "location_code", "sales_date", F.sum("sales_quantity").over(week).alias("quantity_7d")
    )


def sales_year_over_year(sales: DataFrame) -> DataFrame:
    monthly = (
        _with_currency(sales)
        .withColumn("sales_month", month_id("sales_date"))
        .groupBy("location_code", "sales_month", "currency")
        .agg(F.sum("sales_revenue").cast("decimal(28,4)").alias("revenue"))
    )
    prior = monthly.select(
        F.col("location_code").alias("_p_location"),
        (F.col("sales_month") + 100).alias("_p_month"),
        F.col("currency").alias("_p_currency"),
        F.col("revenue").alias("prior_revenue"),
    )
    joined = monthly.join(
        prior,
        F.col("location_code").eqNullSafe(F.col("_p_location"))
        & (F.col("sales_month") == F.col("_p_month"))
        & F.col("currency").eqNullSafe(F.col("_p_currency")),
        "left",
    )
    return joined.select(
        "location_code",
        "sales_month",
        "currency",
        "revenue",
        "prior_revenue",
        change_ratio("revenue", "prior_revenue").alias("growth"),
    )


def weekday_sales_profile(sales: DataFrame) -> DataFrame:
    per_day = (
        sales.where(F.col("location_code").isNotNull() & F.col("sales_date").isNotNull())
        .withColumn("weekday", iso_weekday("sales_date"))
        .groupBy("location_code", "weekday")
        .agg(F.sum("sales_quantity").alias("quantity"))
    )
    store_total = F.sum("quantity").over(Window.partitionBy("location_code"))
    return per_day.select("location_code", "weekday", "quantity", ratio("quantity", store_total).alias("share"))


def return_rate_by_product(sales: DataFrame) -> DataFrame:
    q = F.col("sales_quantity")
    per_product = (
        sales.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0.0)).alias("sold_quantity"),
            F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0.0)).alias("returned_quantity"),
        )
    )
    return per_product.withColumn("return_rate", ratio("returned_quantity", "sold_quantity"))


def delisted_products_with_sales(sales: DataFrame, product: DataFrame) -> DataFrame:
    delisted = product.where(
        (F.col("is_delist") == F.lit(True)) & F.col("exit_date_id").isNotNull() & F.col("product_code").isNotNull()
    ).select("product_code", "exit_date_id", date_from_id("exit_date_id").alias("_exit_date"))
    late = sales.join(delisted, "product_code").where(F.col("sales_date") > F.col("_exit_date"))
    return late.groupBy("product_code", "exit_date_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.sum("sales_quantity").alias("late_quantity"),
        F.max("sales_date").alias("last_sales_date"),
    )


_CUR = "upper(trim(currency_code))"

DAILY_SALES_BY_LOCATION_SQL = f"""
SELECT location_code, sales_date, {_CUR} AS currency, sum(sales_quantity) AS quantity,
       sum(sales_revenue)::DECIMAL(28,4) AS revenue, count(*) AS lines
FROM ({SALES_CURRENT_SQL}) s
GROUP BY location_code, sales_date, {_CUR}
"""

MONTHLY_SALES_BY_CATEGORY_SQL = f"""
SELECT (year(s.sales_date) * 100 + month(s.sales_date))::INTEGER AS sales_month, p.hierarchy_1_code,
       upper(trim(s.currency_code)) AS currency, sum(s.sales_quantity) AS quantity,
       sum(s.sales_revenue)::DECIMAL(28,4) AS revenue, count(DISTINCT s.product_code) AS products
FROM ({SALES_CURRENT_SQL}) s
LEFT JOIN ({PRODUCT_CURRENT_SQL}) p ON p.product_code = s.product_code
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_PER_LOCATION_SQL = f"""
SELECT location_code, rank::INTEGER AS rank, product_code, total_quantity FROM (
  SELECT location_code, product_code, total_quantity,
         row_number() OVER (PARTITION BY location_code ORDER BY total_quantity DESC, product_code ASC) AS rank
  FROM (SELECT location_code, product_code, sum(sales_quantity) AS total_quantity
        FROM ({SALES_CURRENT_SQL}) s
        WHERE location_code IS NOT NULL AND product_code IS NOT NULL
        GROUP BY location_code, product_code)
  WHERE total_quantity IS NOT NULL)
WHERE rank <= 10
"""

GROSS_MARGIN_BY_CATEGORY_SQL = f"""
SELECT hierarchy_1_code, currency, revenue, purchase, (revenue - purchase)::DECIMAL(28,4) AS margin,
       CASE WHEN revenue = 0 THEN NULL ELSE (revenue - purchase)::DOUBLE / revenue::DOUBLE END AS margin_rate
FROM (
  SELECT p.hierarchy_1_code, upper(trim(s.currency_code)) AS currency,
         sum(s.sales_revenue)::DECIMAL(28,4) AS revenue, sum(s.purchase_amount)::DECIMAL(28,4) AS purchase
  FROM ({SALES_CURRENT_SQL}) s
  LEFT JOIN ({PRODUCT_CURRENT_SQL}) p ON p.product_code = s.product_code
  WHERE s.sales_revenue IS NOT NULL AND s.purchase_amount IS NOT NULL
  GROUP BY 1, 2)
"""

PRODUCT_ABC_CLASS_SQL = f"""
WITH r AS (
  SELECT product_code, sum(sales_revenue)::DECIMAL(28,4) AS revenue
  FROM ({SALES_CURRENT_SQL}) s
  WHERE upper(trim(currency_code)) = 'TRY' AND product_code IS NOT NULL AND sales_revenue IS NOT NULL
  GROUP BY product_code),
c AS (
  SELECT product_code, revenue,
         sum(revenue) OVER (ORDER BY revenue DESC, product_code ASC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
           / sum(revenue) OVER ()::DOUBLE AS cumulative_share,
         row_number() OVER (ORDER BY revenue DESC, product_code ASC) AS pos
  FROM r)
SELECT product_code, revenue, cumulative_share,
       CASE WHEN cumulative_share <= 0.8 OR pos = 1 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END
         AS abc_class
FROM c
"""

SALES_TRAILING_7DAY_SQL = f"""
SELECT product_code, location_code, sales_date,
       sum(sales_quantity) OVER (PARTITION BY product_code, location_code ORDER BY sales_date
                                 RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS quantity_7d
FROM ({SALES_CURRENT_SQL}) s
WHERE product_code IS NOT NULL AND location_code IS NOT NULL AND sales_date IS NOT NULL
"""

SALES_YEAR_OVER_YEAR_SQL = f"""
WITH m AS (
  SELECT location_code, (year(sales_date) * 100 + month(sales_date))::INTEGER AS sales_month,
         upper(trim(currency_code)) AS currency, sum(sales_revenue)::DECIMAL(28,4) AS revenue
  FROM ({SALES_CURRENT_SQL}) s GROUP BY 1, 2, 3)
SELECT a.location_code, a.sales_month, a.currency, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 OR a.revenue IS NULL THEN NULL
            ELSE a.revenue::DOUBLE / b.revenue::DOUBLE - 1 END AS growth
FROM m a LEFT JOIN m b
  ON a.location_code IS NOT DISTINCT FROM b.location_code
 AND b.sales_month + 100 = a.sales_month
 AND a.currency IS NOT DISTINCT FROM b.currency
"""

WEEKDAY_SALES_PROFILE_SQL = f"""
WITH d AS (
  SELECT location_code, isodow(sales_date)::INTEGER AS weekday, sum(sales_quantity) AS quantity
  FROM ({SALES_CURRENT_SQL}) s
  WHERE location_code IS NOT NULL AND sales_date IS NOT NULL
  GROUP BY 1, 2)
SELECT location_code, weekday, quantity,
       CASE WHEN sum(quantity) OVER (PARTITION BY location_code) = 0 THEN NULL
            ELSE quantity / sum(quantity) OVER (PARTITION BY location_code) END AS share
FROM d
"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
SELECT product_code, sold_quantity, returned_quantity,
       CASE WHEN sold_quantity = 0 THEN NULL ELSE returned_quantity / sold_quantity END AS return_rate
FROM (
  SELECT product_code,
         coalesce(sum(CASE WHEN sales_quantity > 0 THEN sales_quantity END), 0.0) AS sold_quantity,
         coalesce(-sum(CASE WHEN sales_quantity < 0 THEN sales_quantity END), 0.0) AS returned_quantity
  FROM ({SALES_CURRENT_SQL}) s WHERE product_code IS NOT NULL GROUP BY product_code)
"""

DELISTED_PRODUCTS_WITH_SALES_SQL = f"""
SELECT p.product_code, p.exit_date_id, count(*) AS late_rows, sum(s.sales_quantity) AS late_quantity,
       max(s.sales_date) AS last_sales_date
FROM ({PRODUCT_CURRENT_SQL}) p
JOIN ({SALES_CURRENT_SQL}) s ON s.product_code = p.product_code
WHERE p.is_delist AND p.exit_date_id IS NOT NULL
  AND s.sales_date > try_strptime(lpad(p.exit_date_id::VARCHAR, 8, '0'), '%Y%m%d')::DATE
GROUP BY p.product_code, p.exit_date_id
"""
