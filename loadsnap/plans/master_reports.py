"""Master-data, promotion and market-price summaries over the current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsnap.functions.normalize import normalized_code, ratio, travel_direction
from loadsnap.plans.current import (
    LOCATION_CURRENT_SQL,
    PASSENGER_CURRENT_SQL,
    PRODUCT_CURRENT_SQL,
    PRODUCT_MARKET_PRICE_CURRENT_SQL,
    PROMOTION_CURRENT_SQL,
    SUPPLIER_CURRENT_SQL,
)


def supplier_lead_time_summary(supplier: DataFrame) -> DataFrame:
    return supplier.groupBy("supplier_code").agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("links"),
        F.min("leadtime").alias("min_leadtime"),
        F.max("leadtime").alias("max_leadtime"),
        F.avg("leadtime").alias("avg_leadtime"),
    )


def products_without_supplier(product: DataFrame, supplier: DataFrame) -> DataFrame:
    linked = supplier.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("product_code"))
    return (
        product.where(F.col("product_code").isNotNull())
        .join(linked, "product_code", "left_anti")
        .select("product_code", "status", "hierarchy_1_code")
    )


def passenger_monthly_by_direction(passenger: DataFrame) -> DataFrame:
    return (
        passenger.withColumn("direction", travel_direction("giriscikis"))
        .withColumn("passenger_month", F.floor(F.col("tarihid") / 100).cast("int"))
        .groupBy("region_name", "passenger_month", "direction")
        .agg(F.sum("yolcusayisi").alias("passengers"), F.count_distinct("tarihid").alias("days"))
    )


def store_count_by_region(location: DataFrame) -> DataFrame:
    return location.groupBy("region_name", "location_category_name").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("capacity").alias("capacity")
    )


def product_hierarchy_rollup(product: DataFrame) -> DataFrame:
    """Product counts per hierarchy level and code, in one pass over the snapshot."""
    levels = F.array(
        *[F.struct(F.lit(i).alias("level"), F.col(f"hierarchy_{i}_code").alias("code")) for i in range(1, 5)]
    )
    active = (F.upper(F.trim(F.col("status"))) == F.lit("AKTIF")).cast("int")
    return (
        product.select(F.explode(levels).alias("h"), active.alias("_active"))
        .groupBy(F.col("h.level").alias("level"), F.col("h.code").alias("code"))
        .agg(F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("_active"), F.lit(0)).cast("long").alias("active_products"))
    )


def currency_code_normalization_report(sales_history: DataFrame) -> DataFrame:
    """Raw currency and unit spellings of every sales load with their normalised codes."""
    spellings = F.array(
        F.struct(F.lit("currency_code").alias("column_name"), F.col("currency_code").alias("raw_value")),
        F.struct(F.lit("sales_quantity_unit").alias("column_name"), F.col("sales_quantity_unit").alias("raw_value")),
    )
    counted = (
        sales_history.select(F.explode(spellings).alias("s"))
        .groupBy("s.column_name", "s.raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    normalized = normalized_code("raw_value")
    return counted.select(
        "column_name",
        "raw_value",
        normalized.alias("normalized"),
        "rows",
        F.coalesce(normalized != F.col("raw_value"), F.lit(False)).alias("changed"),
    )


def promotion_performance(promotion: DataFrame) -> DataFrame:
    return (
        promotion.withColumn("currency", normalized_code("currency_code"))
        .groupBy("promotion_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("quantity").alias("quantity"),
            F.sum("discount_amount_sales").cast("decimal(28,4)").alias("discount"),
            F.count_distinct("product_code").alias("products"),
            F.min("receipt_date").alias("first_date"),
            F.max("receipt_date").alias("last_date"),
        )
    )


def market_price_spread(market_price: DataFrame) -> DataFrame:
    observed = market_price.where(
        F.col("TarihID").isNotNull() & F.col("UrunKod").isNotNull() & F.col("PiyasaTLTutar").isNotNull()
    )
    spread = observed.groupBy("TarihID", "UrunKod").agg(
        F.count_distinct("FiyatLokasyonID").alias("locations"),
        F.min("PiyasaTLTutar").alias("min_price"),
        F.max("PiyasaTLTutar").alias("max_price"),
    )
    ratio_expr = F.when(F.col("min_price") > 0, ratio("max_price", "min_price") - F.lit(1.0))
    return spread.withColumn("spread_ratio", ratio_expr)


SUPPLIER_LEAD_TIME_SUMMARY_SQL = f"""
SELECT supplier_code, count(DISTINCT product_id) AS products, count(*) AS links,
       min(leadtime) AS min_leadtime, max(leadtime) AS max_leadtime, avg(leadtime) AS avg_leadtime
FROM ({SUPPLIER_CURRENT_SQL}) s GROUP BY supplier_code
"""

PRODUCTS_WITHOUT_SUPPLIER_SQL = f"""
SELECT product_code, status, hierarchy_1_code
FROM ({PRODUCT_CURRENT_SQL}) p
WHERE product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({SUPPLIER_CURRENT_SQL}) s WHERE s.product_id = p.product_code)
"""

PASSENGER_MONTHLY_BY_DIRECTION_SQL = f"""
SELECT region_name, (tarihid // 100)::INTEGER AS passenger_month,
       CASE upper(translate(trim(giriscikis), 'İıŞşÇçĞğÖöÜü', 'IiSsCcGgOoUu'))
            WHEN 'GIRIS' THEN 'arrival' WHEN 'CIKIS' THEN 'departure' ELSE 'unknown' END AS direction,
       sum(yolcusayisi) AS passengers, count(DISTINCT tarihid) AS days
FROM ({PASSENGER_CURRENT_SQL}) p
GROUP BY 1, 2, 3
"""

STORE_COUNT_BY_REGION_SQL = f"""
SELECT region_name, location_category_name, count(*) AS stores, sum(capacity) AS capacity
FROM ({LOCATION_CURRENT_SQL}) l GROUP BY 1, 2
"""

PRODUCT_HIERARCHY_ROLLUP_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i} AS level, hierarchy_{i}_code AS code, count(*) AS products,
       count(*) FILTER (WHERE upper(trim(status)) = 'AKTIF') AS active_products
FROM ({PRODUCT_CURRENT_SQL}) p GROUP BY hierarchy_{i}_code"""
    for i in range(1, 5)
)

CURRENCY_CODE_NORMALIZATION_REPORT_SQL = """
SELECT column_name, raw_value, upper(trim(raw_value)) AS normalized, count(*) AS rows,
       coalesce(upper(trim(raw_value)) <> raw_value, false) AS changed
FROM (SELECT 'currency_code' AS column_name, currency_code AS raw_value FROM input_sales
      UNION ALL
      SELECT 'sales_quantity_unit', sales_quantity_unit FROM input_sales)
GROUP BY column_name, raw_value
"""

PROMOTION_PERFORMANCE_SQL = f"""
SELECT promotion_id, upper(trim(currency_code)) AS currency, count(*) AS rows, sum(quantity) AS quantity,
       sum(discount_amount_sales)::DECIMAL(28,4) AS discount, count(DISTINCT product_code) AS products,
       min(receipt_date) AS first_date, max(receipt_date) AS last_date
FROM ({PROMOTION_CURRENT_SQL}) p GROUP BY 1, 2
"""

MARKET_PRICE_SPREAD_SQL = f"""
SELECT TarihID, UrunKod, count(DISTINCT FiyatLokasyonID) AS locations, min(PiyasaTLTutar) AS min_price,
       max(PiyasaTLTutar) AS max_price,
       CASE WHEN min(PiyasaTLTutar) > 0
            THEN max(PiyasaTLTutar)::DOUBLE / min(PiyasaTLTutar)::DOUBLE - 1 END AS spread_ratio
FROM ({PRODUCT_MARKET_PRICE_CURRENT_SQL}) m
WHERE TarihID IS NOT NULL AND UrunKod IS NOT NULL AND PiyasaTLTutar IS NOT NULL
GROUP BY TarihID, UrunKod
"""
