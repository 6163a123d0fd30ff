"""The daily fact table for supply planning: one row per store, product and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsnap.functions.normalize import date_from_id
from loadsnap.plans.current import (
    INVENTORY_CURRENT_SQL,
    LOCATION_CURRENT_SQL,
    PASSENGER_CURRENT_SQL,
    PRICE_CURRENT_SQL,
    PRODUCT_CURRENT_SQL,
    PROMOTION_CURRENT_SQL,
    SALES_CURRENT_SQL,
)
from loadsnap.plans.pricing import with_list_price

KEYS = ("location_code", "product_code", "day")
SOLD = ("sales_quantity", "sales_revenue", "currency_code")


def store_product_day_facts(
    sales: DataFrame,
    inventory: DataFrame,
    price: DataFrame,
    promotion: DataFrame,
    location: DataFrame,
    product: DataFrame,
    passenger: DataFrame,
) -> DataFrame:
    """Sales, stock, list price, promotion use and passengers side by side, from current snapshots.

    A store, product and day has a row if it has a sale or a stock position; what is missing stays NULL.
    Sales and stock meet in one grouping, in which each has at most one row for a key.
    """
    sold = sales.select(
        "location_code", "product_code", F.col("sales_date").alias("day"), F.struct(*SOLD).alias("sold")
    )
    stock = inventory.select(
        "location_code", "product_code", date_from_id("date_id").alias("day"), F.struct("stock_quantity").alias("stock")
    )
    either = sold.unionByName(stock, allowMissingColumns=True).dropna(subset=list(KEYS))
    facts = either.groupBy(*KEYS).agg(
        F.first("sold", ignorenulls=True).alias("sold"), F.first("stock", ignorenulls=True).alias("stock")
    )
    promoted = promotion.groupBy("product_code", F.col("receipt_date").alias("day")).agg(
        F.sum("quantity").alias("promotion_quantity")
    )
    travelled = passenger.groupBy("region_name", date_from_id("tarihid").alias("day")).agg(
        F.sum("yolcusayisi").alias("passengers")
    )
    return (
        with_list_price(facts, "day", price)
        .join(promoted, ["product_code", "day"], "left")
        .join(location.select("location_code", "region_name"), "location_code", "left")
        .join(product.select("product_code", "hierarchy_1_code"), "product_code", "left")
        .join(travelled, ["region_name", "day"], "left")
        .select(
            *KEYS,
            "region_name",
            "hierarchy_1_code",
            *[F.col(f"sold.{c}") for c in SOLD],
            "stock.stock_quantity",
            "list_price",
            "list_currency",
            "promotion_quantity",
            "passengers",
        )
    )


_DAY_ID = "(year(f.day) * 10000 + month(f.day) * 100 + day(f.day))"

STORE_PRODUCT_DAY_FACTS_SQL = f"""
WITH s AS (SELECT *, sales_date AS day FROM ({SALES_CURRENT_SQL}) x),
i AS (SELECT *, try_strptime(lpad(date_id::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS day FROM ({INVENTORY_CURRENT_SQL}) x),
f AS (SELECT location_code, product_code, day, s.sales_quantity, s.sales_revenue, s.currency_code, i.stock_quantity
      FROM s FULL JOIN i USING (location_code, product_code, day)
      WHERE location_code IS NOT NULL AND product_code IS NOT NULL AND day IS NOT NULL),
p AS (SELECT f.location_code, f.product_code, f.day, p.price, p.currency
      FROM f JOIN ({PRICE_CURRENT_SQL}) p
        ON p.product_code = f.product_code AND p.location_code = f.location_code AND p.channel = 'RETAIL'
       AND p.price_type = 'LISTE' AND p.start_date_id <= {_DAY_ID} AND {_DAY_ID} <= p.end_date_id
      QUALIFY row_number() OVER (PARTITION BY f.location_code, f.product_code, f.day
        ORDER BY p.update_date_id DESC NULLS LAST, p.start_date_id DESC NULLS LAST, p.end_date_id DESC NULLS LAST,
                 p.price DESC NULLS LAST, p.currency DESC NULLS LAST) = 1)
SELECT f.location_code, f.product_code, f.day, l.region_name, g.hierarchy_1_code, f.sales_quantity, f.sales_revenue,
       f.currency_code, f.stock_quantity, p.price AS list_price, p.currency AS list_currency,
       m.quantity AS promotion_quantity, t.passengers
FROM f LEFT JOIN p USING (location_code, product_code, day)
LEFT JOIN (SELECT product_code, receipt_date, sum(quantity) AS quantity FROM ({PROMOTION_CURRENT_SQL}) x GROUP BY ALL) m
  ON m.product_code = f.product_code AND m.receipt_date = f.day
LEFT JOIN ({LOCATION_CURRENT_SQL}) l ON l.location_code = f.location_code
LEFT JOIN ({PRODUCT_CURRENT_SQL}) g ON g.product_code = f.product_code
LEFT JOIN (SELECT region_name, tarihid, sum(yolcusayisi)::BIGINT AS passengers
           FROM ({PASSENGER_CURRENT_SQL}) x GROUP BY ALL) t
  ON t.region_name = l.region_name AND t.tarihid = {_DAY_ID}
"""
