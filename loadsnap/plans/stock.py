"""Stock reports: implied receipts, days of cover and stockout days.

Inventory positions are keyed by store, product and ``yyyyMMdd`` day; they are paired with
current sales of the same store, product and day through equi-joins on those three columns
(or on store and product plus a bounded day range for the 28-day cover window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsnap.functions.normalize import date_from_id, ratio
from loadsnap.operators.latest import latest_per_key
from loadsnap.plans.current import INVENTORY_CURRENT_SQL, SALES_CURRENT_SQL, SUPPLIER_CURRENT_SQL

COVER_WINDOW_DAYS = 28
#: Smaller transfers are rounding errors.
SMALLEST_MOVE = 0.000001
# Smaller orders are rounding errors.
SMALLEST_ORDER = 0.000001


def _positions(inventory: DataFrame) -> DataFrame:
    return inventory.where(
        F.col("location_code").isNotNull()
        & F.col("product_code").isNotNull()
        & F.col("date_id").isNotNull()
        & F.col("stock_quantity").isNotNull()
    )


def _daily_sold(sales: DataFrame) -> DataFrame:
    return sales.where(
        F.col("location_code").isNotNull() & F.col("product_code").isNotNull() & F.col("sales_date").isNotNull()
    ).select(
        F.col("location_code").alias("_loc"),
        F.col("product_code").alias("_prod"),
        F.col("sales_date").alias("_sale_day"),
        F.col("sales_quantity").alias("_qty"),
    )


def implied_stock_receipts(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """receipts(d) = stock(d) - stock(d-1) + sold(d), for days with a previous-day position."""
    positions = _positions(inventory).withColumn("_day", date_from_id("date_id")).where(F.col("_day").isNotNull())
    by_day = Window.partitionBy("location_code", "product_code").orderBy("_day")
    paired = (
        positions.withColumn("_prev_day", F.lag("_day").over(by_day))
        .withColumn("previous_stock", F.lag("stock_quantity").over(by_day))
        .where(F.col("_prev_day") == F.date_sub(F.col("_day"), 1))
    )
    sold = _daily_sold(sales)
    joined = paired.join(
        sold,
        (F.col("location_code") == F.col("_loc"))
        & (F.col("product_code") == F.col("_prod"))
        & (F.col("_day") == F.col("_sale_day")),
        "left",
    )
    sold_qty = F.coalesce(F.col("_qty"), F.lit(0.0))
    return joined.select(
        "location_code",
        "product_code",
        "date_id",
        "previous_stock",
        "stock_quantity",
        sold_qty.alias("sold"),
        (F.col("stock_quantity") - F.col("previous_stock") + sold_qty).alias("receipts"),
    )


def stock_cover_days(inventory: DataFrame, sales: DataFrame, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Last known stock per store and product against its average daily sales before that day."""
    latest = latest_per_key(
        _positions(inventory),
        ["location_code", "product_code"],
        version="date_id",
        columns=["location_code", "product_code", "date_id", "stock_quantity"],
        tiebreak=["stock_quantity"],
    ).withColumn("stock_date", date_from_id("date_id"))
    sold = _daily_sold(sales)
    joined = latest.join(
        sold,
        (F.col("location_code") == F.col("_loc"))
        & (F.col("product_code") == F.col("_prod"))
        & (F.col("_sale_day") <= F.col("stock_date"))
        & (F.col("_sale_day") > F.date_sub(F.col("stock_date"), window_days)),
        "left",
    )
    per_pair = joined.groupBy("location_code", "product_code", "stock_date", "stock_quantity").agg(
        (F.coalesce(F.sum("_qty"), F.lit(0.0)) / F.lit(float(window_days))).alias("avg_daily_quantity")
    )
    cover = F.when(F.col("avg_daily_quantity") > 0, ratio("stock_quantity", "avg_daily_quantity"))
    return per_pair.select(
        "location_code", "product_code", "stock_date", "stock_quantity", "avg_daily_quantity", cover.alias("cover_days")
    )


def stock_transfer_proposal(inventory: DataFrame, sales: DataFrame, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Which stores should send surplus stock of a product to stores that will run short of it.

    Surplus and shortage are measured against the sales of ``window_days``. Both are lined up by size, end to end; where a
    store's surplus lies beside another's shortage, that quantity moves. The ends of both lines cut the product's
    goods into stretches, each of one sender and one receiver, so stores are never paired up to find them.
    """
    needed = F.greatest(F.col("avg_daily_quantity"), F.lit(0.0)) * window_days
    over = (F.col("stock_quantity") - needed).alias("_over")
    stores = stock_cover_days(inventory, sales, window_days).select("product_code", "location_code", over).where("_over <> 0")
    side = stores.select("product_code", "location_code", (F.col("_over") > 0).alias("_sends"), F.abs("_over").alias("_size"))
    by_size = Window.partitionBy("product_code", "_sends").orderBy(F.desc("_size"), "location_code")
    ends = side.withColumn("_end", F.sum("_size").over(by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    line = Window.partitionBy("product_code").orderBy("_end", "_sends")
    onwards = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    store_of = lambda sends: F.first(F.when(F.col("_sends") == sends, F.col("location_code")), ignorenulls=True).over(onwards)
    return ends.select(
        "product_code",
        store_of(True).alias("from_location"),
        store_of(False).alias("to_location"),
        (F.col("_end") - F.lag("_end", 1, 0.0).over(line)).alias("quantity"),
    ).where(f"quantity >= {SMALLEST_MOVE} and from_location is not null and to_location is not null")


def replenishment_proposal(inventory: DataFrame, sales: DataFrame, supplier: DataFrame) -> DataFrame:
    """What to order per store and product, and from whom, so that stock lasts until the delivery.

    The supplier with the shortest lead time delivers; the order covers the average daily sales until
    then, less the stock. Without a usable supplier the order is NULL, so that the gap is seen.
    """
    usable = supplier.where("product_id is not null and supplier_code is not null and leadtime >= 0")
    fastest = usable.groupBy(F.col("product_id").alias("product_code")).agg(
        F.min(F.struct("leadtime", "supplier_code")).alias("best")
    )
    needed = F.col("avg_daily_quantity") * F.col("best.leadtime") - F.col("stock_quantity")
    return (
        stock_cover_days(inventory, sales)
        .drop("cover_days")
        .join(fastest, "product_code", "left")
        .select(
            "location_code",
            "product_code",
            "stock_date",
            "stock_quantity",
            "avg_daily_quantity",
            "best.supplier_code",
            "best.leadtime",
            F.when(needed < SMALLEST_ORDER, 0.0).otherwise(needed).alias("order_quantity"),
        )
    )


def stockout_days(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    out = (
        inventory.where(
            F.col("location_code").isNotNull()
            & F.col("product_code").isNotNull()
            & F.col("date_id").isNotNull()
            & (F.col("stock_quantity") <= 0)
        )
        .withColumn("_day", date_from_id("date_id"))
    )
    selling = _daily_sold(sales).where(F.col("_qty") > 0).select("_loc", "_prod", "_sale_day")
    joined = out.join(
        selling,
        (F.col("location_code") == F.col("_loc"))
        & (F.col("product_code") == F.col("_prod"))
        & (F.col("_day") == F.col("_sale_day")),
        "left",
    )
    return joined.groupBy("location_code", "product_code").agg(
        F.count(F.lit(1)).alias("stockout_days"), F.count("_sale_day").alias("days_with_sales")
    )


_DAY = "try_strptime(lpad(i.date_id::VARCHAR, 8, '0'), '%Y%m%d')::DATE"

IMPLIED_STOCK_RECEIPTS_SQL = f"""
WITH i AS (
  SELECT *, {_DAY} AS d FROM ({INVENTORY_CURRENT_SQL}) i
  WHERE location_code IS NOT NULL AND product_code IS NOT NULL AND date_id IS NOT NULL
    AND stock_quantity IS NOT NULL),
p AS (
  SELECT *, lag(d) OVER w AS prev_d, lag(stock_quantity) OVER w AS previous_stock
  FROM i WHERE d IS NOT NULL
  WINDOW w AS (PARTITION BY location_code, product_code ORDER BY d))
SELECT p.location_code, p.product_code, p.date_id, p.previous_stock, p.stock_quantity,
       coalesce(s.sales_quantity, 0.0) AS sold,
       p.stock_quantity - p.previous_stock + coalesce(s.sales_quantity, 0.0) AS receipts
FROM p LEFT JOIN ({SALES_CURRENT_SQL}) s
  ON s.location_code = p.location_code AND s.product_code = p.product_code AND s.sales_date = p.d
WHERE p.prev_d = p.d - INTERVAL 1 DAY
"""

STOCK_COVER_DAYS_SQL = f"""
WITH i AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_code, product_code
                                 ORDER BY date_id DESC, stock_quantity DESC) AS rn
    FROM ({INVENTORY_CURRENT_SQL}) x
    WHERE location_code IS NOT NULL AND product_code IS NOT NULL AND date_id IS NOT NULL
      AND stock_quantity IS NOT NULL)
  WHERE rn = 1),
j AS (
  SELECT i.location_code, i.product_code, {_DAY} AS stock_date, i.stock_quantity,
         coalesce(sum(s.sales_quantity), 0.0) / 28.0 AS avg_daily_quantity
  FROM i LEFT JOIN ({SALES_CURRENT_SQL}) s
    ON s.location_code = i.location_code AND s.product_code = i.product_code
   AND s.sales_date <= {_DAY} AND s.sales_date > {_DAY} - INTERVAL 28 DAY
  GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN avg_daily_quantity > 0 THEN stock_quantity / avg_daily_quantity END AS cover_days
FROM j
"""

STOCK_TRANSFER_PROPOSAL_SQL = f"""
WITH o AS (
  SELECT product_code, location_code, stock_quantity - 28 * greatest(avg_daily_quantity, 0) AS q FROM ({STOCK_COVER_DAYS_SQL}) c),
e AS (
  SELECT *, abs(q) AS size, sum(abs(q)) OVER (PARTITION BY product_code, q > 0 ORDER BY abs(q) DESC, location_code) AS last
  FROM o WHERE q <> 0)
SELECT a.product_code, a.location_code AS from_location, b.location_code AS to_location,
       least(a.last, b.last) - greatest(a.last - a.size, b.last - b.size) AS quantity
FROM e a JOIN e b ON a.product_code = b.product_code AND a.q > 0 AND b.q < 0
WHERE least(a.last, b.last) - greatest(a.last - a.size, b.last - b.size) >= {SMALLEST_MOVE}
"""

REPLENISHMENT_PROPOSAL_SQL = f"""
SELECT c.location_code, c.product_code, c.stock_date, c.stock_quantity, c.avg_daily_quantity,
       s.supplier_code, s.leadtime,
       CASE WHEN avg_daily_quantity * leadtime - stock_quantity < 0.000001 THEN 0.0
            ELSE avg_daily_quantity * leadtime - stock_quantity END AS order_quantity
FROM ({STOCK_COVER_DAYS_SQL}) c
LEFT JOIN (
  SELECT * FROM ({SUPPLIER_CURRENT_SQL}) x WHERE supplier_code IS NOT NULL AND leadtime >= 0
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY leadtime, supplier_code) = 1) s
  ON s.product_id = c.product_code
"""

STOCKOUT_DAYS_SQL = f"""
SELECT i.location_code, i.product_code, count(*) AS stockout_days, count(s.sales_date) AS days_with_sales
FROM ({INVENTORY_CURRENT_SQL}) i
LEFT JOIN ({SALES_CURRENT_SQL}) s
  ON s.location_code = i.location_code AND s.product_code = i.product_code
 AND s.sales_date = {_DAY} AND s.sales_quantity > 0
WHERE i.location_code IS NOT NULL AND i.product_code IS NOT NULL AND i.date_id IS NOT NULL
  AND i.stock_quantity <= 0
GROUP BY 1, 2
"""
