"""Sales and master-data history reports: change log, SCD2 histories, ranks, as-of views.

Inputs are histories under snapshot column names (``EntitySpec.conform``), ``load_date``
included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsnap.functions.normalize import null_safe_equal
from loadsnap.operators.history import changes, validity_intervals
from loadsnap.operators.latest import latest_per_key, rank_versions_split
from loadsnap.plans.entities import INVENTORY, LOCATION, PRICE, PRODUCT, SALES

SALES_COMPARED = ("sales_quantity", "sales_quantity_unit", "sales_revenue", "purchase_amount", "currency_code")

# Default load times of the as-of and diff reports.
DEFAULT_AS_OF = "2024-01-01 00:00:00"
DEFAULT_DIFF_FROM = "2024-01-01 00:00:00"
DEFAULT_DIFF_TO = "2024-04-01 00:00:00"


def sales_change_log(history: DataFrame) -> DataFrame:
    """Each later load that changed a sales key's values, with old and new quantity/revenue."""
    keys = list(SALES.keys)
    return changes(history, keys, SALES_COMPARED).select(
        *keys,
        "previous_load_date",
        "load_date",
        "previous_sales_quantity",
        "sales_quantity",
        "previous_sales_revenue",
        "sales_revenue",
    )


def product_history(history: DataFrame) -> DataFrame:
    return validity_intervals(history, list(PRODUCT.keys), list(PRODUCT.columns))


def location_history(history: DataFrame) -> DataFrame:
    return validity_intervals(history, list(LOCATION.keys), list(LOCATION.columns))


def inventory_history(history: DataFrame) -> DataFrame:
    return validity_intervals(history, list(INVENTORY.keys), list(INVENTORY.columns))


def sales_version_rank(history: DataFrame) -> DataFrame:
    """Every sales row with its version rank within its key, newest first (1..n)."""
    ranked = rank_versions_split(history, list(SALES.keys), rank_col="version_rank")
    return ranked.select(*history.columns, F.col("version_rank").cast("int"))


def as_of(history: DataFrame, cutoff: str, version: str = "load_date") -> DataFrame:
    """Rows loaded at or before ``cutoff``, plus rows without a load time (the oldest)."""
    t = F.lit(cutoff).cast("timestamp_ntz")
    return history.where(F.col(version).isNull() | (F.col(version) <= t))


def sales_current_as_of(history: DataFrame, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """The current sales snapshot as it stood at load time ``cutoff``."""
    return latest_per_key(as_of(history, cutoff), list(SALES.keys), columns=list(SALES.columns))


def _changes_between(
    history: DataFrame, keys: Sequence[str], values: Sequence[str], since: Column, until: Column
) -> DataFrame:
    """Keys added, or changed in any of ``values``, between the snapshots at two load times.

    Both snapshots come from one grouping: the greatest (load time, values) of each key up to either
    time, ``a`` and ``b``. Returns the keys, ``change_type``, ``a`` and ``b``.
    """
    version = F.struct("load_date", *values)
    upto = lambda t: F.max(F.when(F.col("load_date").isNull() | (F.col("load_date") <= t), version))
    both = history.groupBy(*keys).agg(upto(since).alias("a"), upto(until).alias("b")).where("b is not null")
    same = null_safe_equal([F.col(f"a.{v}") for v in values], [F.col(f"b.{v}") for v in values])
    change = F.when(F.col("a").isNull(), F.lit("added")).when(~same, F.lit("changed"))
    return both.withColumn("change_type", change).where("change_type is not null")


def sales_current_diff(
    history: DataFrame, since: str = DEFAULT_DIFF_FROM, until: str = DEFAULT_DIFF_TO
) -> DataFrame:
    """Sales added, or changed in any non-key column, between the snapshots at two load times."""
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (since, until))
    return _changes_between(history, SALES.keys, SALES.payload, start, end).select(
        *SALES.keys,
        "change_type",
        "b.sales_quantity",
        "b.sales_revenue",
        F.col("a.sales_quantity").alias("previous_sales_quantity"),
        F.col("a.sales_revenue").alias("previous_sales_revenue"),
    )


def price_current_diff(history: DataFrame, since: str | None = None, until: str | None = None) -> DataFrame:
    """Price periods added, or changed in any value, between the snapshots at two load times.

    ``until`` defaults to the newest load and ``since`` to 90 days before it.
    """
    values = ("price_type", "price", "currency", "price_unit")
    newest = history.select(F.max("load_date")).scalar() if until is None else F.lit(until)
    end = newest.cast("timestamp_ntz")
    start = end - F.expr("INTERVAL 90 DAYS") if since is None else F.lit(since).cast("timestamp_ntz")
    return _changes_between(history, PRICE.keys, values, start, end).select(
        *PRICE.keys,
        "change_type",
        *[F.col(f"b.{v}").alias(v) for v in values],
        *[F.col(f"a.{v}").alias(f"previous_{v}") for v in values],
    )


SALES_CHANGE_LOG_SQL = """
WITH per_load AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_code, location_code, sales_date, load_date
      ORDER BY sales_quantity DESC NULLS LAST, sales_quantity_unit DESC NULLS LAST,
               sales_revenue DESC NULLS LAST, purchase_amount DESC NULLS LAST,
               currency_code DESC NULLS LAST) AS rn
    FROM input_sales WHERE load_date IS NOT NULL)
  WHERE rn = 1),
seq AS (
  SELECT *,
    lag(load_date) OVER w AS previous_load_date,
    lag(sales_quantity) OVER w AS previous_sales_quantity,
    lag(sales_quantity_unit) OVER w AS previous_unit,
    lag(sales_revenue) OVER w AS previous_sales_revenue,
    lag(purchase_amount) OVER w AS previous_purchase,
    lag(currency_code) OVER w AS previous_currency,
    row_number() OVER w AS pos
  FROM per_load
  WINDOW w AS (PARTITION BY product_code, location_code, sales_date ORDER BY load_date))
SELECT product_code, location_code, sales_date, previous_load_date, load_date,
       previous_sales_quantity, sales_quantity, previous_sales_revenue, sales_revenue
FROM seq
WHERE pos > 1 AND (
  sales_quantity IS DISTINCT FROM previous_sales_quantity
  OR sales_quantity_unit IS DISTINCT FROM previous_unit
  OR sales_revenue IS DISTINCT FROM previous_sales_revenue
  OR purchase_amount IS DISTINCT FROM previous_purchase
  OR currency_code IS DISTINCT FROM previous_currency)
"""

LOCATION_HISTORY_SQL = """
WITH per_load AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location_code, load_date
      ORDER BY location_desc DESC NULLS LAST, location_category_name DESC NULLS LAST,
               city DESC NULLS LAST, county DESC NULLS LAST, region_name DESC NULLS LAST,
               country DESC NULLS LAST, capacity DESC NULLS LAST, channel DESC NULLS LAST) AS rn
    FROM input_location WHERE load_date IS NOT NULL)
  WHERE rn = 1),
flagged AS (
  SELECT *, (row_number() OVER w = 1
    OR location_desc IS DISTINCT FROM lag(location_desc) OVER w
    OR location_category_name IS DISTINCT FROM lag(location_category_name) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w
    OR county IS DISTINCT FROM lag(county) OVER w
    OR region_name IS DISTINCT FROM lag(region_name) OVER w
    OR country IS DISTINCT FROM lag(country) OVER w
    OR capacity IS DISTINCT FROM lag(capacity) OVER w
    OR channel IS DISTINCT FROM lag(channel) OVER w) AS keep
  FROM per_load
  WINDOW w AS (PARTITION BY location_code ORDER BY load_date)),
kept AS (SELECT * FROM flagged WHERE keep)
SELECT location_code, location_desc, location_category_name, city, county, region_name,
       country, capacity, channel, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY location_code ORDER BY load_date) AS valid_to,
       lead(load_date) OVER (PARTITION BY location_code ORDER BY load_date) IS NULL AS is_current
FROM kept
"""

SALES_CURRENT_AS_OF_SQL = """
SELECT product_code, location_code, sales_date, sales_quantity, sales_quantity_unit,
       sales_revenue, purchase_amount, currency_code
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_code, location_code, sales_date
    ORDER BY load_date DESC NULLS LAST, sales_quantity DESC NULLS LAST,
             sales_quantity_unit DESC NULLS LAST, sales_revenue DESC NULLS LAST,
             purchase_amount DESC NULLS LAST, currency_code DESC NULLS LAST) AS rn
  FROM input_sales
  WHERE load_date IS NULL OR load_date <= TIMESTAMP '2024-01-01 00:00:00')
WHERE rn = 1
"""

SALES_CURRENT_DIFF_SQL = """
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_code, location_code, sales_date
      ORDER BY load_date DESC NULLS LAST, sales_quantity DESC NULLS LAST,
               sales_quantity_unit DESC NULLS LAST, sales_revenue DESC NULLS LAST,
               purchase_amount DESC NULLS LAST, currency_code DESC NULLS LAST) AS rn
    FROM input_sales
    WHERE load_date IS NULL OR load_date <= TIMESTAMP '2024-01-01 00:00:00')
  WHERE rn = 1),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_code, location_code, sales_date
      ORDER BY load_date DESC NULLS LAST, sales_quantity DESC NULLS LAST,
               sales_quantity_unit DESC NULLS LAST, sales_revenue DESC NULLS LAST,
               purchase_amount DESC NULLS LAST, currency_code DESC NULLS LAST) AS rn
    FROM input_sales
    WHERE load_date IS NULL OR load_date <= TIMESTAMP '2024-04-01 00:00:00')
  WHERE rn = 1)
SELECT b.product_code, b.location_code, b.sales_date,
       CASE WHEN a.rn IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       b.sales_quantity, b.sales_revenue,
       a.sales_quantity AS previous_sales_quantity, a.sales_revenue AS previous_sales_revenue
FROM b LEFT JOIN a
  ON b.product_code IS NOT DISTINCT FROM a.product_code
 AND b.location_code IS NOT DISTINCT FROM a.location_code
 AND b.sales_date IS NOT DISTINCT FROM a.sales_date
WHERE a.rn IS NULL
   OR b.sales_quantity IS DISTINCT FROM a.sales_quantity
   OR b.sales_quantity_unit IS DISTINCT FROM a.sales_quantity_unit
   OR b.sales_revenue IS DISTINCT FROM a.sales_revenue
   OR b.purchase_amount IS DISTINCT FROM a.purchase_amount
   OR b.currency_code IS DISTINCT FROM a.currency_code
"""


def _scd2_sql(table: str, key: str, payload: tuple[str, ...]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in payload)
    changed = "\n    OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in payload)
    cols = ", ".join((key,) + payload)
    return f"""
WITH per_load AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}, load_date ORDER BY {order}) AS rn
    FROM {table} WHERE load_date IS NOT NULL)
  WHERE rn = 1),
flagged AS (
  SELECT *, (row_number() OVER w = 1
    OR {changed}) AS keep
  FROM per_load
  WINDOW w AS (PARTITION BY {key} ORDER BY load_date)),
kept AS (SELECT * FROM flagged WHERE keep)
SELECT {cols}, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY {key} ORDER BY load_date) AS valid_to,
       lead(load_date) OVER (PARTITION BY {key} ORDER BY load_date) IS NULL AS is_current
FROM kept
"""


PRODUCT_HISTORY_SQL = _scd2_sql("input_product", "product_code", PRODUCT.payload)

INVENTORY_HISTORY_SQL = _scd2_sql("input_inventory", ", ".join(INVENTORY.keys), INVENTORY.payload)

_PRICE_KEYS = ", ".join(PRICE.keys)
_PRICES_UPTO = f"""SELECT * FROM input_price, t WHERE load_date IS NULL OR load_date <= {{time}}
  QUALIFY row_number() OVER (PARTITION BY {_PRICE_KEYS} ORDER BY load_date DESC NULLS LAST,
    price_type DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST, price_unit DESC NULLS LAST) = 1"""
PRICE_CURRENT_DIFF_SQL = f"""
WITH t AS (SELECT max(load_date) AS t2, max(load_date) - INTERVAL 90 DAY AS t1 FROM input_price),
a AS ({_PRICES_UPTO.format(time="t1")}),
b AS ({_PRICES_UPTO.format(time="t2")})
SELECT {", ".join(f"b.{k}" for k in PRICE.keys)},
       CASE WHEN a.t1 IS NULL THEN 'added' ELSE 'changed' END AS change_type,
       b.price_type, b.price, b.currency, b.price_unit, a.price_type AS previous_price_type,
       a.price AS previous_price, a.currency AS previous_currency, a.price_unit AS previous_price_unit
FROM b LEFT JOIN a ON {" AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in PRICE.keys)}
WHERE a.t1 IS NULL OR (a.price_type, a.price, a.currency, a.price_unit)
      IS DISTINCT FROM (b.price_type, b.price, b.currency, b.price_unit)
"""

SALES_VERSION_RANK_SQL = """
SELECT *, row_number() OVER (
    PARTITION BY product_code, location_code, sales_date
    ORDER BY load_date DESC NULLS LAST, sales_quantity DESC NULLS LAST,
             sales_quantity_unit DESC NULLS LAST, sales_revenue DESC NULLS LAST,
             purchase_amount DESC NULLS LAST, currency_code DESC NULLS LAST)::INTEGER AS version_rank
FROM input_sales
"""
