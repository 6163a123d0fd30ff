"""The twelve current-state snapshots (slowly changing dimension type 1).

Every snapshot is ``latest_per_key`` over the entity's load history with the entity's key and
output columns. Ties on ``load_date`` go to the row that is greatest in the remaining output
columns (descending, NULLs last), so reruns publish identical rows.

The ``*_SQL`` constants state the same results in plain SQL over the raw ``input_*`` tables;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsnap.operators.latest import latest_per_key
from loadsnap.plans.entities import ENTITIES, EntitySpec


def current(
    history: DataFrame,
    spec: EntitySpec | str,
    keys: Sequence[str] | None = None,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Current snapshot of one entity from its raw load history.

    ``keys`` and ``tiebreak`` override the spec's key and the default tie-break.
    """
    spec = ENTITIES[spec] if isinstance(spec, str) else spec
    conformed = spec.conform(history)
    return latest_per_key(
        conformed,
        keys=list(keys or spec.keys),
        version=spec.version,
        columns=list(spec.columns),
        tiebreak=tiebreak,
    )


def inventory_current(history, keys=None, tiebreak=None):
    return current(history, "inventory", keys, tiebreak)


def location_current(history, keys=None, tiebreak=None):
    return current(history, "location", keys, tiebreak)


def passenger_current(history, keys=None, tiebreak=None):
    return current(history, "passenger", keys, tiebreak)


def price_current(history, keys=None, tiebreak=None):
    return current(history, "price", keys, tiebreak)


def product_current(history, keys=None, tiebreak=None):
    return current(history, "product", keys, tiebreak)


def product_market_price_current(history, keys=None, tiebreak=None):
    return current(history, "product_market_price", keys, tiebreak)


def promotion_current(history, keys=None, tiebreak=None):
    return current(history, "promotion", keys, tiebreak)


def sales_current(history, keys=None, tiebreak=None):
    return current(history, "sales", keys, tiebreak)


def supplier_current(history, keys=None, tiebreak=None):
    return current(history, "supplier", keys, tiebreak)


def employee_count_current(history, keys=None, tiebreak=None):
    return current(history, "employee_count", keys, tiebreak)


def cash_register_count_current(history, keys=None, tiebreak=None):
    return current(history, "cash_register_count", keys, tiebreak)


def location_area_current(history, keys=None, tiebreak=None):
    return current(history, "location_area", keys, tiebreak)


INVENTORY_CURRENT_SQL = """
SELECT location_code, product_code, date_id, stock_quantity, stock_quantity_unit
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location_code, product_code, date_id
    ORDER BY load_date DESC NULLS LAST, stock_quantity DESC NULLS LAST,
             stock_quantity_unit DESC NULLS LAST) AS rn
  FROM input_inventory)
WHERE rn = 1
"""

LOCATION_CURRENT_SQL = """
SELECT location_code, location_desc, location_category_name, city, county, region_name,
       country, capacity, channel
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location_code
    ORDER BY load_date DESC NULLS LAST, location_desc DESC NULLS LAST,
             location_category_name DESC NULLS LAST, city DESC NULLS LAST,
             county DESC NULLS LAST, region_name DESC NULLS LAST, country DESC NULLS LAST,
             capacity DESC NULLS LAST, channel DESC NULLS LAST) AS rn
  FROM input_location)
WHERE rn = 1
"""

PASSENGER_CURRENT_SQL = """
SELECT tarihid, region_name, giriscikis, yolcusayisi
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tarihid, region_name, giriscikis
    ORDER BY load_date DESC NULLS LAST, yolcusayisi DESC NULLS LAST) AS rn
  FROM input_passenger)
WHERE rn = 1
"""

PRICE_CURRENT_SQL = """
SELECT product_code, channel, location_code, price_type, price, currency, start_date_id,
       end_date_id, update_date_id, price_unit
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_code, channel, location_code, start_date_id, end_date_id, update_date_id
    ORDER BY load_date DESC NULLS LAST, price_type DESC NULLS LAST, price DESC NULLS LAST,
             currency DESC NULLS LAST, price_unit DESC NULLS LAST) AS rn
  FROM input_price)
WHERE rn = 1
"""

PRODUCT_CURRENT_SQL = """
SELECT product_code, product_desc, status, product_brand, product_brand_type, create_date_id,
       activation_date_id, exit_date_id, hierarchy_1_code, hierarchy_2_code, hierarchy_3_code,
       hierarchy_4_code, hierarchy_1_desc, hierarchy_2_desc, hierarchy_3_desc, hierarchy_4_desc,
       year, limit_category_code, limit_category_desc, arrival_limit, arrival_unit_desc,
       departure_limit, departure_unit_desc, main_measure_desc, main_measure_value,
       category_code, category_name, is_delist, product_color, alcohol_degree, is_travelkit
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_code
    ORDER BY load_date DESC NULLS LAST, product_desc DESC NULLS LAST, status DESC NULLS LAST,
             product_brand DESC NULLS LAST, product_brand_type DESC NULLS LAST,
             create_date_id DESC NULLS LAST, activation_date_id DESC NULLS LAST,
             exit_date_id DESC NULLS LAST, hierarchy_1_code DESC NULLS LAST,
             hierarchy_2_code DESC NULLS LAST, hierarchy_3_code DESC NULLS LAST,
             hierarchy_4_code DESC NULLS LAST, hierarchy_1_desc DESC NULLS LAST,
             hierarchy_2_desc DESC NULLS LAST, hierarchy_3_desc DESC NULLS LAST,
             hierarchy_4_desc DESC NULLS LAST, year DESC NULLS LAST,
             limit_category_code DESC NULLS LAST, limit_category_desc DESC NULLS LAST,
             arrival_limit DESC NULLS LAST, arrival_unit_desc DESC NULLS LAST,
             departure_limit DESC NULLS LAST, departure_unit_desc DESC NULLS LAST,
             main_measure_desc DESC NULLS LAST, main_measure_value DESC NULLS LAST,
             category_code DESC NULLS LAST, category_name DESC NULLS LAST,
             is_delist DESC NULLS LAST, product_color DESC NULLS LAST,
             alcohol_degree DESC NULLS LAST, is_travelkit DESC NULLS LAST) AS rn
  FROM input_product)
WHERE rn = 1
"""

PRODUCT_MARKET_PRICE_CURRENT_SQL = """
SELECT TarihID, UrunKod, FiyatLokasyonID, PiyasaTLTutar
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY TarihID, UrunKod, FiyatLokasyonID
    ORDER BY load_date DESC NULLS LAST, PiyasaTLTutar DESC NULLS LAST) AS rn
  FROM input_product_market_price)
WHERE rn = 1
"""

PROMOTION_CURRENT_SQL = """
SELECT receipt_date, product_code, promotion_id, promotion_type_id, promotion_code,
       promotion_name, promotion_description, quantity, discount_amount_sales, currency_code,
       integration_type_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY receipt_date, product_code, promotion_id, promotion_type_id, promotion_code
    ORDER BY load_date DESC NULLS LAST, promotion_name DESC NULLS LAST,
             promotion_description DESC NULLS LAST, quantity DESC NULLS LAST,
             discount_amount_sales DESC NULLS LAST, currency_code DESC NULLS LAST,
             integration_type_id DESC NULLS LAST) AS rn
  FROM input_promotion)
WHERE rn = 1
"""

SALES_CURRENT_SQL = """
SELECT product_code, location_code, sales_date, sales_quantity, sales_quantity_unit,
       sales_revenue, purchase_amount, currency_code
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_code, location_code, sales_date
    ORDER BY load_date DESC NULLS LAST, sales_quantity DESC NULLS LAST,
             sales_quantity_unit DESC NULLS LAST, sales_revenue DESC NULLS LAST,
             purchase_amount DESC NULLS LAST, currency_code DESC NULLS LAST) AS rn
  FROM input_sales)
WHERE rn = 1
"""

SUPPLIER_CURRENT_SQL = """
SELECT product_id, supplier_code, supplier_name, leadtime
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id, supplier_code
    ORDER BY load_date DESC NULLS LAST, supplier_name DESC NULLS LAST,
             leadtime DESC NULLS LAST) AS rn
  FROM input_supplier)
WHERE rn = 1
"""

EMPLOYEE_COUNT_CURRENT_SQL = """
SELECT Region_Name AS region_name, AyId, SatisKisiSayisi
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Region_Name, AyId
    ORDER BY load_date DESC NULLS LAST, SatisKisiSayisi DESC NULLS LAST) AS rn
  FROM input_employee_count)
WHERE rn = 1
"""

CASH_REGISTER_COUNT_CURRENT_SQL = """
SELECT location_code, count_of_cash_register
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location_code
    ORDER BY load_date DESC NULLS LAST, count_of_cash_register DESC NULLS LAST) AS rn
  FROM input_cash_register_count)
WHERE rn = 1
"""

LOCATION_AREA_CURRENT_SQL = """
SELECT Region_Name AS region_name, GirisCikis, MagazaMetrekare
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Region_Name, GirisCikis
    ORDER BY load_date DESC NULLS LAST, MagazaMetrekare DESC NULLS LAST) AS rn
  FROM input_location_area)
WHERE rn = 1
"""
