"""Regional and store KPIs: lira revenue against passengers, staff, floor area and registers.

Sales are first aggregated to one row per store and day (or month) -- quantity and lira
revenue -- and only then joined to the store master for the region. The store master and
the regional tables are small, fixed-size dimensions; adaptive execution turns those joins
into broadcasts after checking their real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsnap.functions.normalize import id_from_date, month_id, normalized_code, ratio
from loadsnap.plans.current import (
    CASH_REGISTER_COUNT_CURRENT_SQL,
    EMPLOYEE_COUNT_CURRENT_SQL,
    LOCATION_AREA_CURRENT_SQL,
    LOCATION_CURRENT_SQL,
    PASSENGER_CURRENT_SQL,
    SALES_CURRENT_SQL,
)


def _lira_revenue() -> F.Column:
    return F.when(normalized_code("currency_code") == F.lit("TRY"), F.col("sales_revenue"))


def store_sales(sales: DataFrame, period: str) -> DataFrame:
    """Quantity and lira revenue per store and ``period`` ('day' -> sales_date, 'month' -> sales_month)."""
    grain = F.col("sales_date") if period == "day" else month_id("sales_date").alias("sales_month")
    return sales.groupBy("location_code", grain).agg(
        F.sum("sales_quantity").alias("quantity"),
        F.sum(_lira_revenue()).alias("revenue_try"),
    )


def _regions(location: DataFrame) -> DataFrame:
    return location.where(F.col("location_code").isNotNull() & F.col("region_name").isNotNull()).select(
        "location_code", "region_name"
    )


def region_sales(sales: DataFrame, location: DataFrame, period: str) -> DataFrame:
    grain = "sales_date" if period == "day" else "sales_month"
    return (
        store_sales(sales, period)
        .join(_regions(location), "location_code")
        .groupBy("region_name", grain)
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("revenue_try").cast("decimal(28,4)").alias("revenue_try"),
        )
    )


def sales_per_passenger(sales: DataFrame, location: DataFrame, passenger: DataFrame) -> DataFrame:
    per_day = region_sales(sales, location, "day").withColumn("_day_id", id_from_date("sales_date"))
    travellers = passenger.groupBy(
        F.col("region_name").alias("_region"), F.col("tarihid").alias("_tarihid")
    ).agg(F.sum("yolcusayisi").alias("passengers"))
    joined = per_day.join(
        travellers,
        (F.col("region_name") == F.col("_region")) & (F.col("_day_id") == F.col("_tarihid")),
        "left",
    )
    return joined.select(
        "region_name",
        "sales_date",
        "quantity",
        "revenue_try",
        "passengers",
        ratio("quantity", "passengers").alias("quantity_per_passenger"),
        ratio("revenue_try", "passengers").alias("revenue_try_per_passenger"),
    )


def _area_by_region(location_area: DataFrame) -> DataFrame:
    return location_area.groupBy(F.col("region_name").alias("_region")).agg(F.sum("MagazaMetrekare").alias("area_m2"))


def sales_per_square_metre(sales: DataFrame, location: DataFrame, location_area: DataFrame) -> DataFrame:
    monthly = region_sales(sales, location, "month")
    joined = monthly.join(_area_by_region(location_area), F.col("region_name") == F.col("_region"), "left")
    return joined.select(
        "region_name", "sales_month", "revenue_try", "area_m2", ratio("revenue_try", "area_m2").alias("revenue_try_per_m2")
    )


def sales_per_employee(sales: DataFrame, location: DataFrame, employee_count: DataFrame) -> DataFrame:
    monthly = region_sales(sales, location, "month")
    staff = employee_count.select(
        F.col("region_name").alias("_region"), F.col("AyId").alias("_month"), F.col("SatisKisiSayisi").alias("employees")
    )
    joined = monthly.join(
        staff, (F.col("region_name") == F.col("_region")) & (F.col("sales_month") == F.col("_month")), "left"
    )
    return joined.select(
        "region_name",
        "sales_month",
        "revenue_try",
        "employees",
        ratio("revenue_try", "employees").alias("revenue_try_per_employee"),
    )


def sales_per_cash_register(sales: DataFrame, cash_register_count: DataFrame) -> DataFrame:
    monthly = (
        store_sales(sales.where(F.col("location_code").isNotNull()), "month")
        .select("location_code", "sales_month", F.col("revenue_try").cast("decimal(28,4)").alias("revenue_try"))
    )
    registers = cash_register_count.select(
        F.col("location_code").alias("_location"), F.col("count_of_cash_register").alias("registers")
    )
    joined = monthly.join(registers, F.col("location_code") == F.col("_location"), "left")
    return joined.select(
        "location_code",
        "sales_month",
        "revenue_try",
        "registers",
        ratio("revenue_try", "registers").alias("revenue_try_per_register"),
    )


def region_monthly_kpis(
    sales: DataFrame,
    location: DataFrame,
    passenger: DataFrame,
    employee_count: DataFrame,
    location_area: DataFrame,
) -> DataFrame:
    """Monthly regional dashboard over the union of region-months in sales, passengers and staff."""
    revenue = region_sales(sales, location, "month").select(
        "region_name", F.col("sales_month").alias("month"), "revenue_try"
    )
    travellers = passenger.groupBy(
        "region_name", F.floor(F.col("tarihid") / 100).cast("int").alias("month")
    ).agg(F.sum("yolcusayisi").alias("passengers"))
    staff = employee_count.groupBy("region_name", F.col("AyId").alias("month")).agg(
        F.sum("SatisKisiSayisi").alias("employees")
    )
    keys = (
        revenue.select("region_name", "month")
        .unionByName(travellers.select("region_name", "month"))
        .unionByName(staff.select("region_name", "month"))
        .distinct()
    )

    def attach(left: DataFrame, right: DataFrame, value: str) -> DataFrame:
        r = right.select(F.col("region_name").alias("_r"), F.col("month").alias("_m"), value)
        cond = F.col("region_name").eqNullSafe(F.col("_r")) & F.col("month").eqNullSafe(F.col("_m"))
        return left.join(r, cond, "left").drop("_r", "_m")

    out = attach(attach(attach(keys, revenue, "revenue_try"), travellers, "passengers"), staff, "employees")
    area = _area_by_region(location_area)
    out = out.join(area, F.col("region_name").eqNullSafe(F.col("_region")), "left").drop("_region")
    return out.select(
        "region_name",
        "month",
        F.col("revenue_try").cast("decimal(28,4)").alias("revenue_try"),
        "passengers",
        "employees",
        "area_m2",
        ratio("revenue_try", "passengers").alias("revenue_per_passenger"),
        ratio("revenue_try", "employees").alias("revenue_per_employee"),
        ratio("revenue_try", "area_m2").alias("revenue_per_m2"),
    )


_TRY = "CASE WHEN upper(trim(s.currency_code)) = 'TRY' THEN s.sales_revenue END"
_REGION_OF = f"""
  FROM ({SALES_CURRENT_SQL}) s
  JOIN ({LOCATION_CURRENT_SQL}) l ON l.location_code = s.location_code
  WHERE l.region_name IS NOT NULL"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN {a} IS NULL OR {b} IS NULL OR {b} = 0 THEN NULL ELSE {a}::DOUBLE / {b}::DOUBLE END"


SALES_PER_PASSENGER_SQL = f"""
WITH r AS (
  SELECT l.region_name, s.sales_date, sum(s.sales_quantity) AS quantity,
         sum({_TRY})::DECIMAL(28,4) AS revenue_try
  {_REGION_OF}
  GROUP BY 1, 2),
p AS (SELECT region_name, tarihid, sum(yolcusayisi) AS passengers FROM ({PASSENGER_CURRENT_SQL}) x GROUP BY 1, 2)
SELECT r.region_name, r.sales_date, r.quantity, r.revenue_try, p.passengers,
       {_div('r.quantity', 'p.passengers')} AS quantity_per_passenger,
       {_div('r.revenue_try', 'p.passengers')} AS revenue_try_per_passenger
FROM r LEFT JOIN p ON p.region_name = r.region_name
  AND p.tarihid = (year(r.sales_date) * 10000 + month(r.sales_date) * 100 + day(r.sales_date))
"""

SALES_PER_SQUARE_METRE_SQL = f"""
WITH r AS (
  SELECT l.region_name, (year(s.sales_date) * 100 + month(s.sales_date))::INTEGER AS sales_month,
         sum({_TRY})::DECIMAL(28,4) AS revenue_try
  {_REGION_OF}
  GROUP BY 1, 2),
a AS (SELECT region_name, sum(MagazaMetrekare) AS area_m2 FROM ({LOCATION_AREA_CURRENT_SQL}) x GROUP BY 1)
SELECT r.region_name, r.sales_month, r.revenue_try, a.area_m2,
       {_div('r.revenue_try', 'a.area_m2')} AS revenue_try_per_m2
FROM r LEFT JOIN a ON a.region_name = r.region_name
"""

SALES_PER_EMPLOYEE_SQL = f"""
WITH r AS (
  SELECT l.region_name, (year(s.sales_date) * 100 + month(s.sales_date))::INTEGER AS sales_month,
         sum({_TRY})::DECIMAL(28,4) AS revenue_try
  {_REGION_OF}
  GROUP BY 1, 2)
SELECT r.region_name, r.sales_month, r.revenue_try, e.SatisKisiSayisi AS employees,
       {_div('r.revenue_try', 'e.SatisKisiSayisi')} AS revenue_try_per_employee
FROM r LEFT JOIN ({EMPLOYEE_COUNT_CURRENT_SQL}) e ON e.region_name = r.region_name AND e.AyId = r.sales_month
"""

SALES_PER_CASH_REGISTER_SQL = f"""
WITH r AS (
  SELECT s.location_code, (year(s.sales_date) * 100 + month(s.sales_date))::INTEGER AS sales_month,
         sum({_TRY})::DECIMAL(28,4) AS revenue_try
  FROM ({SALES_CURRENT_SQL}) s WHERE s.location_code IS NOT NULL
  GROUP BY 1, 2)
SELECT r.location_code, r.sales_month, r.revenue_try, c.count_of_cash_register AS registers,
       {_div('r.revenue_try', 'c.count_of_cash_register')} AS revenue_try_per_register
FROM r LEFT JOIN ({CASH_REGISTER_COUNT_CURRENT_SQL}) c ON c.location_code = r.location_code
"""

REGION_MONTHLY_KPIS_SQL = f"""
WITH rev AS (
  SELECT l.region_name, (year(s.sales_date) * 100 + month(s.sales_date))::INTEGER AS month,
         sum({_TRY})::DECIMAL(28,4) AS revenue_try
  {_REGION_OF}
  GROUP BY 1, 2),
pas AS (SELECT region_name, (tarihid // 100)::INTEGER AS month, sum(yolcusayisi) AS passengers
        FROM ({PASSENGER_CURRENT_SQL}) x GROUP BY 1, 2),
emp AS (SELECT region_name, AyId AS month, sum(SatisKisiSayisi) AS employees
        FROM ({EMPLOYEE_COUNT_CURRENT_SQL}) x GROUP BY 1, 2),
area AS (SELECT region_name, sum(MagazaMetrekare) AS area_m2 FROM ({LOCATION_AREA_CURRENT_SQL}) x GROUP BY 1),
k AS (SELECT region_name, month FROM rev UNION SELECT region_name, month FROM pas
      UNION SELECT region_name, month FROM emp)
SELECT k.region_name, k.month, rev.revenue_try, pas.passengers, emp.employees, area.area_m2,
       {_div('rev.revenue_try', 'pas.passengers')} AS revenue_per_passenger,
       {_div('rev.revenue_try', 'emp.employees')} AS revenue_per_employee,
       {_div('rev.revenue_try', 'area.area_m2')} AS revenue_per_m2
FROM k
LEFT JOIN rev ON rev.region_name IS NOT DISTINCT FROM k.region_name AND rev.month IS NOT DISTINCT FROM k.month
LEFT JOIN pas ON pas.region_name IS NOT DISTINCT FROM k.region_name AND pas.month IS NOT DISTINCT FROM k.month
LEFT JOIN emp ON emp.region_name IS NOT DISTINCT FROM k.region_name AND emp.month IS NOT DISTINCT FROM k.month
LEFT JOIN area ON area.region_name IS NOT DISTINCT FROM k.region_name
"""
