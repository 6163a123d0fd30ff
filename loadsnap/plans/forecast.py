"""Weekly demand forecast per product and store from current sales.

Weekly quantity is the sum of current sales per ISO week (Monday start); weeks without
sales count as 0. The forecast for each of the next ``HORIZON`` weeks is the exponentially
smoothed weekly quantity at the cutoff, floored at 0: a weighted sum over all earlier weeks
in which each week counts ``1 - SMOOTHING`` times as much as the one after it. Demand per
pair is intermittent, so the weights fall slowly. Being a sum, it needs no list of a pair's
weeks, and weeks without sales need no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsnap.functions.normalize import week_start

SMOOTHING = 0.05
HORIZON = 4
MIN_ACTIVE_WEEKS = 8


def weekly_quantity(sales: DataFrame) -> DataFrame:
    keyed = sales.where(
        F.col("product_code").isNotNull() & F.col("location_code").isNotNull() & F.col("sales_date").isNotNull()
    )
    return keyed.groupBy("product_code", "location_code", week_start("sales_date").alias("week_start")).agg(
        F.coalesce(F.sum("sales_quantity"), F.lit(0.0)).alias("quantity")
    )


def default_cutoff(sales: DataFrame) -> Column:
    """Start of the fourth-last week of the data, so the last four weeks are held out."""
    last_week = week_start(sales.select(F.max("sales_date")).scalar())
    return F.date_sub(last_week, 7 * (HORIZON - 1))


def weekly_demand_forecast(sales: DataFrame, cutoff: str | dt.date | None = None) -> DataFrame:
    c = default_cutoff(sales) if cutoff is None else F.lit(cutoff).cast("date")
    weekly = weekly_quantity(sales)
    history = weekly.where(F.col("week_start") < c)
    weeks_before = F.datediff(c, "week_start") / 7 - 1
    weight = SMOOTHING * F.pow(F.lit(1 - SMOOTHING), weeks_before)
    per_pair = history.groupBy("product_code", "location_code").agg(
        F.count(F.when(F.col("quantity") != 0, True)).alias("_active_weeks"),
        F.sum(F.col("quantity") * weight).alias("_level"),
    )
    eligible = per_pair.where(F.col("_active_weeks") >= MIN_ACTIVE_WEEKS).withColumn(
        "forecast_quantity", F.greatest("_level", F.lit(0.0))
    )
    horizon = F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("_h")
    return eligible.select("product_code", "location_code", "forecast_quantity", horizon).select(
        "product_code",
        "location_code",
        F.date_add(c, F.col("_h") * 7).alias("week_start"),
        "forecast_quantity",
    )
