"""Runnable report jobs: each computes the snapshots it needs and the report on top."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsnap.plans import approx, demand, duplicates, facts, forecast, kpis, master_reports, pricing, promotions, sales_reports, segments, stock
from loadsnap.plans.current import current
from loadsnap.session import work_dir
from loadsnap.sinks.files import write_snapshot
from loadsnap.sources.tables import TableSource


def snapshot(spark: SparkSession, input_root: str, entity: str) -> DataFrame:
    return current(TableSource(spark, input_root).read(entity), entity)


def daily_sales_by_location(spark: SparkSession, input_root: str) -> DataFrame:
    return sales_reports.daily_sales_by_location(snapshot(spark, input_root, "sales"))


def monthly_sales_by_category(spark: SparkSession, input_root: str) -> DataFrame:
    return sales_reports.monthly_sales_by_category(
        snapshot(spark, input_root, "sales"), snapshot(spark, input_root, "product")
    )


def top_products_per_location(spark: SparkSession, input_root: str, k: int = sales_reports.TOP_K) -> DataFrame:
    return sales_reports.top_products_per_location(snapshot(spark, input_root, "sales"), k)


def gross_margin_by_category(spark: SparkSession, input_root: str) -> DataFrame:
    return sales_reports.gross_margin_by_category(
        snapshot(spark, input_root, "sales"), snapshot(spark, input_root, "product")
    )


def product_abc_class(spark: SparkSession, input_root: str) -> DataFrame:
    return sales_reports.product_abc_class(snapshot(spark, input_root, "sales"))


def sales_trailing_7day(spark: SparkSession, input_root: str) -> DataFrame:
    return sales_reports.sales_trailing_7day(snapshot(spark, input_root, "sales"))


def sales_year_over_year(spark: SparkSession, input_root: str) -> DataFrame:
    return sales_reports.sales_year_over_year(snapshot(spark, input_root, "sales"))


def weekday_sales_profile(spark: SparkSession, input_root: str) -> DataFrame:
    return sales_reports.weekday_sales_profile(snapshot(spark, input_root, "sales"))


def return_rate_by_product(spark: SparkSession, input_root: str) -> DataFrame:
    return sales_reports.return_rate_by_product(snapshot(spark, input_root, "sales"))


def delisted_products_with_sales(spark: SparkSession, input_root: str) -> DataFrame:
    return sales_reports.delisted_products_with_sales(
        snapshot(spark, input_root, "sales"), snapshot(spark, input_root, "product")
    )


def supplier_lead_time_summary(spark: SparkSession, input_root: str) -> DataFrame:
    return master_reports.supplier_lead_time_summary(snapshot(spark, input_root, "supplier"))


def products_without_supplier(spark: SparkSession, input_root: str) -> DataFrame:
    return master_reports.products_without_supplier(
        snapshot(spark, input_root, "product"), snapshot(spark, input_root, "supplier")
    )


def passenger_monthly_by_direction(spark: SparkSession, input_root: str) -> DataFrame:
    return master_reports.passenger_monthly_by_direction(snapshot(spark, input_root, "passenger"))


def store_count_by_region(spark: SparkSession, input_root: str) -> DataFrame:
    return master_reports.store_count_by_region(snapshot(spark, input_root, "location"))


def product_hierarchy_rollup(spark: SparkSession, input_root: str) -> DataFrame:
    return master_reports.product_hierarchy_rollup(snapshot(spark, input_root, "product"))


def currency_code_normalization_report(spark: SparkSession, input_root: str) -> DataFrame:
    return master_reports.currency_code_normalization_report(TableSource(spark, input_root).read("sales"))


def promotion_performance(spark: SparkSession, input_root: str) -> DataFrame:
    return master_reports.promotion_performance(snapshot(spark, input_root, "promotion"))


def market_price_spread(spark: SparkSession, input_root: str) -> DataFrame:
    return master_reports.market_price_spread(snapshot(spark, input_root, "product_market_price"))


def region_monthly_kpis(spark: SparkSession, input_root: str) -> DataFrame:
    names = ("sales", "location", "passenger", "employee_count", "location_area")
    return kpis.region_monthly_kpis(*(snapshot(spark, input_root, e) for e in names))


def sales_per_passenger(spark: SparkSession, input_root: str) -> DataFrame:
    return kpis.sales_per_passenger(
        snapshot(spark, input_root, "sales"),
        snapshot(spark, input_root, "location"),
        snapshot(spark, input_root, "passenger"),
    )


def sales_per_square_metre(spark: SparkSession, input_root: str) -> DataFrame:
    return kpis.sales_per_square_metre(
        snapshot(spark, input_root, "sales"),
        snapshot(spark, input_root, "location"),
        snapshot(spark, input_root, "location_area"),
    )


def sales_per_employee(spark: SparkSession, input_root: str) -> DataFrame:
    return kpis.sales_per_employee(
        snapshot(spark, input_root, "sales"),
        snapshot(spark, input_root, "location"),
        snapshot(spark, input_root, "employee_count"),
    )


def sales_per_cash_register(spark: SparkSession, input_root: str) -> DataFrame:
    return kpis.sales_per_cash_register(
        snapshot(spark, input_root, "sales"), snapshot(spark, input_root, "cash_register_count")
    )


def implied_stock_receipts(spark: SparkSession, input_root: str) -> DataFrame:
    return stock.implied_stock_receipts(snapshot(spark, input_root, "inventory"), snapshot(spark, input_root, "sales"))


def stock_cover_days(spark: SparkSession, input_root: str) -> DataFrame:
    return stock.stock_cover_days(snapshot(spark, input_root, "inventory"), snapshot(spark, input_root, "sales"))


def stockout_days(spark: SparkSession, input_root: str) -> DataFrame:
    return stock.stockout_days(snapshot(spark, input_root, "inventory"), snapshot(spark, input_root, "sales"))


def price_on_sales_date(spark: SparkSession, input_root: str) -> DataFrame:
    return pricing.price_on_sales_date(snapshot(spark, input_root, "sales"), snapshot(spark, input_root, "price"))


def price_known_at_sale(spark: SparkSession, input_root: str) -> DataFrame:
    # Every key has a current sale, of which only the key is needed.
    sold = TableSource(spark, input_root).read("sales").select(*pricing.KEYS).distinct()
    return pricing.price_known_at_sale(
        sold,
        snapshot(spark, input_root, "price"),
        TableSource(spark, input_root).read("price"),
    )


def price_calendar(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Write the calendar to ``<root>/price_calendar/``, replacing it, and return its rows.

    ``output_root`` defaults to a new folder under the session's shared checkpoint folder.
    """
    path = f"{(output_root or work_dir(spark, 'prices')).rstrip('/')}/price_calendar"
    write_snapshot(pricing.price_calendar(snapshot(spark, input_root, "price")), path)
    return spark.read.parquet(path)


def price_change_history(spark: SparkSession, input_root: str) -> DataFrame:
    return pricing.price_change_history(snapshot(spark, input_root, "price"))


def price_vs_market_price(spark: SparkSession, input_root: str) -> DataFrame:
    return pricing.price_vs_market_price(
        snapshot(spark, input_root, "product_market_price"), snapshot(spark, input_root, "price")
    )


def price_period_islands(spark: SparkSession, input_root: str) -> DataFrame:
    return pricing.price_period_islands(snapshot(spark, input_root, "price"))


def promotion_uplift(spark: SparkSession, input_root: str) -> DataFrame:
    return promotions.promotion_uplift(snapshot(spark, input_root, "promotion"), snapshot(spark, input_root, "sales"))


def approx_distinct_products_per_location(spark: SparkSession, input_root: str) -> DataFrame:
    return approx.approx_distinct_products_per_location(snapshot(spark, input_root, "sales"))


def approx_sales_quantity_quantiles(spark: SparkSession, input_root: str) -> DataFrame:
    return approx.approx_sales_quantity_quantiles(
        snapshot(spark, input_root, "sales"), snapshot(spark, input_root, "product")
    )


def approx_heavy_hitter_products(spark: SparkSession, input_root: str) -> DataFrame:
    return approx.approx_heavy_hitter_products(snapshot(spark, input_root, "sales"))


def weekly_demand_forecast(spark: SparkSession, input_root: str, cutoff: str | None = None) -> DataFrame:
    """Four-week forecast; without ``cutoff`` the last four weeks of the data are forecast."""
    return forecast.weekly_demand_forecast(snapshot(spark, input_root, "sales"), cutoff)


def duplicate_product_groups(spark: SparkSession, input_root: str) -> DataFrame:
    return duplicates.duplicate_product_groups(snapshot(spark, input_root, "product"))


def demand_shifts(spark: SparkSession, input_root: str) -> DataFrame:
    return demand.demand_shifts(snapshot(spark, input_root, "sales"))


def price_elasticity(spark: SparkSession, input_root: str) -> DataFrame:
    return demand.price_elasticity(snapshot(spark, input_root, "sales"))


def store_clustering(spark: SparkSession, input_root: str, k: int = segments.SEGMENTS) -> DataFrame:
    return segments.store_clustering(
        snapshot(spark, input_root, "sales"),
        snapshot(spark, input_root, "product"),
        snapshot(spark, input_root, "location"),
        k,
    )


def replenishment_proposal(spark: SparkSession, input_root: str) -> DataFrame:
    return stock.replenishment_proposal(*[snapshot(spark, input_root, e) for e in ("inventory", "sales", "supplier")])


def stock_transfer_proposal(spark: SparkSession, input_root: str) -> DataFrame:
    return stock.stock_transfer_proposal(*[snapshot(spark, input_root, e) for e in ("inventory", "sales")])


def market_price_by_price_location(spark: SparkSession, input_root: str) -> DataFrame:
    return pricing.market_price_by_price_location(
        snapshot(spark, input_root, "product_market_price"),
        snapshot(spark, input_root, "price"),
        TableSource(spark, input_root).read("price_location"),
    )


def store_product_day_facts(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Write the fact table to ``<root>/store_product_day_facts/``, replacing it, and return its rows.

    ``output_root`` defaults to a new folder under the session's shared checkpoint folder.
    """
    needed = ("sales", "inventory", "price", "promotion", "location", "product", "passenger")
    path = f"{(output_root or work_dir(spark, 'facts')).rstrip('/')}/store_product_day_facts"
    write_snapshot(facts.store_product_day_facts(*[snapshot(spark, input_root, e) for e in needed]), path)
    return spark.read.parquet(path)
