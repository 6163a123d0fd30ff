"""The twelve snapshots against their SQL statements, plus schema and plan checks."""

from __future__ import annotations

import pytest

from loadsnap.jobs import current as jobs
from loadsnap.plans import current as plans
from loadsnap.plans.entities import ENTITIES
from tests.conftest import assert_same_rows

CASES = [
    ("inventory", plans.INVENTORY_CURRENT_SQL),
    ("location", plans.LOCATION_CURRENT_SQL),
    ("passenger", plans.PASSENGER_CURRENT_SQL),
    ("price", plans.PRICE_CURRENT_SQL),
    ("product", plans.PRODUCT_CURRENT_SQL),
    ("product_market_price", plans.PRODUCT_MARKET_PRICE_CURRENT_SQL),
    ("promotion", plans.PROMOTION_CURRENT_SQL),
    ("sales", plans.SALES_CURRENT_SQL),
    ("supplier", plans.SUPPLIER_CURRENT_SQL),
    ("employee_count", plans.EMPLOYEE_COUNT_CURRENT_SQL),
    ("cash_register_count", plans.CASH_REGISTER_COUNT_CURRENT_SQL),
    ("location_area", plans.LOCATION_AREA_CURRENT_SQL),
]


@pytest.mark.parametrize("entity,sql", CASES, ids=[c[0] for c in CASES])
def test_snapshot_matches_sql(spark, sf_dir, duck, entity, sql):
    job = getattr(jobs, f"{entity}_current")
    df = job(spark, sf_dir)
    assert tuple(df.columns) == ENTITIES[entity].columns
    assert_same_rows(df, duck, sql)


@pytest.mark.parametrize("entity,sql", CASES, ids=[c[0] for c in CASES])
def test_snapshot_matches_sql_on_odd_tables(spark, odd_dir, entity, sql):
    from tests.conftest import duck_for

    df = plans.current(spark.read.parquet(f"{odd_dir}/input_{entity}.parquet"), entity)
    assert_same_rows(df, duck_for(odd_dir), sql)


def test_snapshot_written_and_read_back(spark, sf_dir, scratch_dir):
    first = jobs.sales_current(spark, sf_dir, output_root=scratch_dir).count()
    again = jobs.sales_current(spark, sf_dir, output_root=scratch_dir)
    assert first == again.count() == plans.sales_current(spark.read.parquet(f"{sf_dir}/input_sales.parquet")).count()
    assert tuple(again.columns) == ENTITIES["sales"].columns


def test_empty_snapshot_keeps_its_schema(spark, sf_dir, scratch_dir):
    from loadsnap.sinks.files import write_snapshot

    empty = plans.sales_current(spark.read.parquet(f"{sf_dir}/input_sales.parquet").where("1 = 0"))
    write_snapshot(empty, f"{scratch_dir}/sales/sales_current")
    back = spark.read.parquet(f"{scratch_dir}/sales/sales_current")
    assert back.count() == 0 and back.schema.simpleString() == empty.schema.simpleString()


def test_plan_has_partial_group_limit_and_one_exchange(spark, sf_dir):
    df = plans.sales_current(spark.read.parquet(f"{sf_dir}/input_sales.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
    assert "Partial" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_key_filter_reaches_the_scan(spark, sf_dir):
    df = plans.sales_current(spark.read.parquet(f"{sf_dir}/input_sales.parquet")).where("location_code = 'LC0001'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(location_code), EqualTo(location_code,LC0001)]" in plan


def test_snapshot_jobs_shuffle_once(spark, sf_dir):
    from loadsnap.sources.tables import TableSource

    df = plans.sales_current(TableSource(spark, sf_dir).read("sales"))
    assert df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
