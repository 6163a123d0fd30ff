"""Audit and quality reports against their SQL statements and their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadsnap.jobs import audit as jobs
from loadsnap.jobs import current as current_jobs
from loadsnap.plans import audit
from tests.conftest import assert_same_rows


def test_load_audit_by_load(spark, sf_dir, duck):
    df = jobs.load_audit_by_load(spark, sf_dir)
    assert_same_rows(df, duck, audit.LOAD_AUDIT_BY_LOAD_SQL)
    new_keys = {r["entity"]: r["n"] for r in df.groupBy("entity").agg(F.sum("new_keys").alias("n")).collect()}
    assert new_keys["sales"] == current_jobs.sales_current(spark, sf_dir).count()


def test_load_quality_report(spark, sf_dir, duck):
    assert_same_rows(jobs.load_quality_report(spark, sf_dir), duck, audit.LOAD_QUALITY_REPORT_SQL)


def test_column_profile(spark, sf_dir, duck):
    assert_same_rows(jobs.column_profile(spark, sf_dir), duck, audit.COLUMN_PROFILE_SQL)


def test_referential_integrity(spark, sf_dir, duck):
    assert_same_rows(jobs.referential_integrity_report(spark, sf_dir), duck, audit.REFERENTIAL_INTEGRITY_REPORT_SQL)


def test_sales_quarantine_routes_every_row_once(spark, odd_dir, scratch_dir):
    quarantined = jobs.sales_quarantine(spark, odd_dir, output_root=scratch_dir)
    clean = spark.read.parquet(f"{scratch_dir}/sales/clean")
    total = spark.read.parquet(f"{odd_dir}/input_sales.parquet").count()
    assert quarantined.count() + clean.count() == total
    assert quarantined.count() > 0
    assert clean.columns == spark.read.parquet(f"{odd_dir}/input_sales.parquet").columns


def test_sales_quarantine_sql(spark, sf_dir, duck):
    assert_same_rows(jobs.sales_quarantine(spark, sf_dir), duck, audit.SALES_QUARANTINE_SQL)


def test_sales_tied_keys(spark, sf_dir, duck):
    assert_same_rows(jobs.sales_tied_keys(spark, sf_dir), duck, audit.SALES_TIED_KEYS_SQL)


def test_profile_of_an_empty_table(spark, sf_dir):
    empty = spark.read.parquet(f"{sf_dir}/input_location_area.parquet").where("1 = 0")
    rows = audit.profile(empty, "location_area").collect()
    assert sorted(r["column_name"] for r in rows) == sorted(empty.columns)
    assert all(r["rows"] == 0 and r["null_values"] == 0 and r["distinct_values"] == 0 for r in rows)
