"""Delivery reports and repairs against SQL, their laws and small made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest

from loadsnap.jobs import current as current_jobs
from loadsnap.jobs import deliveries as jobs
from loadsnap.plans import deliveries
from loadsnap.plans.entities import ENTITIES, SUPPLIER
from tests.conftest import assert_same_rows, duck_for

SUPPLIER_SCHEMA = "product_id string, supplier_code string, supplier_name string, leadtime int, load_date timestamp_ntz"
DAY = [dt.datetime(2024, 1, d) for d in range(1, 10)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.load_freshness_by_table, deliveries.LOAD_FRESHNESS_BY_TABLE_SQL),
        (jobs.sales_restatement_lag, deliveries.SALES_RESTATEMENT_LAG_SQL),
        (jobs.business_key_gaps, deliveries.BUSINESS_KEY_GAPS_SQL),
        (jobs.load_history_compact, deliveries.LOAD_HISTORY_COMPACT_SQL),
        (jobs.load_withdrawal, deliveries.LOAD_WITHDRAWAL_SQL),
    ],
)
def test_against_sql(spark, sf_dir, odd_dir, job, sql):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(job(spark, folder), duck_for(folder), sql)


def test_freshness_of_a_table_without_loads(spark):
    loads = spark.createDataFrame([(DAY[0],), (DAY[0],), (DAY[2],), (None,)], "load_date timestamp_ntz")
    found = deliveries.load_freshness({"a": loads, "b": loads.where("1 = 0")}, DAY[3]).collect()
    assert sorted(map(tuple, found)) == [("a", DAY[2], 2, 2, 2.0, 1.0), ("b", None, 0, 0, None, None)]


def test_key_gaps_count_null_as_a_value(spark):
    rows = [("p", "s", "x", 1, DAY[0]), ("p", "s", None, 1, DAY[0]), ("p", "s", None, 1, DAY[0]), (None, "s", "x", 1, DAY[0])]
    found = deliveries.key_gaps(spark.createDataFrame(rows, SUPPLIER_SCHEMA), SUPPLIER).collect()
    assert sorted(map(tuple, found)) == [("supplier", "leadtime", 1, 0, 0), ("supplier", "supplier_name", 1, 1, 1)]


def test_compaction_keeps_every_state(spark, sf_dir, scratch_dir):
    jobs.load_history_compact(spark, sf_dir, scratch_dir)
    again = jobs.load_history_compact(spark, scratch_dir)
    assert again.where("repeated_rows + unchanged_rows > 0").count() == 0
    before, after = (current_jobs.sales_current(spark, root) for root in (sf_dir, scratch_dir))
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_a_value_that_returns_is_kept(spark):
    names = ["x", "x", "y", "x", "x"]
    history = spark.createDataFrame([("p", None, n, 1, d) for n, d in zip(names, DAY)], SUPPLIER_SCHEMA)
    kept = deliveries.compacted(history, deliveries.unchanged_loads(history, SUPPLIER), SUPPLIER)
    assert sorted(r["load_date"] for r in kept.collect()) == [DAY[0], DAY[2], DAY[3]]


def test_withdrawal_splits_every_history(spark, odd_dir, scratch_dir):
    first = jobs.load_withdrawal(spark, odd_dir, output_root=scratch_dir)
    assert first.where("withdrawn_rows > 0").count() > 0
    load = deliveries.fullest_load(spark.read.parquet(f"{odd_dir}/input_sales.parquet"))
    for entity in ENTITIES:
        parts = [spark.read.parquet(f"{scratch_dir}/{p}/input_{entity}.parquet") for p in ("history", "withdrawn")]
        assert parts[0].union(parts[1]).exceptAll(spark.read.parquet(f"{odd_dir}/input_{entity}.parquet")).count() == 0
    again = jobs.load_withdrawal(spark, f"{scratch_dir}/history", load)
    assert again.where("withdrawn_rows + removed_keys + reverted_keys > 0").count() == 0
