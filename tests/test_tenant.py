"""Tenant refresh and single-file publishing: files, counts, reruns and empty input."""

from __future__ import annotations

import os

import pytest

from loadsnap.jobs import current as current_jobs
from loadsnap.jobs import tenant
from loadsnap.jobs.tenant import current_single_file_export, refresh_tenant
from loadsnap.plans.entities import ENTITIES
from loadsnap.sinks.files import export_single_file, stage_single_file
from loadsnap.sources.tables import TableSource


def test_refresh_publishes_twelve_single_files(spark, small_dir, scratch_dir):
    counts = {r["entity"]: r for r in refresh_tenant(spark, scratch_dir, input_root=small_dir).collect()}
    assert set(counts) == set(ENTITIES)
    for entity, spec in ENTITIES.items():
        published = f"{scratch_dir}/{entity}/{entity}_current.parquet"
        assert os.path.isfile(published)
        df = spark.read.parquet(published)
        assert tuple(df.columns) == spec.columns
        assert df.count() == counts[entity]["current_rows"]
        raw = spark.read.parquet(f"{small_dir}/input_{entity}.parquet").count()
        assert counts[entity]["input_rows"] == raw
        assert not [n for n in os.listdir(f"{scratch_dir}/{entity}") if n.startswith("_staging")]
    # A rerun on unchanged input publishes the same rows.
    before = spark.read.parquet(f"{scratch_dir}/sales/sales_current.parquet").collect()
    refresh_tenant(spark, scratch_dir, input_root=small_dir)
    after = spark.read.parquet(f"{scratch_dir}/sales/sales_current.parquet").collect()
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, after), key=repr)
    assert spark.sql("SELECT count(*) FROM vw_sales").first()[0] > 0


def test_failed_refresh_keeps_published_files(spark, small_dir, scratch_dir, monkeypatch):
    entities = ["location", "supplier"]
    refresh_tenant(spark, scratch_dir, input_root=small_dir, entities=entities)
    stamps = [os.stat(f"{scratch_dir}/{e}/{e}_current.parquet").st_mtime_ns for e in entities]

    def stage(df, target, staging):
        if "supplier" in target:
            raise RuntimeError("no space left")
        return stage_single_file(df, target, staging)

    monkeypatch.setattr(tenant, "stage_single_file", stage)
    with pytest.raises(RuntimeError, match="no space"):
        refresh_tenant(spark, scratch_dir, input_root=small_dir, entities=entities)
    assert [os.stat(f"{scratch_dir}/{e}/{e}_current.parquet").st_mtime_ns for e in entities] == stamps
    assert not [n for e in entities for n in os.listdir(f"{scratch_dir}/{e}") if n.startswith("_staging")]


def test_single_file_export(spark, sf_dir, scratch_dir):
    df = current_single_file_export(spark, sf_dir, scratch_dir)
    assert os.path.isfile(f"{scratch_dir}/sales/sales_current.parquet")
    assert tuple(df.columns) == ENTITIES["sales"].columns
    expected = current_jobs.sales_current(spark, sf_dir)
    assert df.exceptAll(expected).count() == 0 and expected.exceptAll(df).count() == 0
    assert [n for n in os.listdir(f"{scratch_dir}/sales") if not n.startswith(".")] == ["sales_current.parquet"]


def test_the_file_is_copied_from_written_rows_without_a_shuffle(spark, small_dir, scratch_dir):
    sales = current_jobs.sales_current(spark, small_dir)
    spark.sparkContext.setJobGroup("single-file", "")
    staged = stage_single_file(sales, f"{scratch_dir}/sales.parquet")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert [len(tracker.getJobInfo(i).stageIds) for i in tracker.getJobIdsForGroup("single-file")] == [1]
    copy = spark.read.parquet(staged.data_file)
    assert copy.exceptAll(sales).count() == 0 and sales.exceptAll(copy).count() == 0


def test_snapshots_are_compressed_well_under_any_session(spark, small_dir, scratch_dir):
    codec = "spark.sql.parquet.compression.codec"
    before = spark.conf.get(codec)
    spark.conf.set(codec, "snappy")
    try:
        refresh_tenant(spark, scratch_dir, input_root=small_dir, entities=["location"], single_file=False)
    finally:
        spark.conf.set(codec, before)
    files = [n for n in os.listdir(f"{scratch_dir}/location/location_current") if n.endswith(".parquet")]
    assert files and all(n.endswith(".zstd.parquet") for n in files)


def test_single_file_export_of_empty_input_keeps_schema(spark, sf_dir, scratch_dir):
    empty = current_jobs.sales_current(spark, sf_dir).where("1 = 0")
    target = f"{scratch_dir}/sales/sales_current.parquet"
    export_single_file(empty, target)
    back = spark.read.parquet(target)
    assert back.count() == 0
    assert back.schema.simpleString() == empty.schema.simpleString()


def test_catalog_source(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS tenant_a")
    path = f"{small_dir}/input_supplier.parquet"
    spark.sql(f"CREATE TABLE IF NOT EXISTS tenant_a.input_supplier USING parquet LOCATION '{path}'")
    df = TableSource(spark, database="tenant_a").read("supplier")
    assert df.count() == spark.read.parquet(path).count()


def test_extra_inputs_are_exposed_as_views(spark, small_dir, scratch_dir):
    import os
    import shutil

    inputs = f"{scratch_dir}/inputs"
    os.makedirs(inputs)
    shutil.copyfile(f"{small_dir}/input_location.parquet", f"{inputs}/input_location.parquet")
    # Made-up price-location table: only its presence as a view is checked.
    spark.createDataFrame([(1234567890123, "Merkez")], "FiyatLokasyonID long, name string").write.parquet(
        f"{inputs}/input_price_location.parquet"
    )
    refresh_tenant(spark, f"{scratch_dir}/out", input_root=inputs, entities=["location"])
    assert spark.sql("SELECT count(*) FROM vw_price_location").first()[0] == 1
