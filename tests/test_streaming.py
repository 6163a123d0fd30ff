"""Streaming maintenance: final results equal the batch reports, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadsnap.jobs import current as current_jobs
from loadsnap.jobs import reports as report_jobs
from loadsnap.plans.current import current
from loadsnap.plans.entities import ENTITIES
from loadsnap.sinks.files import list_files, rename_over
from loadsnap.streaming import incremental, maintain
from loadsnap.streaming.incremental import refresh_incremental
from loadsnap.streaming.partitioned import PartitionedVersions
from loadsnap.streaming.versions import VersionedOutput


def _chunks(spark, table, staging, n=5):
    rows = spark.read.parquet(table).withColumn("_pos", F.monotonically_increasing_id())
    rows.repartitionByRange(n, "_pos").drop("_pos").write.parquet(staging)
    return [f for f in list_files(spark, staging, recursive=False) if f.endswith(".parquet")]


def _arrive(spark, files, folder):
    for f in files:
        rename_over(spark, f, f"{folder}/{f.rsplit('/', 1)[-1]}")


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_sales_stream_equals_snapshot_across_restart(spark, small_dir, scratch_dir):
    # The later files are fed first, so older loads arrive after newer ones.
    files = _chunks(spark, f"{small_dir}/input_sales.parquet", f"{scratch_dir}/staging")[::-1]
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _arrive(spark, files[:2], src)
    maintain.maintain_current(spark, "sales", src, out, ck, max_files=1)
    _arrive(spark, files[2:], src)
    result = maintain.maintain_current(spark, "sales", src, out, ck, max_files=1)
    _same(result, current_jobs.sales_current(spark, small_dir))
    assert not os.path.exists(f"{ck}/state")  # all state is in the output
    table = PartitionedVersions(spark, out, result.schema)
    manifests = table.manifests()
    # A run without new files changes nothing.
    again = maintain.maintain_current(spark, "sales", src, out, ck, max_files=1)
    assert table.manifests() == manifests
    _same(again, result)


def test_rows_are_sorted_by_the_hash_of_their_key_first(spark, small_dir):
    sales = maintain.versions(spark.read.parquet(f"{small_dir}/input_sales.parquet"), ENTITIES["sales"])
    newest = maintain.newest_per_key(sales, ENTITIES["sales"])
    plan = newest._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line]
    assert sorts and all(f"Sort [{maintain.KEY_HASH}" in line for line in sorts)


def test_batches_rewrite_only_touched_months(spark, scratch_dir):
    # Made-up sales rows: the second file restates one key of January only.
    cols = (
        "product_code string, location_code string, sales_date date, sales_quantity double, "
        "sales_quantity_unit string, sales_revenue decimal(18,4), purchase_amount decimal(18,4), "
        "currency_code string, load_date timestamp_ntz"
    )

    def row(day, qty, load):
        return ("U1", "LC1", dt.date(2024, 1 if day < 32 else 2, (day - 1) % 31 + 1), qty, "ADET",
                Decimal("1.0000"), None, "TRY", dt.datetime(2024, 3, load))

    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    spark.createDataFrame([row(5, 1.0, 1), row(40, 2.0, 1)], cols).coalesce(1).write.parquet(f"{src}/a")
    maintain.maintain_current(spark, "sales", f"{src}/*", out, ck)
    spark.createDataFrame([row(5, 7.0, 2)], cols).coalesce(1).write.parquet(f"{src}/b")
    result = maintain.maintain_current(spark, "sales", f"{src}/*", out, ck)
    assert sorted(r["sales_quantity"] for r in result.collect()) == [2.0, 7.0]
    table = PartitionedVersions(spark, out, result.schema)
    first, second = table.manifests()[-2:]
    parts = table.current()
    assert f"batch={second:012d}" in parts["202401"]
    assert f"batch={first:012d}" in parts["202402"]


def test_replayed_batch_is_skipped(spark, small_dir, scratch_dir):
    out = VersionedOutput(spark, f"{scratch_dir}/out")
    df = spark.read.parquet(f"{small_dir}/input_location_area.parquet")
    assert out.write(df, 0) is True
    assert out.write(df.limit(1), 0) is False
    assert out.read().count() == df.count()


def test_daily_sales_stream_equals_batch_report(spark, small_dir, scratch_dir):
    files = _chunks(spark, f"{small_dir}/input_sales.parquet", f"{scratch_dir}/staging")
    src = f"{scratch_dir}/src"
    _arrive(spark, files, src)
    result = maintain.maintain_daily_sales_by_location(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", 2)
    _same(result, report_jobs.daily_sales_by_location(spark, small_dir))
    assert not os.path.exists(f"{scratch_dir}/ck/state")


def test_load_counts_stream(spark, small_dir, scratch_dir):
    files = _chunks(spark, f"{small_dir}/input_sales.parquet", f"{scratch_dir}/staging")
    src = f"{scratch_dir}/src"
    _arrive(spark, files, src)
    result = maintain.maintain_sales_load_counts(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", 1)
    sales = spark.read.parquet(f"{small_dir}/input_sales.parquet")
    expected = sales.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("product_code", "location_code", "sales_date")).alias("distinct_keys"),
    )
    _same(result, expected)
    assert not os.path.exists(f"{scratch_dir}/ck/state")


def test_negative_stock_stream(spark, small_dir, scratch_dir):
    files = _chunks(spark, f"{small_dir}/input_inventory.parquet", f"{scratch_dir}/staging")
    src = f"{scratch_dir}/src"
    _arrive(spark, files, src)
    result = maintain.maintain_negative_stock(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", 1)
    _same(result, current_jobs.inventory_current(spark, small_dir).where("stock_quantity <= 0"))


def test_comment_metrics_stream(spark, scratch_dir):
    # Made-up comments, one file per line, including a NULL upvote and a NULL author.
    src = f"{scratch_dir}/comments"
    os.makedirs(src)
    for i, row in enumerate([{"author": "a", "ups": 1}, {"author": "a", "ups": 3}, {"author": "b"}, {"ups": 8}]):
        with open(f"{src}/part-{i}.json", "w") as fh:
            fh.write(json.dumps(row) + "\n")
    result = maintain.maintain_comment_metrics(
        spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", "author string, ups bigint", max_files=1
    ).first()
    assert result["unique_authors"] == 2
    assert abs(result["average_upvotes"] - 4.0) < 1e-12


def test_comment_batches_emit_new_authors_only(spark, scratch_dir, monkeypatch):
    # Made-up comments: authors come again in later files.
    src, emitted = f"{scratch_dir}/comments", []
    os.makedirs(src)
    write = VersionedOutput.write

    def stop_once(self, df, batch_id):
        if batch_id == 2 and emitted.count("stop") == 0:
            emitted.append("stop")
            raise RuntimeError("stopped")
        return write(self, df, batch_id)

    monkeypatch.setattr(VersionedOutput, "write", stop_once)
    args = (spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck", "author string, ups bigint")
    for i in range(4):
        with open(f"{src}/part-{i}.json", "w") as fh:
            fh.writelines(json.dumps({"author": f"a{j % (i + 2)}", "ups": 2**62 if j else None}) + "\n" for j in range(10))
        if i == 2:
            with pytest.raises(Exception, match="stopped"):
                maintain.maintain_comment_metrics(*args)
        result = maintain.maintain_comment_metrics(*args).first()
        assert tuple(result) == (i + 2, float(2**62))
    changes = maintain.comment_changes(spark.read.schema(args[-1]).json(src))
    assert changes.where("new_author = 1").count() == 5 and changes.where("ups is not null").count() == 36


def test_sweep_leaves_two_versions_and_the_stream_goes_on(spark, scratch_dir):
    # Made-up sales: each file restates one month and adds another.
    cols = ", ".join(f"{c} string" for c in ("product_code", "location_code")) + ", sales_date date, sales_quantity double"
    cols += ", sales_quantity_unit string, sales_revenue decimal(18,4), purchase_amount decimal(18,4), currency_code string"
    schema = cols + ", load_date timestamp_ntz"
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    args = ("sales", src, out, f"{scratch_dir}/ck")

    def deliver(i):
        rows = [("p", "s", dt.date(2024, m, 1), float(i), None, None, None, None, dt.datetime(2025, 1, i + 1)) for m in (i, i + 1) if m]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)

    deliver(0)
    table = maintain.maintain_state(spark, *args, max_files=1, keep_version=False)
    for i in range(1, 10):
        deliver(i)
    later = maintain.maintain_state(spark, *args, max_files=1, keep_version=False)
    assert not os.path.exists(f"{scratch_dir}/ck/state")  # nothing beside the versions grows with the keys
    # A batch that stopped half-way, made up for the test, left a folder that no manifest names.
    os.makedirs(f"{out}/data/batch=000000000005/output_part=x")
    before = {i: later.read(before=i + 1).count() for i in later.manifests()[-2:]}
    assert later.sweep() and later.sweep() == []
    assert later.manifests() == [0, *sorted(before)]
    assert {i: later.read(before=i + 1).count() for i in before} == before
    # The first run's folders are listed, and that run's own object removes them.
    assert set(later.outdated()) == {0} and table.sweep() and later.outdated() == {}
    used = {f for i in before for f in later.current(before=i + 1).values()}
    left = {root for root, _, names in os.walk(f"{out}/data") if any(n.endswith(".parquet") for n in names)}
    assert left == used
    deliver(10)
    _same(maintain.maintain_current(spark, *args), current(spark.read.parquet(src), "sales"))


def test_incremental_tenant_equals_full_refresh(spark, small_dir, scratch_dir):
    entities = ["sales", "location", "employee_count"]
    sources = {e: f"{scratch_dir}/stream/{e}" for e in entities}
    waves = {}
    for e in entities:
        files = _chunks(spark, f"{small_dir}/input_{e}.parquet", f"{scratch_dir}/staging/{e}", n=4)[::-1]
        waves[e] = (files[:1], files[1:])
        _arrive(spark, waves[e][0], sources[e])
    args = (f"{scratch_dir}/published", f"{scratch_dir}/state", f"{scratch_dir}/ck")
    refresh_incremental(spark, sources, *args)
    for e in entities:
        _arrive(spark, waves[e][1], sources[e])
    counts = {r["entity"]: r for r in refresh_incremental(spark, sources, *args).collect()}
    for e in entities:
        raw = spark.read.parquet(f"{small_dir}/input_{e}.parquet")
        expected = current(raw, e)
        published = spark.read.parquet(f"{scratch_dir}/published/{e}/{e}_current.parquet")
        assert tuple(published.columns) == ENTITIES[e].columns
        _same(published, expected)
        assert counts[e]["input_rows"] == raw.count()
        assert counts[e]["current_rows"] == expected.count()
        assert not os.path.exists(f"{scratch_dir}/ck/{e}/state")


def _published(folder, entities):
    return {e: os.stat(f"{folder}/{e}/{e}_current.parquet").st_mtime_ns for e in entities}


def test_a_stop_before_publishing_is_completed_by_the_next_run(spark, small_dir, scratch_dir, monkeypatch):
    entities = ["location", "supplier"]
    sources = {e: f"{scratch_dir}/stream/{e}" for e in entities}
    args = (f"{scratch_dir}/published", f"{scratch_dir}/state", f"{scratch_dir}/ck")
    waves = {e: _chunks(spark, f"{small_dir}/input_{e}.parquet", f"{scratch_dir}/staging/{e}", n=2) for e in entities}
    for e in entities:
        _arrive(spark, waves[e][:1], sources[e])
    refresh_incremental(spark, sources, *args)
    before = _published(args[0], entities)
    refresh_incremental(spark, sources, *args)
    assert _published(args[0], entities) == before  # nothing new, nothing written

    for e in entities:
        _arrive(spark, waves[e][1:], sources[e])

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "publish_snapshots", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_incremental(spark, sources, *args)
    assert _published(args[0], entities) == before
    refresh_incremental(spark, sources, *args)
    for e in entities:
        published = spark.read.parquet(f"{args[0]}/{e}/{e}_current.parquet")
        _same(published, current(spark.read.parquet(f"{small_dir}/input_{e}.parquet"), e))


def test_one_failing_entity_leaves_all_published_files(spark, small_dir, scratch_dir):
    entities = ["location", "supplier"]
    sources = {e: f"{scratch_dir}/stream/{e}" for e in entities}
    args = (f"{scratch_dir}/published", f"{scratch_dir}/state", f"{scratch_dir}/ck")
    waves = {e: _chunks(spark, f"{small_dir}/input_{e}.parquet", f"{scratch_dir}/staging/{e}", n=2) for e in entities}
    for e in entities:
        _arrive(spark, waves[e][:1], sources[e])
    refresh_incremental(spark, sources, *args)
    before = _published(args[0], entities)
    _arrive(spark, waves["location"][1:], sources["location"])
    # A file that is not Parquet, made up for the test.
    with open(f"{sources['supplier']}/zz.parquet", "w") as fh:
        fh.write("not a table")
    with pytest.raises(Exception):
        refresh_incremental(spark, sources, *args)
    assert _published(args[0], entities) == before
