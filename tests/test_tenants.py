"""Several tenants in one run: own keys, faulty input, and files that a failed tenant keeps."""

from __future__ import annotations

import json
import os

from loadsnap.jobs.tenants import Tenant, read_tenants, refresh_tenants

ENTITIES = ["location", "sales"]


def write_tables(spark, small_dir, root, drop=()):
    for entity in ENTITIES:
        rows = spark.read.parquet(f"{small_dir}/input_{entity}.parquet").drop(*drop)
        rows.write.mode("overwrite").parquet(f"{root}/input_{entity}.parquet")


def published(root):
    return {e: os.stat(f"{root}/{e}/{e}_current.parquet").st_mtime_ns for e in ENTITIES}


def test_faulty_tenants_do_not_stop_the_others(spark, small_dir, scratch_dir):
    key = ["location_code", "currency_code"]
    config = [
        {"name": "lacking", "output_root": f"{scratch_dir}/out/lacking", "input_root": f"{scratch_dir}/lacking"},
        {"name": "absent", "output_root": f"{scratch_dir}/out/absent", "input_root": f"{scratch_dir}/nowhere"},
        {"name": "whole", "output_root": f"{scratch_dir}/out/whole", "input_root": small_dir, "keys": {"sales": key}},
    ]
    with open(f"{scratch_dir}/tenants.json", "w") as file:
        json.dump(config, file)
    tenants = read_tenants(spark, f"{scratch_dir}/tenants.json")
    assert tenants[2] == Tenant("whole", f"{scratch_dir}/out/whole", small_dir, keys={"sales": key})

    write_tables(spark, small_dir, f"{scratch_dir}/lacking")
    assert refresh_tenants(spark, tenants[:1], ENTITIES).where("published").count() == 2
    before = published(f"{scratch_dir}/out/lacking")
    write_tables(spark, small_dir, f"{scratch_dir}/lacking", drop=["region_name", "product_code"])

    rows = {(r["tenant"], r["entity"]): r for r in refresh_tenants(spark, tenants, ENTITIES).collect()}
    assert len(rows) == 6
    lacking, absent, whole = (rows[t, "sales"] for t in ("lacking", "absent", "whole"))
    assert not lacking["published"] and lacking["input_rows"] is None
    assert "input_sales lacks product_code" in lacking["problem"]
    assert "input_location cannot be read" in absent["problem"] and not os.path.exists(f"{scratch_dir}/out/absent")
    assert published(f"{scratch_dir}/out/lacking") == before

    sales = spark.read.parquet(f"{small_dir}/input_sales.parquet")
    assert whole["published"] and whole["problem"] is None and whole["input_rows"] == sales.count()
    assert whole["current_rows"] == sales.select(*key).distinct().count()
    assert spark.read.parquet(f"{scratch_dir}/out/whole/sales/sales_current.parquet").count() == whole["current_rows"]
