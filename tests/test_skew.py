"""A key holding a third of all rows: results stay exact and whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loadsnap.plans import audit
from loadsnap.plans.current import current
from loadsnap.plans.entities import SALES
from loadsnap.plans.history import sales_version_rank


def _with_hot_key(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/input_sales.parquet")
    n = sales.count()
    # Made-up hot key: exact copies in one load plus distinct versions over many loads.
    copies = [("UHOT", "LC0001", dt.date(2024, 1, 1), 1.0, "ADET", Decimal("10.0000"), None, "TRY",
               dt.datetime(2024, 2, 1))] * (n // 3)
    versions = [("UHOT", "LC0001", dt.date(2024, 1, 1), float(i), "ADET", Decimal("10.0000"), None, "TRY",
                 dt.datetime(2024, 1, 2) + dt.timedelta(hours=i)) for i in range(n // 6)]
    hot = spark.createDataFrame(copies + versions, sales.schema)
    return sales.unionByName(hot).repartition(8), n


def test_hot_key_snapshot_rank_and_audit(spark, small_dir):
    history, n = _with_hot_key(spark, small_dir)
    total = history.count()
    hot_rows = n // 3 + n // 6
    assert hot_rows * 3 >= total * 0.99

    snapshot = current(history, "sales")
    hot = snapshot.where("product_code = 'UHOT'").collect()
    assert len(hot) == 1 and hot[0]["sales_quantity"] == 1.0  # the newest load (copies) wins
    assert snapshot.count() == current(spark.read.parquet(f"{small_dir}/input_sales.parquet"), "sales").count() + 1

    ranks = sales_version_rank(history)
    assert ranks.count() == total
    stats = ranks.where("product_code = 'UHOT'").agg(
        F.min("version_rank"), F.max("version_rank"), F.count_distinct("version_rank")
    ).first()
    assert tuple(stats) == (1, hot_rows, hot_rows)
    newest = ranks.where("product_code = 'UHOT' AND version_rank <= {}".format(n // 3))
    assert newest.where("load_date != timestamp_ntz'2024-02-01 00:00:00'").count() == 0

    loads = audit.load_audit(SALES.conform(history), SALES).where("load_date = timestamp_ntz'2024-02-01'")
    row = loads.first()
    assert row["rows"] >= n // 3 and row["new_keys"] <= row["distinct_keys"]


def test_ranks_of_copies_and_ties_are_spread_and_keep_their_values(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/input_sales.parquet")
    # Made-up key with one load: many exact copies, many different rows, and a negative zero.
    day, load = dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)
    quantities = [-0.0] * 2000 + [float(i) for i in range(1, 2001)]
    rows = [(None, "LC0001", day, q, "ADET", None, None, "TRY", load) for q in quantities]
    ranks = sales_version_rank(spark.createDataFrame(rows, sales.schema))
    per_task = [r["count"] for r in ranks.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 4000 and max(per_task) <= 2000
    found = ranks.select("sales_quantity", "version_rank").collect()
    assert sorted(r["version_rank"] for r in found) == list(range(1, 4001))
    assert sum(str(r["sales_quantity"]) == "-0.0" for r in found) == 2000
