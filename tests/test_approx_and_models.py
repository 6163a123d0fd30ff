"""Approximate reports within their error bounds; forecast quality; store segments."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from loadsnap.jobs import reports as jobs
from loadsnap.plans import approx
from loadsnap.plans.forecast import weekly_quantity


def test_distinct_products_estimate_within_bounds(spark, sf_dir, duck):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_products_per_location(spark, sf_dir).collect()}
    want = {(r[0], r[1]): r[2] for r in duck.execute(approx.APPROX_DISTINCT_PRODUCTS_EXACT_SQL).fetchall()}
    assert set(got) == set(want)
    within5 = 0
    for key, exact in want.items():
        est = got[key]
        if exact <= 100:
            assert est == exact, (key, est, exact)
        err = abs(est - exact) / exact if exact else abs(est)
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(want)


def test_quantiles_are_data_values_with_small_rank_error(spark, sf_dir, duck):
    values = {}
    for cat, q in duck.execute(approx.APPROX_QUANTILE_VALUES_SQL).fetchall():
        values.setdefault(cat, []).append(q)
    rows = jobs.approx_sales_quantity_quantiles(spark, sf_dir).collect()
    assert {r["hierarchy_1_code"] for r in rows} == set(values)
    for r in rows:
        data = sorted(values[r["hierarchy_1_code"]])
        n = len(data)
        assert r["values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in data
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(data) if x == v]
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_heavy_hitters(spark, sf_dir, duck):
    got = {r[0]: r[1] for r in jobs.approx_heavy_hitter_products(spark, sf_dir).collect()}
    shares = {r[0]: r[1] for r in duck.execute(approx.HEAVY_HITTER_EXACT_SQL).fetchall()}
    for product, share in shares.items():
        if share >= 0.01:
            assert product in got
        if share < 0.005:
            assert product not in got
    for product, est in got.items():
        assert abs(est - shares[product]) <= 0.001


def test_forecast_beats_recent_mean(spark, sf_dir):
    forecast = jobs.weekly_demand_forecast(spark, sf_dir)
    sales = jobs.snapshot(spark, sf_dir, "sales")
    weekly = weekly_quantity(sales)
    cutoff = forecast.agg(F.min("week_start")).first()[0]
    horizon = forecast.select("week_start").distinct().count()
    assert horizon == 4 and forecast.where("forecast_quantity < 0").count() == 0
    pairs = forecast.select("product_code", "location_code").distinct()
    recent = (
        weekly.where((F.col("week_start") < F.lit(cutoff)) & (F.col("week_start") >= F.date_sub(F.lit(cutoff), 28)))
        .groupBy("product_code", "location_code")
        .agg((F.sum("quantity") / 4).alias("baseline"))
    )
    actual = weekly.where(F.col("week_start") >= F.lit(cutoff)).select(
        "product_code", "location_code", "week_start", F.col("quantity").alias("actual")
    )
    grid = forecast.join(actual, ["product_code", "location_code", "week_start"], "left").join(
        recent, ["product_code", "location_code"], "left"
    )
    totals = grid.select(
        F.sum(F.abs(F.coalesce("actual", F.lit(0.0)) - F.col("forecast_quantity"))).alias("err"),
        F.sum(F.abs(F.coalesce("actual", F.lit(0.0)) - F.greatest(F.coalesce("baseline", F.lit(0.0)), F.lit(0.0)))).alias(
            "base_err"
        ),
        F.sum(F.coalesce("actual", F.lit(0.0))).alias("total"),
        F.sum("forecast_quantity").alias("forecast"),
    ).first()
    assert pairs.count() > 0
    assert totals["err"] <= totals["base_err"]
    assert 0.7 * totals["total"] <= totals["forecast"] <= 1.3 * totals["total"]


def test_store_clustering_assigns_every_store_once(spark, sf_dir):
    segments = jobs.store_clustering(spark, sf_dir)
    rows = segments.collect()
    stores = [r["location_code"] for r in rows]
    assert len(stores) == len(set(stores)) > 4
    assert {r["segment"] for r in rows} <= set(range(4))
    again = {r["location_code"]: r["segment"] for r in jobs.store_clustering(spark, sf_dir).collect()}
    assert again == {r["location_code"]: r["segment"] for r in rows}
