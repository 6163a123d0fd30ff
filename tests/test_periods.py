"""Overlapping periods resolved to a timeline, against a look at every point. All periods are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from loadsnap.operators.periods import look_up, resolve_periods
from loadsnap.plans.pricing import price_known_at_sale, price_on_sales_date


def test_every_point_has_its_best_period(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["a", "b", None]), draw.randint(0, 90), draw.randint(0, 99), draw.randint(0, 30)) for _ in range(150)]
    rows += [("a", None, 5, 99), ("a", 5, None, 99), ("c", 99991231, 99991231, 1), ("c", 0, 20240101, 0)]
    periods = spark.createDataFrame(rows, "grp string, s int, e int, rank int").select("grp", "s", "e", F.struct("rank").alias("best"))
    timeline = resolve_periods(periods, ["grp"], "s", "e", "best")
    points = [(g, p) for g in ("a", "b", None, "c", "d") for p in (*range(101), 99991230, 99991231)]
    asked = spark.createDataFrame(points, "grp string, point int")
    got = {(r["grp"], r["point"]): r["found"] and r["found"]["rank"] for r in look_up(asked, "point", ["grp"], found=timeline).collect()}
    want = {(g, p): max((k for h, s, e, k in rows if h == g and s is not None and e is not None and s <= p <= e), default=None) for g, p in points}
    assert got == want and len(got) == len(points)
    stretches = sorted((str(r["grp"]), r["s"], r["e"]) for r in timeline.collect())
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(stretches, stretches[1:]))


PRICE = "product_code string, channel string, location_code string, price_type string, price decimal(18,4), currency string, \
start_date_id int, end_date_id int, update_date_id int, price_unit string, load_date timestamp_ntz"


def test_price_known_at_sale_follows_the_loads(spark):
    def version(price, load, kind="LISTE", since=20240101, updated=1):
        return ("p", "RETAIL", "s", kind, Decimal(price), "TRY", since, 99991231, updated, None, load)

    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    history = [version(1, None), version(2, at(5, 23)), version(3, at(9), "INDIRIM"), version(4, at(12)), version(9, at(20), since=20240107, updated=2)]
    prices = spark.createDataFrame(history, PRICE)
    days = {1: 1, 4: 1, 5: 2, 8: 2, 9: None, 11: None, 12: 4, 19: 4, 20: 9}
    sales = spark.createDataFrame([("p", "s", dt.date(2024, 1, d)) for d in days], "product_code string, location_code string, sales_date date")
    today = prices.where("price in (4, 9)")
    got = {r["sales_date"].day: (r["known_price"], r["list_price"], r["changed"]) for r in price_known_at_sale(sales, today, prices).collect()}
    assert got == {d: (k, 4 if d < 7 else 9, k != (4 if d < 7 else 9)) for d, k in days.items()}


def test_many_periods_of_a_product_do_not_multiply_its_sales(spark):
    n = 10_000
    periods = spark.range(n).selectExpr(
        "'p' product_code", "'RETAIL' channel", "'s' location_code", "'LISTE' price_type", "cast(id as decimal(18,4)) price", "'TRY' currency",
        "20240101 start_date_id", "99991231 end_date_id", "cast(id as int) update_date_id",
    )
    sales = spark.range(n).selectExpr("'p' product_code", "'s' location_code", "date_add(date'2023-12-31', cast(id % 500 as int)) sales_date")
    found = price_on_sales_date(sales, periods)
    assert found.groupBy("list_price").count().orderBy("list_price").collect() == [(None, n // 500), (n - 1, n - n // 500)]
