"""Shifts of demand and price elasticity. All sales are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from loadsnap.plans.demand import demand_shifts, price_elasticity, shifts


def least_total(series):
    """The cheapest cuts among all possible ones."""
    n = len(series)
    price = 3 * sum((b - a) ** 2 for a, b in zip(series, series[1:])) / 2 / (n - 1) * math.log(n)
    spread = lambda part: sum((x - sum(part) / len(part)) ** 2 for x in part)
    totals = {}
    for k in range(n // 4):
        for cuts in itertools.combinations(range(4, n - 3), k):
            edges = [0, *cuts, n]
            if all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                totals[cuts] = sum(spread(series[a:b]) for a, b in zip(edges, edges[1:])) + price * k
    return totals


def test_shifts_have_the_least_total_of_all_cuts():
    draw = random.Random(3)
    found = 0
    for _ in range(40):
        lengths = [draw.randint(8, 19) for _ in range(5)]
        rows = [[float(draw.choice((1, 4, 30)) if i % 5 == 0 else 0) + draw.random() for i in range(n)] for n in lengths]
        rows = [list(itertools.accumulate(r, lambda a, b: a // 1 + b if b > 1 else a // 1 + b % 1)) for r in rows]
        series = np.zeros((5, 20))
        for i, row in enumerate(rows):
            series[i, 20 - len(row) :] = row
        first = np.array([20 - n for n in lengths])
        for row, cuts, start in zip(rows, shifts(series, first), first):
            totals = least_total(row)
            assert totals[tuple(int(c - start) for c in cuts)] <= min(totals.values()) + 1e-6
            found += len(cuts)
        assert shifts(series * 2, first) == shifts(series, first)
    assert found > 20


SALES = "product_code string, location_code string, sales_date date, sales_quantity double, sales_revenue double, currency_code string"


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    draw, monday, rows = random.Random(1), dt.date(2023, 1, 2), []
    for week in range(60):
        day = monday + dt.timedelta(days=7 * week + draw.randint(0, 6))
        rows += [("moved", "s", day, 10 + draw.random() + 15 * (week >= 24), 1.0, "TRY"), ("steady", "s", day, 0.1, 1.0, "TRY")]
        rows += [("noisy", "s", day, 10 + draw.gauss(0, 3), 1.0, "TRY")]
        rows += [("stopped", "s", day, 5.0 + draw.random(), 1.0, "TRY")] if week < 30 else []
        rows += [("rare", "s", day, 50.0, 1.0, "TRY")] if week % 9 == 0 else []
    rows += [(None, "s", monday, 1.0, 1.0, "TRY"), ("moved", "s", None, 900.0, 1.0, "TRY"), ("moved", "s", monday, None, 1.0, "TRY")]
    got = {(r["product_code"], r["week_start"]): r for r in demand_shifts(spark.createDataFrame(rows, SALES)).collect()}
    assert set(got) == {("moved", monday + dt.timedelta(weeks=24)), ("stopped", monday + dt.timedelta(weeks=30))}
    moved = got["moved", monday + dt.timedelta(weeks=24)]
    assert 10 < moved["mean_before"] < 11 and 25 < moved["mean_after"] < 26
    assert got["stopped", monday + dt.timedelta(weeks=30)]["mean_after"] == 0
    assert demand_shifts(spark.createDataFrame([], SALES)).count() == 0


def test_elasticity_equals_a_least_squares_fit(spark):
    draw, x, y, rows = random.Random(2), [], [], []
    for week in range(30):
        price = draw.uniform(5, 9)
        quantity = 1000 * price**-1.7 * math.exp(draw.gauss(0, 0.05))
        x, y = [*x, math.log(price)], [*y, math.log(quantity)]
        for part in (0.25, 0.75):
            rows.append(("p", "s", dt.date(2024, 1, 1) + dt.timedelta(weeks=week, days=part * 4), quantity * part, price * quantity * part, " try"))
        rows.append(("same price", "s", dt.date(2024, 1, 1) + dt.timedelta(weeks=week), 2.0 + week, 3 * (2.0 + week), "TRY"))
    rows += [("p", "s", dt.date(2024, 1, 1), 1e6, 1.0, "EUR"), ("returned", "s", dt.date(2024, 1, 1), -1.0, -5.0, "TRY")]
    got = {r["product_code"]: r for r in price_elasticity(spark.createDataFrame(rows, SALES)).collect()}
    (slope, _), cov = np.polyfit(x, y, 1, cov=True)
    assert got["p"]["weeks"] == 30
    assert (got["p"]["elasticity"], got["p"]["std_error"]) == (pytest.approx(slope), pytest.approx(math.sqrt(cov[0, 0])))
    assert set(got) == {"p", "same price"} and got["same price"]["elasticity"] is got["same price"]["std_error"] is None
