"""How demand reacts to prices, and when it moved to a new level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsnap.functions.normalize import week_start
from loadsnap.plans.current import SALES_CURRENT_SQL

#: Weeks that a slope is estimated from at least, and the highest price over the lowest.
WEEKS, PRICE_RANGE = 10, 1.01
#: Weekly quantities and revenues below this are rounding errors or returns.
SMALLEST = 0.0005

#: Weeks with sales that a series needs, weeks between two shifts at least, and the price of a shift in
#: variances times the logarithm of the series' length.
SERIES, SEGMENT, PENALTY = 8, 4, 3
#: Numbers that a task compares at once.
CELLS = 4_000_000


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Per product the slope of log weekly quantity on log price, with its standard error.

    The regression needs a few moments for each product, which combine before the shuffle, so a
    product with very many sales costs no more than others.
    """
    lira = F.upper(F.trim("currency_code")) == "TRY"
    sold = sales.where(lira).select(
        "product_code", week_start("sales_date").alias("_week"), F.col("sales_quantity").alias("_q"), F.col("sales_revenue").alias("_r")
    )
    weekly = sold.dropna().groupBy("product_code", "_week").agg(F.sum("_q").alias("_q"), F.sum("_r").cast("double").alias("_r"))
    weekly = weekly.where((F.col("_q") >= SMALLEST) & (F.col("_r") >= SMALLEST)).select(
        "product_code", F.log("_q").alias("_y"), F.log(F.col("_r") / F.col("_q")).alias("_x")
    )
    moments = weekly.groupBy("product_code").agg(
        F.count("*").alias("weeks"),
        F.regr_sxx("_y", "_x").alias("_xx"),
        F.regr_sxy("_y", "_x").alias("_xy"),
        F.regr_syy("_y", "_x").alias("_yy"),
        (F.max("_x") - F.min("_x")).alias("_range"),
    )
    enough = (F.col("weeks") >= WEEKS) & (F.col("_range") >= float(np.log(PRICE_RANGE)))
    left = F.greatest(F.col("_yy") - F.col("_xy") * F.col("_xy") / F.col("_xx"), F.lit(0.0))
    return moments.select(
        "product_code",
        "weeks",
        F.when(enough, F.col("_xy") / F.col("_xx")).alias("elasticity"),
        F.when(enough, F.sqrt(left / (F.col("weeks") - 2) / F.col("_xx"))).alias("std_error"),
    )


def shifts(series: np.ndarray, first: np.ndarray) -> list[list[int]]:
    """Where each row of ``series`` moves to another level; row i counts from the column ``first[i]`` on.

    The cuts make the sum of squared deviations from the segments' means, plus a price for each cut, as small
    as possible. The best cuts up to a week follow from the best ones up to each earlier week,
    so all rows advance together, week by week.
    """
    rows, n = series.shape
    own = np.arange(n) >= first[:, None]
    length = n - first
    steps = np.diff(series, axis=1) ** 2 * own[:, :-1]
    # A hair's breadth more than the price decides ties for fewer cuts.
    price = PENALTY * steps.sum(1) / 2 / np.maximum(length - 1, 1) * np.log(length) * (1 + 1e-9)
    centred = np.where(own, series - (series * own).sum(1, keepdims=True) / length[:, None], 0.0)
    zero = np.zeros((rows, 1))
    sums, squares = (np.hstack([zero, np.cumsum(x, axis=1)]) for x in (centred, centred**2))
    best = np.full((rows, n + 1), np.inf)
    best[np.arange(rows), first] = -price
    origin = np.zeros((rows, n + 1), np.int64)
    for end in range(SEGMENT, n + 1):
        starts = np.arange(end - SEGMENT + 1)
        deviation = squares[:, end, None] - squares[:, starts] - (sums[:, end, None] - sums[:, starts]) ** 2 / (end - starts)
        total = best[:, starts] + np.maximum(deviation, 0) + price[:, None]
        choice = total.argmin(1)
        lowest = total[np.arange(rows), choice]
        later = end > first
        best[later, end], origin[later, end] = lowest[later], choice[later]
    found: list[list[int]] = []
    for row in range(rows):
        cuts, at = [], n
        # Without any change from week to week there is nothing to cut.
        while price[row] > 0 and (at := int(origin[row, at])) > first[row]:
            cuts.append(at)
        found.append(cuts[::-1])
    return found


def demand_shifts(sales: DataFrame) -> DataFrame:
    """The weeks in which demand for a product at a store moved to a lasting new level, and the levels around.

    A store's product is one series with a number for each week, so the series of very many stores and
    products spread over tasks and none is long.
    """
    week = F.datediff(week_start("sales_date"), F.lit(dt.date(1970, 1, 5))) / 7
    sold = sales.select("product_code", "location_code", week.cast("int").alias("week"), F.col("sales_quantity").alias("quantity"))
    sold = sold.dropna(subset=["product_code", "location_code", "week"])
    weekly = sold.groupBy("product_code", "location_code", "week").agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"))
    last = weekly.agg(F.max("week")).first()[0] or 0
    weeks = F.collect_list(F.struct("week", "quantity")).alias("weeks")
    series = weekly.groupBy("product_code", "location_code").agg(weeks).where(F.size("weeks") >= SERIES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            start = 0
            while start < len(whole):
                pairs = whole.slice(start, max(1, CELLS // (last + 1 - min(_weeks(whole, start)[0]))))
                start += len(pairs)
                yield _shifts_of(pairs, last)

    return series.mapInArrow(
        search, "product_code string, location_code string, week_start date, mean_before double, mean_after double"
    )


def _weeks(batch: pa.RecordBatch, start: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Week, quantity and row of all sums of a batch from the row ``start`` on."""
    lists = batch.column(2).slice(start)
    flat = lists.flatten()
    week, quantity = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    return week, quantity, np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))


def _shifts_of(pairs: pa.RecordBatch, last: int) -> pa.RecordBatch:
    week, quantity, row = _weeks(pairs)
    zero = int(week.min())
    series = np.zeros((len(pairs), last + 1 - zero))
    series[row, week - zero] = quantity
    first = np.full(len(pairs), last - zero)
    np.minimum.at(first, row, week - zero)
    owners, days, before, after = [], [], [], []
    for i, cuts in enumerate(shifts(series, first)):
        edges = [int(first[i]), *cuts, series.shape[1]]
        means = [float(series[i, a:b].mean()) for a, b in zip(edges, edges[1:])]
        owners += [i] * len(cuts)
        days += [dt.date(1970, 1, 5) + dt.timedelta(weeks=zero + cut) for cut in cuts]
        before += means[:-1]
        after += means[1:]
    at = pa.array(owners, pa.int32())
    columns = [pairs.column(0).take(at), pairs.column(1).take(at), pa.array(days, pa.date32()), pa.array(before, pa.float64()), pa.array(after, pa.float64())]
    return pa.RecordBatch.from_arrays(columns, ["product_code", "location_code", "week_start", "mean_before", "mean_after"])


PRICE_ELASTICITY_SQL = f"""
WITH w AS (
  SELECT product_code, sum(sales_quantity) AS q, sum(sales_revenue)::DOUBLE AS r FROM ({SALES_CURRENT_SQL}) s
  WHERE upper(trim(currency_code)) = 'TRY' AND product_code IS NOT NULL AND sales_date IS NOT NULL
    AND sales_quantity IS NOT NULL AND sales_revenue IS NOT NULL
  GROUP BY product_code, date_trunc('week', sales_date)),
p AS (SELECT product_code, ln(q) AS y, ln(r / q) AS x FROM w WHERE q >= {SMALLEST} AND r >= {SMALLEST}),
m AS (SELECT product_code, avg(x) AS mx, avg(y) AS my, count(*) AS weeks, max(x) - min(x) >= ln({PRICE_RANGE}) AND count(*) >= {WEEKS} AS enough
      FROM p GROUP BY product_code),
b AS (SELECT product_code, weeks, enough, mx, my, sum((x - mx) * (y - my)) / nullif(sum((x - mx) ** 2), 0) AS slope, sum((x - mx) ** 2) AS xx
      FROM p JOIN m USING (product_code) GROUP BY ALL)
SELECT product_code, weeks, CASE WHEN enough THEN slope END AS elasticity,
       CASE WHEN enough THEN sqrt(sum((y - my - slope * (x - mx)) ** 2) / (weeks - 2) / xx) END AS std_error
FROM p JOIN b USING (product_code) GROUP BY product_code, weeks, enough, slope, xx
"""
