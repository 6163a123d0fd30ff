"""Price reports: price valid on a sales day, price changes, market comparison and islands.

Price periods are ``[start_date_id, end_date_id]`` in ``yyyyMMdd`` (``99991231`` = open).
Lookups by day first resolve the overlapping periods of a product and store to a timeline
(``operators/periods.py``), so a product with very many periods does not multiply its sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsnap.functions.normalize import change_ratio, date_from_id, id_from_date, null_safe_equal
from loadsnap.operators.intervals import merge_intervals
from loadsnap.operators.latest import latest_per_key
from loadsnap.operators.periods import look_up, resolve_periods
from loadsnap.plans.current import PRICE_CURRENT_SQL, PRODUCT_MARKET_PRICE_CURRENT_SQL, SALES_CURRENT_SQL
from loadsnap.plans.entities import ENTITIES

#: The first of January of the year 1, in days since 1970.
FIRST_DAY = -719162

PRICE_GROUP = ("product_code", "channel", "location_code", "price_type", "currency")


KEYS = ("product_code", "location_code", "sales_date")


def _sold(sales: DataFrame) -> DataFrame:
    return sales.select(*KEYS).dropna().withColumn("_day_id", id_from_date("sales_date"))


def _list_prices(periods: DataFrame) -> DataFrame:
    """Timeline of RETAIL list prices per product and store: of the periods over a day the last updated counts."""
    lists = periods.where("channel = 'RETAIL' AND price_type = 'LISTE' AND product_code IS NOT NULL AND location_code IS NOT NULL")
    best = F.struct("update_date_id", F.col("start_date_id").alias("since"), F.col("end_date_id").alias("until"), "price", "currency")
    first, last = (F.col(c) if c in periods.columns else F.col(d) for c, d in (("_from", "start_date_id"), ("_to", "end_date_id")))
    lists = lists.select("product_code", "location_code", first.alias("_from"), last.alias("_to"), best.alias("_best"))
    return resolve_periods(lists, KEYS[:2], "_from", "_to", "_best")


def with_list_price(rows: DataFrame, day: str, price: DataFrame) -> DataFrame:
    """``rows`` (product_code, location_code, ``day``, ...) with the RETAIL list price valid at the store on the day."""
    found = look_up(rows.withColumn("_day_id", id_from_date(day)), "_day_id", KEYS[:2], listed=_list_prices(price))
    return found.select(*rows.columns, F.col("listed.price").alias("list_price"), F.col("listed.currency").alias("list_currency"))


def price_on_sales_date(sales: DataFrame, price: DataFrame) -> DataFrame:
    """For each current sale, the RETAIL list price valid at its store on its day."""
    return with_list_price(sales.select(*KEYS).dropna(), "sales_date", price)


def price_known_at_sale(sales: DataFrame, price: DataFrame, price_history: DataFrame) -> DataFrame:
    """For each current sale, the list price as delivered by that day, and the one that ``price`` has today.

    A version of a price counts from the day of its load until that of the next version. It is asked for on days
    that are both sales days and days of knowledge, so it can be the answer just where that time and its period
    overlap: two time axes become one.
    """
    spec = ENTITIES["price"]
    loaded = F.coalesce(id_from_date(spec.version), F.lit(0)).alias("_loaded")
    newest = F.max(F.struct(spec.version, *spec.payload)).alias("_newest")
    versions = spec.conform(price_history).groupBy(*spec.keys, loaded).agg(newest)
    next_load = F.lead("_loaded").over(Window.partitionBy(*spec.keys).orderBy("_loaded"))
    versions = versions.select(*spec.keys, "_loaded", next_load.alias("_next"), "_newest.*")
    versions = versions.withColumn("_from", F.greatest("start_date_id", "_loaded")).withColumn(
        "_to", F.when(F.col("_next").isNull(), F.col("end_date_id")).otherwise(F.least("end_date_id", F.col("_next") - 1))
    )
    versions = versions.where("start_date_id IS NOT NULL AND end_date_id IS NOT NULL")
    found = look_up(_sold(sales), "_day_id", KEYS[:2], known=_list_prices(versions), listed=_list_prices(price))
    same = null_safe_equal(*[[F.col(f"{t}.{c}") for c in ("price", "currency")] for t in ("known", "listed")])
    return found.select(
        *KEYS,
        F.col("known.price").alias("known_price"),
        F.col("known.currency").alias("known_currency"),
        F.col("listed.price").alias("list_price"),
        F.col("listed.currency").alias("list_currency"),
        (~same).alias("changed"),
    )


def price_calendar(price: DataFrame) -> DataFrame:
    """One valid price for each day: overlapping periods of a price list resolved, equal neighbours merged.

    Of the periods over a day the last updated counts, then the one that starts last, then the one that ends first.
    """
    group = ["product_code", "channel", "location_code", "price_type"]
    day = lambda c: F.unix_date(date_from_id(c)) - FIRST_DAY
    best = F.struct("update_date_id", F.col("start_date_id").alias("since"), (-F.col("end_date_id")).alias("until"), "price", "currency")
    periods = price.select(*group, day("start_date_id").alias("_from"), day("end_date_id").alias("_to"), best.alias("_best"))
    days = resolve_periods(periods, group, "_from", "_to", "_best")
    date = lambda c: F.date_from_unix_date(F.col(c) + FIRST_DAY).alias(c)
    days = days.select(*group, date("_from"), date("_to"), "_best.price", "_best.currency")
    merged = merge_intervals(days, [*group, "price", "currency"], "_from", "_to")
    return merged.groupBy(*group, "price", "currency", "_island").agg(
        id_from_date(F.min("_from")).alias("valid_from"), id_from_date(F.max("_to")).alias("valid_to")
    ).select(*group, "valid_from", "valid_to", "price", "currency")


def price_change_history(price: DataFrame) -> DataFrame:
    order = Window.partitionBy(*PRICE_GROUP).orderBy(
        F.col("start_date_id").asc_nulls_first(),
        F.col("end_date_id").asc_nulls_first(),
        F.col("update_date_id").asc_nulls_first(),
    )
    return price.select(
        "product_code",
        "channel",
        "location_code",
        "start_date_id",
        "end_date_id",
        "update_date_id",
        "price_type",
        "currency",
        "price",
        F.lag("price").over(order).alias("previous_price"),
    ).withColumn("change_ratio", change_ratio("price", "previous_price"))


def price_vs_market_price(market_price: DataFrame, price: DataFrame) -> DataFrame:
    """Lowest lira RETAIL list price valid on each market observation's day, against it.

    The range lookup runs once per distinct (product, day); the 25 or so price locations
    observed for a product on a day share the result. Stores mostly price a product for the same
    periods, so a day meets only the lowest price of each period and not every store's.
    """
    observed = market_price.where(
        F.col("TarihID").isNotNull() & F.col("UrunKod").isNotNull() & F.col("PiyasaTLTutar").isNotNull()
    )
    days = observed.select(F.col("UrunKod").alias("_product"), F.col("TarihID").alias("_day")).distinct()
    lists = price.where(
        (F.col("channel") == "RETAIL")
        & (F.col("price_type") == "LISTE")
        & (F.col("currency") == "TRY")
        & F.col("price").isNotNull()
    ).groupBy("product_code", "start_date_id", "end_date_id").agg(F.min("price").alias("price"))
    ours = (
        days.join(
            lists,
            (F.col("_product") == F.col("product_code"))
            & (F.col("start_date_id") <= F.col("_day"))
            & (F.col("_day") <= F.col("end_date_id")),
        )
        .groupBy("_product", "_day")
        .agg(F.min("price").alias("our_price"))
    )
    joined = observed.join(
        ours, (F.col("UrunKod") == F.col("_product")) & (F.col("TarihID") == F.col("_day")), "left"
    )
    return joined.select(
        "TarihID",
        "UrunKod",
        "FiyatLokasyonID",
        "PiyasaTLTutar",
        "our_price",
        change_ratio("our_price", "PiyasaTLTutar").alias("gap_ratio"),
    )


def market_price_by_price_location(market_price: DataFrame, price: DataFrame, price_location: DataFrame) -> DataFrame:
    """Monthly market prices at each price location, and how our shelf prices compare there.

    ``price_location`` is the history of the locations' names; the newest row of each counts.
    """
    compared = price_vs_market_price(market_price, price)
    monthly = compared.groupBy("FiyatLokasyonID", F.floor(F.col("TarihID") / 100).cast("int").alias("month")).agg(
        F.count("*").alias("observations"),
        F.count_distinct("UrunKod").alias("products"),
        (F.sum("PiyasaTLTutar").cast("double") / F.count("*")).alias("avg_market_price"),
        F.count("gap_ratio").alias("compared"),
        F.avg("gap_ratio").alias("avg_gap_ratio"),
        F.count_if(F.col("gap_ratio").isNotNull() & (F.col("PiyasaTLTutar") < F.col("our_price"))).alias("undercut"),
    )
    named = ["price_location_name", "city", "channel"]
    names = latest_per_key(price_location, ["FiyatLokasyonID"], columns=["FiyatLokasyonID", *named])
    return monthly.join(names, "FiyatLokasyonID", "left").select(
        "FiyatLokasyonID",
        "month",
        *named,
        "observations",
        "products",
        "avg_market_price",
        "compared",
        "avg_gap_ratio",
        "undercut",
    )


def price_period_islands(price: DataFrame) -> DataFrame:
    """Touching or overlapping periods of the same price merged into continuous islands."""
    periods = price.where(
        F.col("start_date_id").isNotNull() & F.col("end_date_id").isNotNull() & F.col("price").isNotNull()
    ).select(
        *PRICE_GROUP,
        "price",
        "start_date_id",
        "end_date_id",
        date_from_id("start_date_id").alias("_start"),
        date_from_id("end_date_id").alias("_end"),
    ).where(F.col("_start").isNotNull() & F.col("_end").isNotNull())
    merged = merge_intervals(periods, list(PRICE_GROUP) + ["price"], "_start", "_end")
    return merged.groupBy(*PRICE_GROUP, "price", "_island").agg(
        F.min("start_date_id").alias("island_start"),
        F.max("end_date_id").alias("island_end"),
        F.count(F.lit(1)).alias("periods"),
    ).drop("_island")


_DAY_ID = "(year(s.sales_date) * 10000 + month(s.sales_date) * 100 + day(s.sales_date))"

PRICE_ON_SALES_DATE_SQL = f"""
SELECT product_code, location_code, sales_date, list_price, list_currency FROM (
  SELECT s.product_code, s.location_code, s.sales_date, p.price AS list_price, p.currency AS list_currency,
         row_number() OVER (PARTITION BY s.product_code, s.location_code, s.sales_date
                            ORDER BY p.update_date_id DESC NULLS LAST, p.start_date_id DESC NULLS LAST,
                                     p.end_date_id DESC NULLS LAST, p.price DESC NULLS LAST,
                                     p.currency DESC NULLS LAST) AS rn
  FROM ({SALES_CURRENT_SQL}) s
  LEFT JOIN ({PRICE_CURRENT_SQL}) p
    ON p.product_code = s.product_code AND p.location_code = s.location_code
   AND p.channel = 'RETAIL' AND p.price_type = 'LISTE'
   AND p.start_date_id <= {_DAY_ID} AND {_DAY_ID} <= p.end_date_id
  WHERE s.product_code IS NOT NULL AND s.location_code IS NOT NULL AND s.sales_date IS NOT NULL)
WHERE rn = 1
"""

PRICE_KNOWN_AT_SALE_SQL = f"""
WITH listed AS ({PRICE_ON_SALES_DATE_SQL}),
versions AS (
  SELECT s.product_code, s.location_code, s.sales_date, p.* EXCLUDE (product_code, location_code)
  FROM listed s JOIN input_price p ON p.product_code = s.product_code AND p.location_code = s.location_code
   AND (p.load_date IS NULL OR p.load_date < s.sales_date + INTERVAL 1 DAY)
  QUALIFY row_number() OVER (
    PARTITION BY s.product_code, s.location_code, s.sales_date, channel, start_date_id, end_date_id, update_date_id
    ORDER BY load_date DESC NULLS LAST, price_type DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST) = 1),
known AS (
  SELECT * FROM versions s
  WHERE channel = 'RETAIL' AND price_type = 'LISTE' AND start_date_id <= {_DAY_ID} AND {_DAY_ID} <= end_date_id
  QUALIFY row_number() OVER (
    PARTITION BY product_code, location_code, sales_date
    ORDER BY update_date_id DESC NULLS LAST, start_date_id DESC, end_date_id DESC, price DESC NULLS LAST,
             currency DESC NULLS LAST) = 1)
SELECT product_code, location_code, sales_date, k.price AS known_price, k.currency AS known_currency, list_price, list_currency,
       k.price IS DISTINCT FROM list_price OR k.currency IS DISTINCT FROM list_currency AS changed
FROM listed LEFT JOIN known k USING (product_code, location_code, sales_date)
"""

# States the days up to the last bound below the open end one by one; the open end is a day of its own.
PRICE_CALENDAR_SQL = f"""
WITH p AS (
  SELECT *, try_strptime(lpad(start_date_id::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS s,
         try_strptime(lpad(end_date_id::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS e
  FROM ({PRICE_CURRENT_SQL}) x),
horizon AS (SELECT max(d) + INTERVAL 1 DAY AS last FROM (
  SELECT s AS d FROM p UNION ALL SELECT e FROM p WHERE end_date_id < 99991231) x),
days AS (
  SELECT p.*, unnest(generate_series(s::TIMESTAMP, least(e::TIMESTAMP, last), INTERVAL 1 DAY))::DATE AS d, last
  FROM p, horizon WHERE s <= e),
chosen AS (
  SELECT * FROM days QUALIFY row_number() OVER (
    PARTITION BY product_code, channel, location_code, price_type, d
    ORDER BY update_date_id DESC NULLS LAST, start_date_id DESC, end_date_id, price DESC NULLS LAST, currency DESC NULLS LAST) = 1),
numbered AS (
  SELECT *, d - row_number() OVER (PARTITION BY product_code, channel, location_code, price_type, price, currency ORDER BY d)::INTEGER AS run
  FROM chosen)
SELECT product_code, channel, location_code, price_type, strftime(min(d), '%Y%m%d')::INTEGER AS valid_from,
       CASE WHEN max(d) = max(last) THEN 99991231 ELSE strftime(max(d), '%Y%m%d')::INTEGER END AS valid_to, price, currency
FROM numbered GROUP BY product_code, channel, location_code, price_type, price, currency, run
"""

PRICE_CHANGE_HISTORY_SQL = f"""
SELECT product_code, channel, location_code, start_date_id, end_date_id, update_date_id, price_type,
       currency, price, previous_price,
       CASE WHEN previous_price IS NULL OR price IS NULL OR previous_price = 0 THEN NULL
            ELSE price::DOUBLE / previous_price::DOUBLE - 1 END AS change_ratio
FROM (
  SELECT *, lag(price) OVER (PARTITION BY product_code, channel, location_code, price_type, currency
                             ORDER BY start_date_id ASC NULLS FIRST, end_date_id ASC NULLS FIRST,
                                      update_date_id ASC NULLS FIRST) AS previous_price
  FROM ({PRICE_CURRENT_SQL}) p)
"""

PRICE_VS_MARKET_PRICE_SQL = f"""
SELECT m.TarihID, m.UrunKod, m.FiyatLokasyonID, m.PiyasaTLTutar, o.our_price,
       CASE WHEN o.our_price IS NULL OR m.PiyasaTLTutar = 0 THEN NULL
            ELSE o.our_price::DOUBLE / m.PiyasaTLTutar::DOUBLE - 1 END AS gap_ratio
FROM ({PRODUCT_MARKET_PRICE_CURRENT_SQL}) m
LEFT JOIN (
  SELECT d.UrunKod, d.TarihID, min(p.price) AS our_price
  FROM (SELECT DISTINCT UrunKod, TarihID FROM ({PRODUCT_MARKET_PRICE_CURRENT_SQL}) x) d
  JOIN ({PRICE_CURRENT_SQL}) p
    ON p.product_code = d.UrunKod AND p.channel = 'RETAIL' AND p.price_type = 'LISTE' AND p.currency = 'TRY'
   AND p.start_date_id <= d.TarihID AND d.TarihID <= p.end_date_id
  GROUP BY 1, 2) o ON o.UrunKod = m.UrunKod AND o.TarihID = m.TarihID
WHERE m.TarihID IS NOT NULL AND m.UrunKod IS NOT NULL AND m.PiyasaTLTutar IS NOT NULL
"""

MARKET_PRICE_BY_PRICE_LOCATION_SQL = f"""
SELECT m.FiyatLokasyonID, m.month, l.price_location_name, l.city, l.channel, m.* EXCLUDE (FiyatLokasyonID, month)
FROM (
  SELECT FiyatLokasyonID, (TarihID // 100)::INTEGER AS month, count(*) AS observations,
         count(DISTINCT UrunKod) AS products, sum(PiyasaTLTutar)::DOUBLE / count(*) AS avg_market_price,
         count(gap_ratio) AS compared, avg(gap_ratio) AS avg_gap_ratio,
         count_if(gap_ratio IS NOT NULL AND PiyasaTLTutar < our_price) AS undercut
  FROM ({PRICE_VS_MARKET_PRICE_SQL}) x GROUP BY 1, 2) m
LEFT JOIN (
  SELECT * FROM input_price_location
  QUALIFY row_number() OVER (PARTITION BY FiyatLokasyonID ORDER BY load_date DESC NULLS LAST,
    price_location_name DESC NULLS LAST, city DESC NULLS LAST, channel DESC NULLS LAST) = 1) l USING (FiyatLokasyonID)
"""

PRICE_PERIOD_ISLANDS_SQL = f"""
WITH p AS (
  SELECT product_code, channel, location_code, price_type, currency, price, start_date_id, end_date_id,
         strptime(start_date_id::VARCHAR, '%Y%m%d')::DATE AS s, strptime(end_date_id::VARCHAR, '%Y%m%d')::DATE AS e
  FROM ({PRICE_CURRENT_SQL}) x
  WHERE start_date_id IS NOT NULL AND end_date_id IS NOT NULL AND price IS NOT NULL),
f AS (
  SELECT *, max(e) OVER (PARTITION BY product_code, channel, location_code, price_type, currency, price
                         ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM p),
g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end + INTERVAL 1 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY product_code, channel, location_code, price_type, currency, price
                    ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM f)
SELECT product_code, channel, location_code, price_type, currency, price,
       min(start_date_id) AS island_start, max(end_date_id) AS island_end, count(*) AS periods
FROM g GROUP BY product_code, channel, location_code, price_type, currency, price, island
"""
