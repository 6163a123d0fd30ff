"""Reports and repairs on deliveries: freshness, late restatements, key checks, compaction, withdrawal.

A load is one delivery of a table, known by its ``load_date``. A key has at most one group of rows for
each load, so steps that order a key's loads handle as many rows as there were deliveries, however
many rows the key has in all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsnap.functions.normalize import comparable_text, days_between, month_id
from loadsnap.plans.entities import ENTITIES, SALES, EntitySpec


def _one_row_each(spark: SparkSession, names: list[str], column: str) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias(column))


def _time(at: dt.datetime | None) -> Column:
    """``at`` as a literal that no time zone shifts."""
    return F.lit(at and at.isoformat(" ")).cast("timestamp_ntz")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_freshness(histories: Mapping[str, DataFrame], at: dt.datetime | None = None) -> DataFrame:
    """Per table: its newest load, recent loads, the gap before the newest and its age at ``at``.

    ``at`` defaults to the newest load of all tables; later loads are ignored.
    """
    loads = _union(
        [
            df.where("load_date is not null").select(F.lit(e).alias("entity"), "load_date").distinct()
            for e, df in histories.items()
        ]
    )
    now = loads.select(F.max("load_date")).scalar() if at is None else _time(at)
    recent = lambda days: F.count_if(F.col("load_date") > now - F.expr(f"INTERVAL {days} DAYS"))
    before = F.lag("load_date").over(Window.partitionBy("entity").orderBy("load_date"))
    found = (
        loads.where(F.col("load_date") <= now)
        .withColumn("before", before)
        .groupBy("entity")
        .agg(
            F.max("load_date").alias("newest_load_date"),
            recent(7).alias("loads_7_days"),
            recent(30).alias("loads_30_days"),
            F.max_by("before", "load_date").alias("before"),
        )
    )
    tables = _one_row_each(loads.sparkSession, list(histories), "entity")
    return tables.join(found, "entity", "left").select(
        "entity",
        "newest_load_date",
        F.coalesce("loads_7_days", F.lit(0)).cast("long").alias("loads_7_days"),
        F.coalesce("loads_30_days", F.lit(0)).cast("long").alias("loads_30_days"),
        days_between("before", "newest_load_date").alias("gap_days"),
        days_between("newest_load_date", now).alias("age_days"),
    )


def sales_restatement_lag(history: DataFrame) -> DataFrame:
    """Per sales month: how many days after a key's first delivery its later deliveries come."""
    loads = history.where("load_date is not null").select(*SALES.keys, "load_date").distinct()
    first = F.min("load_date").over(Window.partitionBy(*SALES.keys))
    lags = loads.withColumn("first", first).select(
        month_id("sales_date").alias("sales_month"),
        F.when(F.col("load_date") > F.col("first"), days_between("first", "load_date")).alias("lag"),
    )
    return lags.groupBy("sales_month").agg(
        F.count("lag").alias("restatements"),
        F.percentile("lag", 0.5).alias("median_lag_days"),
        F.percentile("lag", 0.9).alias("p90_lag_days"),
    )


def key_gaps(history: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per column outside the key: does it tell apart rows that share a key within one load?

    ``conflicts`` counts the keys with several distinct rows in one load, ``differing`` those in which
    the column has several values and ``resolved`` those in which each row has a value of its own.
    """
    place = [*spec.keys, spec.version]
    # Dealt by place once, so that equal rows and those of one conflict meet without further shuffles.
    rows = spec.conform(history).where(F.col(spec.version).isNotNull()).repartition(*place).distinct()
    shared = rows.withColumn("_rows", F.count("*").over(Window.partitionBy(*place))).where("_rows >= 2")
    cells = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), comparable_text(f).alias("value"))
            for f in rows.schema
            if f.name in spec.payload
        ]
    )
    values = shared.select(F.struct(*place).alias("place"), F.inline(cells))
    per_conflict = (
        values.groupBy("place", "column_name", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("place", "column_name")
        .agg(F.count("*").alias("values"), F.sum("rows").alias("rows"))
    )
    found = per_conflict.groupBy("column_name").agg(
        F.count("*").alias("conflicts"),
        F.count_if(F.col("values") >= 2).alias("differing"),
        F.count_if(F.col("values") == F.col("rows")).alias("resolved"),
    )
    columns = _one_row_each(history.sparkSession, list(spec.payload), "column_name")
    return columns.join(found, "column_name", "left").select(
        F.lit(spec.name).alias("entity"),
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("conflicts", "differing", "resolved")],
    )


def business_key_gaps(histories: Mapping[str, DataFrame]) -> DataFrame:
    return _union([key_gaps(df, ENTITIES[e]) for e, df in histories.items()])


def _input_keys(history: DataFrame, spec: EntitySpec) -> list[str]:
    """The key's columns under their names in ``history``."""
    by_lower = {c.lower(): c for c in history.columns}
    return [by_lower[spec.sources.get(k, k).lower()] for k in spec.keys]


def unchanged_loads(history: DataFrame, spec: EntitySpec, repeats: bool = True) -> DataFrame:
    """``place``: (key, load) of every load that repeats the key's only row of the load before.

    ``repeats`` is False for a ``history`` that is known to hold each row once.
    """
    keys = _input_keys(history, spec)
    others = [c for c in history.columns if c not in keys and c != spec.version]
    rows = history.distinct() if repeats else history
    per_load = (
        rows.where(F.col(spec.version).isNotNull())
        .repartition(*keys)  # serves both the grouping and the order of a key's loads
        .groupBy(*keys, spec.version)
        .agg(F.count("*").alias("_rows"), F.first(F.struct(*others)).alias("_values"))
    )
    by_load = Window.partitionBy(*keys).orderBy(spec.version)
    only = F.when(F.col("_rows") == 1, F.col("_values"))  # NULL where a load has several rows
    same = only == F.lag(only).over(by_load)
    return per_load.withColumn("_same", same).where("_same").select(F.struct(*keys, spec.version).alias("place"))


def compacted(history: DataFrame, unchanged: DataFrame, spec: EntitySpec, repeats: bool = True) -> DataFrame:
    """``history`` with each row once and without the ``unchanged`` loads; ``repeats`` as in ``unchanged_loads``."""
    place = F.struct(*_input_keys(history, spec), spec.version)
    rows = history.distinct() if repeats else history
    return rows.join(unchanged, place == F.col("place"), "left_anti")


def fullest_load(history: DataFrame) -> dt.datetime | None:
    """The load with the most rows, the earliest of equals; None without dated rows."""
    sizes = history.where("load_date is not null").groupBy("load_date").count()
    top = sizes.orderBy(F.desc("count"), "load_date").first()
    return top["load_date"] if top else None


def of_load(load: dt.datetime | None) -> Column:
    """True for rows of ``load``, false for all others, rows without a load date included."""
    return F.col("load_date").eqNullSafe(_time(load)) & F.col("load_date").isNotNull()


def withdrawal_effect(history: DataFrame, spec: EntitySpec, load: dt.datetime | None) -> DataFrame:
    """One row: what the snapshot of ``history`` loses when ``load`` is taken out."""
    per_key = history.groupBy(*_input_keys(history, spec)).agg(
        F.count("*").alias("rows"), F.count_if(of_load(load)).alias("gone"), F.max("load_date").alias("load_date")
    )
    return per_key.agg(
        F.lit(spec.name).alias("entity"),
        F.coalesce(F.sum("gone"), F.lit(0)).alias("withdrawn_rows"),
        F.count_if(F.expr("gone = rows")).alias("removed_keys"),
        F.count_if(F.expr("gone < rows") & of_load(load)).alias("reverted_keys"),
    )


_FRESHNESS_TABLES = [*ENTITIES, "price_location"]
LOAD_FRESHNESS_BY_TABLE_SQL = f"""
WITH l AS ({" UNION ".join(f"SELECT '{e}' AS entity, load_date FROM input_{e}" for e in _FRESHNESS_TABLES)}),
t AS (SELECT max(load_date) AS t FROM l),
r AS (SELECT *, lag(load_date) OVER (PARTITION BY entity ORDER BY load_date NULLS FIRST) AS before FROM l, t)
SELECT entity, max(load_date) AS newest_load_date,
       count(*) FILTER (load_date > t - INTERVAL 7 DAY) AS loads_7_days,
       count(*) FILTER (load_date > t - INTERVAL 30 DAY) AS loads_30_days,
       (epoch_us(max(load_date)) - epoch_us(arg_max(before, load_date))) / 86400e6 AS gap_days,
       (epoch_us(any_value(t)) - epoch_us(max(load_date))) / 86400e6 AS age_days
FROM r GROUP BY entity
"""

SALES_RESTATEMENT_LAG_SQL = """
WITH l AS (SELECT DISTINCT product_code, location_code, sales_date, load_date FROM input_sales
           WHERE load_date IS NOT NULL),
f AS (SELECT *, min(load_date) OVER (PARTITION BY product_code, location_code, sales_date) AS first FROM l),
g AS (SELECT year(sales_date) * 100 + month(sales_date) AS sales_month,
             CASE WHEN load_date > first THEN (epoch_us(load_date) - epoch_us(first)) / 86400e6 END AS lag FROM f)
SELECT sales_month, count(lag) AS restatements, quantile_cont(lag, 0.5) AS median_lag_days,
       quantile_cont(lag, 0.9) AS p90_lag_days
FROM g GROUP BY sales_month
"""


def _keys_sql(spec: EntitySpec) -> str:
    return ", ".join(spec.sources.get(k, k) for k in spec.keys)


def _key_gaps_sql(spec: EntitySpec, column: str) -> str:
    return f"""
SELECT '{spec.name}' AS entity, '{column}' AS column_name, count(*) AS conflicts,
       count(*) FILTER (v >= 2) AS differing, count(*) FILTER (v = n) AS resolved
FROM (SELECT count(*) AS n, count(DISTINCT row({spec.sources.get(column, column)})) AS v
      FROM (SELECT DISTINCT * FROM {spec.table} WHERE load_date IS NOT NULL)
      GROUP BY {_keys_sql(spec)}, load_date)
WHERE n >= 2"""


BUSINESS_KEY_GAPS_SQL = "\nUNION ALL".join(_key_gaps_sql(s, c) for s in ENTITIES.values() for c in s.payload)


def _compaction_sql(spec: EntitySpec) -> str:
    keys = _keys_sql(spec)
    payload = ", ".join(spec.sources.get(c, c) for c in spec.payload)
    return f"""
SELECT '{spec.name}' AS entity, n AS input_rows, n - d AS repeated_rows, u AS unchanged_rows, d - u AS kept_rows
FROM (SELECT (SELECT count(*) FROM {spec.table}) AS n,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM {spec.table})) AS d,
             (SELECT count(*) FILTER (same) FROM (
                SELECT n = 1 AND lag(n) OVER w = 1 AND p IS NOT DISTINCT FROM lag(p) OVER w AS same
                FROM (SELECT {keys}, load_date, count(*) AS n, min(row({payload})) AS p
                      FROM (SELECT DISTINCT * FROM {spec.table} WHERE load_date IS NOT NULL)
                      GROUP BY {keys}, load_date)
                WINDOW w AS (PARTITION BY {keys} ORDER BY load_date))) AS u)"""


LOAD_HISTORY_COMPACT_SQL = "\nUNION ALL".join(_compaction_sql(s) for s in ENTITIES.values())


def _withdrawal_sql(spec: EntitySpec) -> str:
    return f"""
SELECT '{spec.name}' AS entity, coalesce(sum(w), 0)::BIGINT AS withdrawn_rows, count(*) FILTER (w = n) AS removed_keys,
       count(*) FILTER (w < n AND newest = d) AS reverted_keys, count(*) FILTER (w < n) AS current_rows
FROM (SELECT count(*) AS n, count(*) FILTER (load_date = d) AS w, max(load_date) AS newest, any_value(d) AS d
      FROM {spec.table}, (SELECT load_date AS d FROM input_sales WHERE load_date IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
      GROUP BY {_keys_sql(spec)})"""


LOAD_WITHDRAWAL_SQL = "\nUNION ALL".join(_withdrawal_sql(s) for s in ENTITIES.values())
