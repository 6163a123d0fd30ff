"""Load audits and data-quality reports over the raw load histories.

Every report is one aggregation chain per entity. Each chain first collapses rows on the
widest grouping (all columns, or key plus load) with map-side partial aggregation, so exact
repeats and hot keys shrink before any key-level shuffle; later steps work on those reduced
rows. The twelve per-entity results are small and are combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsnap.functions.normalize import comparable_text
from loadsnap.plans import current as _current_sql
from loadsnap.plans.entities import ENTITIES, EntitySpec


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_audit(history: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per load of one entity: rows, distinct keys, keys new in that load and keys restated.

    ``history`` is the entity's history under snapshot column names (``EntitySpec.conform``).
    """
    keys, version = list(spec.keys), spec.version
    per_key_load = history.groupBy(*keys, version).agg(F.count(F.lit(1)).alias("rows"))
    first_load = Window.partitionBy(*keys).orderBy(F.col(version).asc_nulls_first())
    flagged = per_key_load.withColumn("is_new", (F.row_number().over(first_load) == 1).cast("long"))
    return (
        flagged.groupBy(version)
        .agg(
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.sum("is_new").alias("new_keys"),
        )
        .select(
            F.lit(spec.name).alias("entity"),
            F.col(version).alias("load_date"),
            "rows",
            "distinct_keys",
            "new_keys",
            (F.col("distinct_keys") - F.col("new_keys")).alias("restated_keys"),
        )
    )


def load_audit_by_load(histories: Mapping[str, DataFrame]) -> DataFrame:
    """``load_audit`` for every entity; ``histories`` maps entity name to its raw table."""
    return _union([load_audit(ENTITIES[e].conform(df), ENTITIES[e]) for e, df in histories.items()])


def quality(history: DataFrame, spec: EntitySpec) -> DataFrame:
    """One quality row for an entity's raw table (all columns kept)."""
    by_lower = {c.lower(): c for c in history.columns}
    keys = [by_lower[spec.sources.get(k, k).lower()] for k in spec.keys]
    version = by_lower[spec.version.lower()]
    rows = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("n"))
    per_load = rows.groupBy(*keys, version).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col(version).isNull(), F.col("n")).otherwise(0)).alias("null_load_date_rows"),
        F.sum(F.when(_any_null(keys), F.col("n")).otherwise(0)).alias("null_key_rows"),
    )
    per_key = per_load.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("null_load_date_rows").alias("null_load_date_rows"),
        F.sum("null_key_rows").alias("null_key_rows"),
        F.coalesce(F.max_by("distinct_rows", version), F.max("distinct_rows")).alias("newest_rows"),
    )
    return per_key.agg(
        F.lit(spec.name).alias("entity"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum("rows") - F.sum("distinct_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum("null_key_rows"), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum("null_load_date_rows"), F.lit(0)).cast("long").alias("null_load_date_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("newest_rows") >= 2, True)).alias("tied_keys"),
    )


def load_quality_report(histories: Mapping[str, DataFrame]) -> DataFrame:
    return _union([quality(df, ENTITIES[e]) for e, df in histories.items()])


def profile(table: DataFrame, entity: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of one raw table.

    Each row is unpivoted into narrow (column, value-as-text) pairs and counted per pair with
    partial aggregation before the shuffle, so frequent values (a big store, NULLs) collapse
    map-side; a second small aggregation per column gives the three figures.
    """
    pairs = F.array(
        *[F.struct(F.lit(i).alias("i"), comparable_text(f).alias("v")) for i, f in enumerate(table.schema.fields)]
    )
    per_value = table.select(F.explode(pairs).alias("p")).groupBy("p.i", "p.v").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("i").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_values"),
        F.count("v").alias("distinct_values"),
    )
    # One row per column even for an empty table: the column list anchors the result.
    listed = table.sparkSession.createDataFrame(list(enumerate(table.columns)), "i int, column_name string")
    return listed.join(per_column, "i", "left").select(
        F.lit(entity).alias("entity"),
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([profile(df, e) for e, df in tables.items()])


# (entity, column, referenced entity, referenced key column) of every checked reference.
REFERENCES = (
    ("sales", "product_code", "product", "product_code"),
    ("inventory", "product_code", "product", "product_code"),
    ("price", "product_code", "product", "product_code"),
    ("promotion", "product_code", "product", "product_code"),
    ("supplier", "product_id", "product", "product_code"),
    ("product_market_price", "UrunKod", "product", "product_code"),
    ("sales", "location_code", "location", "location_code"),
    ("inventory", "location_code", "location", "location_code"),
    ("price", "location_code", "location", "location_code"),
    ("cash_register_count", "location_code", "location", "location_code"),
)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows and distinct values of ``child.column`` that match no key of ``parent``.

    The child side is first reduced to (value, rows) so the anti join ships one row per
    distinct value; the parent side to its distinct non-NULL keys.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("value")).distinct()
    missing = values.join(keys, "value", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    )


def referential_integrity_report(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan counts of the ten code references between current snapshots."""
    frames = []
    for entity, column, parent, key in REFERENCES:
        frames.append(
            orphans(snapshots[entity], column, snapshots[parent], key).select(
                F.lit(entity).alias("entity"),
                F.lit(column).alias("column_name"),
                F.lit(parent).alias("referenced_entity"),
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union(frames)


def quarantine_reason(keys: list[str], version: str = "load_date") -> Column:
    return (
        F.when(_any_null(keys), F.lit("null_key"))
        .when(F.col(version).isNull(), F.lit("null_load_date"))
        .otherwise(F.lit(None).cast("string"))
    )


def split_quarantine(history: DataFrame, spec: EntitySpec) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows plus ``reason``); every row lands in one."""
    by_lower = {c.lower(): c for c in history.columns}
    keys = [by_lower[spec.sources.get(k, k).lower()] for k in spec.keys]
    reason = quarantine_reason(keys, by_lower[spec.version.lower()])
    tagged = history.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def tied_keys(history: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keys whose newest load holds two or more distinct rows, with that load and the count."""
    keys, version = list(spec.keys), spec.version
    distinct_rows = history.dropDuplicates()
    per_load = distinct_rows.groupBy(*keys, version).agg(F.count(F.lit(1)).alias("tied_rows"))
    newest = per_load.groupBy(*keys).agg(
        F.max(version).alias(version),
        F.coalesce(F.max_by("tied_rows", version), F.max("tied_rows")).alias("tied_rows"),
    )
    return newest.where(F.col("tied_rows") >= 2).select(*keys, F.col(version).alias("load_date"), "tied_rows")


# Reference SQL of the reports, over the raw input_* tables.


def _raw_keys(spec: EntitySpec) -> list[str]:
    return [spec.sources.get(k, k) for k in spec.keys]


def _same_key(spec: EntitySpec, left: str, right: str) -> str:
    return " AND ".join(f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in _raw_keys(spec))


def _load_audit_sql(spec: EntitySpec) -> str:
    keys = ", ".join(_raw_keys(spec))
    return f"""
SELECT * FROM (
  WITH h AS (SELECT {keys}, load_date FROM {spec.table}),
  f AS (SELECT {keys}, CASE WHEN count(*) = count(load_date) THEN min(load_date) END AS first_load
        FROM h GROUP BY {keys}),
  j AS (SELECT h.*, (f.first_load IS NOT DISTINCT FROM h.load_date) AS is_new
        FROM h JOIN f ON {_same_key(spec, 'h', 'f')})
  SELECT '{spec.name}' AS entity, load_date, count(*) AS rows,
         count(DISTINCT row({keys})) AS distinct_keys,
         count(DISTINCT CASE WHEN is_new THEN row({keys}) END) AS new_keys,
         count(DISTINCT row({keys})) - count(DISTINCT CASE WHEN is_new THEN row({keys}) END) AS restated_keys
  FROM j GROUP BY load_date)"""


def _quality_sql(spec: EntitySpec) -> str:
    keys = ", ".join(_raw_keys(spec))
    any_null = " OR ".join(f"{k} IS NULL" for k in _raw_keys(spec))
    return f"""
SELECT * FROM (
  WITH d AS (SELECT *, count(*) AS n FROM {spec.table} GROUP BY ALL),
  k AS (SELECT {keys}, load_date, count(*) AS dr FROM d GROUP BY {keys}, load_date),
  m AS (SELECT {keys}, max(load_date) AS newest FROM k GROUP BY {keys})
  SELECT '{spec.name}' AS entity,
         (SELECT coalesce(sum(n), 0) FROM d)::BIGINT AS rows,
         (SELECT count(*) FROM d) AS distinct_rows,
         (SELECT coalesce(sum(n), 0) - count(*) FROM d)::BIGINT AS repeated_rows,
         (SELECT coalesce(sum(n), 0) FROM d WHERE {any_null})::BIGINT AS null_key_rows,
         (SELECT coalesce(sum(n), 0) FROM d WHERE load_date IS NULL)::BIGINT AS null_load_date_rows,
         (SELECT count(*) FROM m) AS keys,
         (SELECT count(*) FROM k JOIN m ON {_same_key(spec, 'k', 'm')}
            AND k.load_date IS NOT DISTINCT FROM m.newest WHERE k.dr >= 2) AS tied_keys)"""


def _profile_sql(spec: EntitySpec) -> str:
    raw = [spec.sources.get(c, c) for c in spec.columns] + [spec.version]
    parts = [
        f"SELECT '{spec.name}' AS entity, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) - count({c}) AS null_values, count(DISTINCT {c}) AS distinct_values FROM {spec.table}"
        for c in raw
    ]
    return "\nUNION ALL\n".join(parts)


LOAD_AUDIT_BY_LOAD_SQL = "\nUNION ALL\n".join(_load_audit_sql(s) for s in ENTITIES.values())

LOAD_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql(s) for s in ENTITIES.values())

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(s) for s in ENTITIES.values())

SALES_QUARANTINE_SQL = """
SELECT *,
       CASE WHEN product_code IS NULL OR location_code IS NULL OR sales_date IS NULL
            THEN 'null_key' ELSE 'null_load_date' END AS reason
FROM input_sales
WHERE product_code IS NULL OR location_code IS NULL OR sales_date IS NULL OR load_date IS NULL
"""

SALES_TIED_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM input_sales),
k AS (SELECT product_code, location_code, sales_date, load_date, count(*) AS n
      FROM d GROUP BY product_code, location_code, sales_date, load_date),
m AS (SELECT product_code, location_code, sales_date, max(load_date) AS newest
      FROM k GROUP BY product_code, location_code, sales_date)
SELECT k.product_code, k.location_code, k.sales_date, k.load_date, k.n AS tied_rows
FROM k JOIN m
  ON k.product_code IS NOT DISTINCT FROM m.product_code
 AND k.location_code IS NOT DISTINCT FROM m.location_code
 AND k.sales_date IS NOT DISTINCT FROM m.sales_date
 AND k.load_date IS NOT DISTINCT FROM m.newest
WHERE k.n >= 2
"""


def _orphan_sql(entity: str, column: str, parent: str, key: str) -> str:
    child = getattr(_current_sql, f"{entity.upper()}_CURRENT_SQL")
    master = getattr(_current_sql, f"{parent.upper()}_CURRENT_SQL")
    return (
        f"SELECT '{entity}' AS entity, '{column}' AS column_name, '{parent}' AS referenced_entity, "
        f"count(*) AS orphan_rows, count(DISTINCT v) AS orphan_values FROM "
        f"(SELECT {column} AS v FROM ({child}) c WHERE {column} IS NOT NULL) c "
        f"WHERE NOT EXISTS (SELECT 1 FROM ({master}) p WHERE p.{key} = c.v)"
    )


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_orphan_sql(*ref) for ref in REFERENCES)
