"""Comment dumps: JSON Lines files with one comment per line, read in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a comment that the metrics use; other fields of the dump are not read.
COMMENT_SCHEMA = "author string, ups bigint"


def read_comments(spark: SparkSession, path: str, schema: str = COMMENT_SCHEMA) -> DataFrame:
    """Read a JSON Lines comment dump with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


#: Columns of the typed table, by their names in the dump.
COMMENT_TYPES = {"id": "bigint", "author": "string", "created_utc": "bigint", "ups": "bigint"}


def parse_comments(lines: DataFrame) -> DataFrame:
    """The lines of a dump (``value``) as typed columns, with ``day`` (UTC) and ``whole``.

    ``whole`` is false where the line is not a JSON object, however much of it can be read; all
    columns are NULL then. A missing field, or a value that is not of its type, is NULL.
    """
    parsed = F.try_parse_json("value")
    whole = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    fields = lines.select("value", F.when(whole, parsed).alias("_object"))
    typed = [F.try_variant_get("_object", f"$.{name}", kind).alias(name) for name, kind in COMMENT_TYPES.items()]
    day = F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).try_cast("int"))
    return fields.select("value", F.col("_object").isNotNull().alias("whole"), *typed).withColumn("day", day)
