"""Structured Streaming maintenance of snapshots and reports from streams of load files.

The state of a keyed stream is a table of its own (``PartitionedVersions``): one row per key with its
newest version, that version's ``load_date`` and the number of rows seen. There is no watermark,
because a load of any age may still win for a key. Each batch is combined with the months of the
table that its keys fall in, and only these are rewritten:

* the newest version of each key is ``max(struct(load_date, payload...))`` per key. Struct
  ordering compares fields left to right with NULL lowest, which is exactly the snapshot rule
  (greatest load_date, NULL load_date lowest, ties to the greatest payload), so the streamed
  result equals the batch snapshot whatever the batching or arrival order;
* counts are sums of the counts before and those of the batch.

Reports (negative stock, daily sales, counts per load) are made anew for the touched months of their
table. Nothing is kept in Spark's state store, so executors need no memory for keys that a batch
does not touch. The comment metrics are running totals: a batch adds its authors not seen
before and its upvotes to those of the batch before (``VersionedOutput``).
Progress lives in the checkpoint folder: a restart resumes after the last committed
batch and a replayed batch rewrites nothing. ``trigger(availableNow=True)`` processes every file present
at start and stops, which suits scheduled runs; the same code runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadsnap.plans.current import INVENTORY_CURRENT_SQL
from loadsnap.functions.normalize import month_id
from loadsnap.plans.entities import ENTITIES, EntitySpec
from loadsnap.plans.sales_reports import daily_sales_by_location
from loadsnap.streaming.partitioned import PartitionedVersions
from loadsnap.streaming.versions import VersionedOutput

NEWEST = "_newest"
ROWS = "_rows"
KEY_HASH = "_key_hash"


def parquet_stream(spark: SparkSession, source: str, schema: StructType | None = None, max_files: int | None = None):
    """Stream the Parquet files arriving in ``source`` (schema taken from the files present)."""
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def versions(history: DataFrame, spec: EntitySpec) -> DataFrame:
    """The rows of a load history as rows of the kept table, each counting once."""
    return spec.conform(history).withColumn(ROWS, F.lit(1).cast("long"))


def newest_per_key(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per key the newest version (whole row, with its ``load_date``) and the number of rows seen.

    Spark sorts the rows for this. Codes often begin alike, so a hash that leads the key settles most comparisons.
    """
    newest = rows.withColumn(KEY_HASH, F.xxhash64(*spec.keys)).groupBy(KEY_HASH, *spec.keys).agg(
        F.max(F.struct(spec.version, *spec.payload)).alias(NEWEST), F.sum(ROWS).alias(ROWS)
    )
    cols = [F.col(c) if c in spec.keys else F.col(f"{NEWEST}.{c}").alias(c) for c in (*spec.columns, spec.version)]
    return newest.select(*cols, ROWS)


# Month of the dated key part, so a batch rewrites only the months its changed keys fall in.
# Entities without a dated key part are small master tables kept as one partition.
MONTH_OF_KEY = {
    "sales": lambda: month_id("sales_date"),
    "inventory": lambda: F.floor(F.col("date_id") / 100),
    "promotion": lambda: month_id("receipt_date"),
    "product_market_price": lambda: F.floor(F.col("TarihID") / 100),
    "passenger": lambda: F.floor(F.col("tarihid") / 100),
    "price": lambda: F.floor(F.col("start_date_id") / 100),
    "employee_count": lambda: F.col("AyId"),
}


def key_partition(entity: str) -> Column:
    return MONTH_OF_KEY[entity]() if entity in MONTH_OF_KEY else F.lit(0)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand the rows of all available input to ``handle``, batch by batch."""
    query = (
        stream.writeStream.outputMode("append")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _kept_table(
    spark: SparkSession, source: str, root: str, spec: EntitySpec, keep_version: bool = False
) -> PartitionedVersions:
    stored = versions(spark.read.parquet(source), spec).schema
    shown = stored if keep_version else StructType([stored[c] for c in spec.columns])
    return PartitionedVersions(spark, root, shown, stored)


def maintain_state(
    spark: SparkSession,
    entity: str,
    source: str,
    output_root: str,
    checkpoint: str,
    max_files: int | None = None,
    keep_version: bool = True,
) -> PartitionedVersions:
    """Fold all new files of ``source`` into the entity's newest rows under ``output_root``.

    The files there also hold the rows' ``load_date`` and each key's row count; ``keep_version`` shows them to readers.
    """
    spec = ENTITIES[entity]
    table = _kept_table(spark, source, output_root, spec, keep_version)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            table.merge(versions(batch, spec), batch_id, lambda rows: newest_per_key(rows, spec), key_partition(entity))

    run_batches(parquet_stream(spark, source, max_files=max_files), handle, checkpoint)
    return table


def maintain_current(
    spark: SparkSession, entity: str, source: str, output_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Keep ``<output_root>`` equal to the entity's current snapshot over all files so far."""
    return maintain_state(spark, entity, source, output_root, checkpoint, max_files, keep_version=False).read()


def maintain_report(
    spark: SparkSession,
    entity: str,
    source: str,
    output_root: str,
    checkpoint: str,
    name: str,
    report: Callable[[DataFrame], DataFrame],
    max_files: int | None = None,
) -> DataFrame:
    """Keep ``<output_root>/<name>`` equal to ``report`` of the entity's current snapshot.

    The snapshot is kept month-partitioned under ``<output_root>/snapshot``; each batch makes the report
    anew for the months its keys fall in, so the report must have the key's dated part.
    """
    spec, partition = ENTITIES[entity], key_partition(entity)
    root = output_root.rstrip("/")
    snapshot = _kept_table(spark, source, f"{root}/snapshot", spec)
    output = PartitionedVersions(spark, f"{root}/{name}", report(spark.createDataFrame([], snapshot.schema)).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if output.has(batch_id):
            return
        if snapshot.has(batch_id):
            touched = snapshot.touched(versions(batch, spec), partition)
        else:
            touched = snapshot.merge(versions(batch, spec), batch_id, lambda rows: newest_per_key(rows, spec), partition)
        output.replace(batch_id, touched, report(snapshot.read(touched)), partition)

    run_batches(parquet_stream(spark, source, max_files=max_files), handle, checkpoint)
    return output.read()


def maintain_daily_sales_by_location(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Daily store revenue per currency over current sales; restatements replace their old rows."""
    return maintain_report(spark, "sales", source, output_root, checkpoint, "daily", daily_sales_by_location, max_files)


def maintain_negative_stock(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Current inventory positions whose stock is zero or negative."""
    negative = lambda stock: stock.where("stock_quantity <= 0")
    return maintain_report(spark, "inventory", source, output_root, checkpoint, "negative", negative, max_files)


def load_counts(state: DataFrame, version: str = "load_date") -> DataFrame:
    return state.groupBy(version).agg(
        F.sum(ROWS).cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")
    )


def maintain_sales_load_counts(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Rows and distinct keys delivered per load, over all sales files so far.

    A table partitioned by load month under ``<root>/pairs`` holds a row count per (load, key). Each batch
    adds its own to those of the months it touches and recounts only their loads into ``<root>/counts``.
    """
    spec = ENTITIES["sales"]
    root = output_root.rstrip("/")
    pair_keys = [spec.version, *spec.keys]

    def pairs_of(history: DataFrame) -> DataFrame:
        return versions(history, spec).select(*pair_keys, ROWS)

    def per_pair(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*pair_keys).agg(F.sum(ROWS).alias(ROWS))

    pair_schema = pairs_of(spark.read.parquet(source)).schema
    pairs = PartitionedVersions(spark, f"{root}/pairs", pair_schema)
    counts = PartitionedVersions(spark, f"{root}/counts", load_counts(spark.createDataFrame([], pair_schema)).schema)
    partition = F.date_format(spec.version, "yyyyMM")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counts.has(batch_id):
            return
        if pairs.has(batch_id):
            touched = pairs.touched(pairs_of(batch), partition)
        else:
            touched = pairs.merge(pairs_of(batch), batch_id, per_pair, partition)
        counts.replace(batch_id, touched, load_counts(pairs.read(touched)), partition)

    run_batches(parquet_stream(spark, source, max_files=max_files), handle, checkpoint)
    return counts.read()


COMMENT_TOTALS = "unique_authors long, upvotes decimal(38,0), counted long"


def comment_changes(comments: DataFrame) -> DataFrame:
    """What comments add to the totals: a row for each author not seen before, and one for each comment's upvotes.

    The stream's state holds each author once. A batch emits no author that it does not see for the first time.
    """
    authors = comments.where("author is not null").select("author").dropDuplicates()
    nothing = F.lit(None).cast("long")
    return authors.select(F.lit(1).cast("long").alias("new_author"), nothing.alias("ups")).union(
        comments.where("ups is not null").select(nothing, F.col("ups").cast("long"))
    )


def maintain_comment_metrics(
    spark: SparkSession,
    source: str,
    output_root: str,
    checkpoint: str,
    schema: str | StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Running unique authors and average upvotes over a stream of JSON Lines comment files.

    Each batch writes one row of totals, made from the row of the batch before it. A replayed batch finds its row.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    output = VersionedOutput(spark, output_root)
    none = spark.createDataFrame([(0, 0, 0)], "unique_authors long, upvotes long, counted long")
    none = none.select(*[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(COMMENT_TOTALS)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if output.is_complete(batch_id):
            return
        added = batch.agg(
            F.count("new_author").alias("unique_authors"),
            F.coalesce(F.sum(F.col("ups").cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias("upvotes"),
            F.count("ups").alias("counted"),
        )
        both = (output.read(before=batch_id) or none).unionByName(added)
        totals = both.agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in none.schema])
        output.write(totals, batch_id)

    run_batches(comment_changes(reader.json(source)), handle, checkpoint)
    average = F.try_divide(F.col("upvotes").cast("double"), F.col("counted").cast("double"))
    return (output.read() or none).select("unique_authors", average.alias("average_upvotes"))


SALES_LOAD_COUNTS_SQL = """
SELECT load_date, count(*) AS rows, count(DISTINCT row(product_code, location_code, sales_date)) AS distinct_keys
FROM input_sales GROUP BY load_date
"""

NEGATIVE_STOCK_SQL = f"""
SELECT * FROM ({INVENTORY_CURRENT_SQL}) i WHERE stock_quantity <= 0
"""
