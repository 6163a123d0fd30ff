"""Drop lines that stand in many documents, such as menus, notices and other boilerplate.

An index holds how many documents have each line: an exact table of reference counts. Documents can
be added to it and taken out again, so the lines of a deleted document no longer count and may come
back elsewhere. Lines are compared without white space at their ends and with A-Z lowered.

The lines over the threshold are also kept in cuckoo filters, one for each shard of the keys. A scan of
the documents asks the filters first; only lines that they know are looked up in the exact table, so
the rest of the text's lines is never shuffled. A shard with more keys than a filter may hold answers
"perhaps" to all of its lines: the filters' total size stays bounded and the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadsnap.llm.cuckoo import CuckooFilter
from loadsnap.llm.tables import read_table
from loadsnap.session import saved

#: Lines in at least this many documents are dropped.
REPEATED = 10
#: Shards of the line keys, and keys that the filter of a shard holds at most: 64 x 128 KB in all.
SHARDS, SHARD_KEYS = 64, 50_000

KEPT = StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long")


@dataclass(frozen=True)
class LineIndex:
    """``counts``: hi, lo (a line's 128-bit key) and ``n_docs``. ``filters``: shard, ``n_keys`` and
    ``filter``, NULL for a shard with too many keys."""

    counts: DataFrame
    filters: DataFrame
    repeated: int


def line_keys(data: bytes) -> list[bytes]:
    """The key of each line; of lines without anything but white space it is empty."""
    return [
        xxhash.xxh3_128_digest(line) if (line := raw.strip()) else b"" for raw in data.lower().split(b"\n")
    ]


def _as_columns(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)


def count_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``hi``, ``lo`` and ``n_docs`` for every line of ``docs``; each row is a document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for data in batch.column(0).cast(pa.binary()):
                found.extend(set(line_keys(data.as_py() or b"")) - {b""})
            columns = _as_columns(found)
            yield pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["hi", "lo"])

    return docs.select(text).mapInArrow(keys, "hi long, lo long").groupBy("hi", "lo").agg(F.count("*").alias("n_docs"))


def index_lines(docs: DataFrame, repeated: int = REPEATED) -> LineIndex:
    """An index of the lines of ``docs``."""
    counts = count_lines(docs)
    crossing = counts.where(F.col("n_docs") >= repeated).select("hi", "lo", F.lit(1).alias("step"))
    return LineIndex(counts, _updated_filters(None, crossing), repeated)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    return _changed(index, docs, 1)


def remove_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Take out documents that were added before; the index is then as if they never had been."""
    return _changed(index, docs, -1)


def _changed(index: LineIndex, docs: DataFrame, step: int) -> LineIndex:
    old = index.counts.select("hi", "lo", F.col("n_docs").alias("before"), F.lit(0).cast("long").alias("more"))
    new = count_lines(docs).select("hi", "lo", F.lit(0).cast("long"), F.col("n_docs") * step)
    both = old.union(new).groupBy("hi", "lo").agg(F.sum("before").alias("before"), F.sum("more").alias("more"))
    both = saved(both.withColumn("n_docs", F.col("before") + F.col("more")), "line-counts")
    was, now = F.col("before") >= index.repeated, F.col("n_docs") >= index.repeated
    crossing = both.where(was != now).select("hi", "lo", F.when(now, 1).otherwise(-1).alias("step"))
    counts = both.where("n_docs > 0").select("hi", "lo", "n_docs")
    return LineIndex(counts, _updated_filters(index.filters, crossing), index.repeated)


def _updated_filters(filters: DataFrame | None, crossing: DataFrame) -> DataFrame:
    """Insert keys that crossed the threshold upwards (step 1) and delete those that fell below (-1)."""
    shard = F.pmod("hi", F.lit(SHARDS)).cast("int").alias("shard")
    crossing = saved(crossing.select(shard, "lo", "step"), "line-changes")
    spark = crossing.sparkSession
    if filters is None:
        filters = spark.range(SHARDS).select(
            F.col("id").cast("int").alias("shard"), F.lit(0).cast("long").alias("n_keys"), F.lit(b"").alias("filter")
        )
    sums = crossing.groupBy("shard").agg(F.sum("step").alias("net"), F.count("*").alias("changes"))
    sizes = filters.join(sums, "shard", "left").select(
        "shard",
        (F.col("n_keys") + F.coalesce("net", F.lit(0))).alias("n_keys"),
        # A filter that was once given up, or would have to be, stays "perhaps" for all keys.
        F.when(F.col("n_keys") + F.coalesce("changes", F.lit(0)) <= SHARD_KEYS, F.col("filter")).alias("filter"),
    )
    sizes = saved(sizes, "line-filters")
    open_shards = sizes.where("filter is not null")
    changes = crossing.join(F.broadcast(open_shards.select("shard")), "shard", "left_semi")

    def update(key: tuple, before: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        data = before["filter"].iloc[0]
        one = CuckooFilter.from_bytes(data) if data else CuckooFilter.empty(SHARD_KEYS)
        lows = changed["lo"].to_numpy().view(np.uint64)
        one.delete(lows[changed["step"] < 0])
        fits = one.insert(lows[changed["step"] > 0])
        return before.assign(filter=[one.to_bytes() if fits else None])

    schema = "shard int, n_keys long, filter binary"
    updated = open_shards.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, schema)
    return saved(updated.union(sizes.where("filter is null")), "line-filters")


def repeated_lines(docs: DataFrame, index: LineIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``lines``, the keys of all lines of the document that are over the threshold."""
    filters = {r["shard"]: CuckooFilter.from_bytes(r["filter"]) for r in index.filters.collect() if r["filter"]}
    kind = docs.schema[key].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [], []
            for i, data in enumerate(batch.column(1).cast(pa.binary())):
                keys = set(line_keys(data.as_py() or b"")) - {b""}
                found.extend(keys)
                owners.extend([i] * len(keys))
            keys = _as_columns(found)
            shards, lows = keys[:, 0] % SHARDS, keys[:, 1].view(np.uint64)
            known = np.ones(len(keys), bool)
            for shard, one in filters.items():
                at = np.flatnonzero(shards == shard)
                known[at] = one.contains(lows[at])
            ids = batch.column(0).take(pa.array(np.array(owners, np.int64)[known]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys[known, 0]), pa.array(keys[known, 1])], ["id", "hi", "lo"])

    found = docs.select(F.col(key).alias("id"), text).mapInArrow(suspects, f"id {kind}, hi long, lo long")
    over = index.counts.where(F.col("n_docs") >= index.repeated).select("hi", "lo")
    return found.join(over, ["hi", "lo"], "left_semi").groupBy("id").agg(F.collect_set(F.struct("hi", "lo")).alias("lines"))


@F.pandas_udf(KEPT)
def _drop_lines(texts: pd.Series, lines: pd.Series) -> pd.DataFrame:
    rows = []
    for text, gone in zip(texts, lines):
        data = text or b""
        raw, dropped = data.split(b"\n"), 0
        if gone is not None and len(gone):
            keys = {np.array([k["hi"], k["lo"]], np.int64).tobytes() for k in gone}
            kept = [line for line, key in zip(raw, line_keys(data)) if key not in keys]
            dropped = len(raw) - len(kept)
            data = b"\n".join(kept)
        rows.append((data.decode(), len(raw), dropped))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc``, the row as it was, and ``kept``: text, n_lines and n_dropped.

    All lines whose key is over the threshold go, wherever they stand; the others stay as they are. A
    NULL or empty text is one empty line, and stays. Rows that share a key have their lines judged
    together, which changes nothing as the threshold is the same for all documents.
    """
    lines = repeated_lines(docs, index, key, text)
    packed = docs.select(F.struct("*").alias("doc"))
    joined = packed.join(lines, F.col(f"doc.{key}").eqNullSafe(F.col("id")), "left")
    return joined.select("doc", _drop_lines(F.col(f"doc.{text}").cast("binary"), "lines").alias("kept"))


def fresh_index(docs: DataFrame) -> LineIndex:
    """An index that serves one pass over ``docs``: only the counts over the threshold are kept."""
    counts = saved(count_lines(docs).where(F.col("n_docs") >= REPEATED), "repeated-lines")
    steps = counts.select("hi", "lo", F.lit(1).alias("step"))
    return LineIndex(counts, _updated_filters(None, steps), REPEATED)


def documents_without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut out of ``text``, and ``n_chars`` as it is then."""
    cleaned = drop_repeated_lines(docs, fresh_index(docs))
    new = {"text": F.col("kept.text"), "n_chars": F.length("kept.text").cast("long")}
    return cleaned.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def line_dedup_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many are dropped, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, fresh_index(docs)).select(
        "doc.doc_id", "kept.n_lines", "kept.n_dropped", F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256")
    )
