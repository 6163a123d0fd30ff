"""Snapshot writes and single-file publishing through the Hadoop file system API.

``write_snapshot`` replaces a folder with the rows as Parquet, written in parallel.
``stage_single_file`` copies written rows into exactly one Parquet file in a staging folder next to
the target, and ``publish_staged`` moves that one file to its stable name with an overwriting
rename, so readers see either the earlier complete file or the new complete file, never a
partial write or a marker file. The staging folder is removed afterwards; it is always a
fresh folder made by the same call.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _hadoop_conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(_hadoop_conf(spark)), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct children of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> list[str]:
    """Full paths of the data files under a folder, skipping hidden and marker files."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, recursive)
    while it.hasNext():
        status = it.next()
        name = str(status.getPath().getName())
        if name.startswith("_") or name.startswith("."):
            continue
        out.append(str(status.getPath().toString()))
    return sorted(out)


def read_text(spark: SparkSession, path: str) -> str:
    """Whole content of a small text file (a manifest), read on the driver."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(_jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a temporary name next to ``path``, then rename it over."""
    fs, p = _fs(spark, path)
    tmp = _path(spark, f"{path.rsplit('/', 1)[0]}/.tmp-{uuid.uuid4().hex[:12]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename_over(spark, str(tmp.toString()), path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (staging, superseded versions)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename_over(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move ``src`` to ``dst``, replacing an existing ``dst`` file."""
    jvm = _jvm(spark)
    fs, dst_path = _fs(spark, dst)
    parent = dst_path.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), _hadoop_conf(spark))
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(_path(spark, src), dst_path, options)


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the folder ``path`` with the rows of ``df`` as Parquet.

    Written in parallel, one file per task; an empty input still leaves a readable file with
    the schema. Publishing reads a whole snapshot in one task, so it is compressed well whatever the session's codec.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@dataclass(frozen=True)
class StagedFile:
    staging: str
    data_file: str
    target: str


def staging_folder(target: str) -> str:
    """A new, unique staging folder name next to ``target``."""
    parent = target.rstrip("/").rsplit("/", 1)[0]
    return f"{parent}/_staging-{uuid.uuid4().hex[:12]}"


def stage_single_file(df: DataFrame, target: str, staging: str | None = None) -> StagedFile:
    """Write ``df`` as exactly one Parquet file into a fresh staging folder next to ``target``.

    The one task that writes the file also reads ``df``, which should therefore be a plain read of written rows: it
    then reads their compressed columns, a fraction of what a shuffle of all rows would bring it.
    """
    spark = df.sparkSession
    staging = staging or staging_folder(target)
    df.coalesce(1).write.mode("errorifexists").parquet(staging)
    parts = [f for f in list_files(spark, staging, recursive=False) if f.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        remove_own(spark, staging)
        raise RuntimeError(f"expected exactly one data file in {staging}, found {len(parts)}")
    return StagedFile(staging=staging, data_file=parts[0], target=target)


def publish_staged(spark: SparkSession, staged: Sequence[StagedFile]) -> None:
    """Move every staged file to its stable name, then drop the staging folders."""
    for s in staged:
        rename_over(spark, s.data_file, s.target)
    for s in staged:
        remove_own(spark, s.staging)


def export_single_file(df: DataFrame, target: str) -> None:
    """Publish ``df`` as exactly one Parquet file named ``target``.

    The rows are first written in parallel, into a folder of their own next to ``target``. The earlier file stays
    in place until the new one is completely written.
    """
    spark, rows = df.sparkSession, staging_folder(target)
    try:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(rows)
        publish_staged(spark, [stage_single_file(spark.read.schema(df.schema).parquet(rows), target)])
    finally:
        remove_own(spark, rows)
