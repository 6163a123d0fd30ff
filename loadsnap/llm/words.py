"""Words of a text as arrays of hashes: the shared first step of the jobs on word sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: ASCII white space; every other byte belongs to a word.
SPACE = np.zeros(256, bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))])
            for b in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order.

    Bytes weighted by powers of a base are summed up over the text once; the difference at a word's
    ends, shifted back by its start, depends on the word alone.
    """
    if not data:
        return np.empty(0, np.uint64)
    text = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(~SPACE[text], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = power_tables(len(text))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[text] * power[: len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n words."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    last = len(hashes) - n + 1
    total = np.zeros(last, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i : i + last]
    return mix(total)


def per_text(
    docs: DataFrame, function: Callable[[bytes], Sequence], schema: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and the values that ``function`` gives for the text's UTF-8 bytes (NULL: none)."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    kind = docs.schema[key].dataType.simpleString()
    narrow = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [function(data.as_py() or b"") for data in batch.column(1).cast(pa.binary())]
            columns = list(zip(*values)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, f.type) for c, f in zip(columns, fields)]], ["id", *fields.names]
            )

    return narrow.mapInArrow(rows, f"id {kind}, {schema}").withColumnRenamed("id", key)
