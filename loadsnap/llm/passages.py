"""Cut passages that other documents have already: every run of 13 words that an earlier document holds.

Each run of 13 consecutive words (a window) has a rolling hash. A window is repeated if its hash stands in
a document with a smaller key; repeated windows that touch or overlap merge into one span, and the words
of the spans go.

Most windows of a corpus stand in one document only, so they are not worth a shuffle. A window's anchor
is the lowest hash among the runs of five words in it. Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so there are about five times fewer anchors than windows:

1. Anchors that stand in two or more documents are found first.
2. Only windows over such an anchor are compared; those in an earlier document are repeated.

Both steps settle what they can before the shuffle: of all documents that one task sees with the same
hash, only the first has to meet those of other tasks. So a passage that a third of all documents hold
costs one row for each task, not one for each document.

Windows are equal if their 64-bit hashes are. Among N different windows about N * N / 2**65 pairs agree
by chance, which is less than one up to six thousand million windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsnap.llm.tables import read_table
from loadsnap.llm.words import runs, word_hashes

#: Words in a window, and in the runs that anchors are chosen from.
WINDOW, ANCHOR = 13, 5
#: Hashes that a task gathers before it settles them.
SLICE = 2_000_000

KEPT = "id long, text string, n_words long, n_removed long, spans array<struct<start:int,end:int>>"


def anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of each window of a text with these word hashes."""
    short, n = runs(hashes, ANCHOR), len(hashes) - WINDOW + 1
    if n < 1:
        return short[:0]
    return np.minimum.reduce([short[i : i + n] for i in range(WINDOW - ANCHOR + 1)])


def _settled(ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row per distinct (hash, id), as described at ``in_other_documents``."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new_hash = np.diff(hashes, prepend=~hashes[:1]) != 0
    new = new_hash | (np.diff(ids, prepend=ids[:1]) != 0)
    ids, hashes, first = ids[new], hashes[new], new_hash[new]
    alone = first & np.append(first[1:], True)
    meet = np.where(first, hashes.view(np.int64), ids)
    # Rows of one document side by side compress better in the shuffle.
    order = np.argsort(ids, kind="stable")
    columns = [meet[order], ids[order], pa.array(hashes.view(np.int64)[order], mask=alone[order])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["meet", "id", "known"])


def in_other_documents(texts: DataFrame, hashes_of: Callable[[bytes, np.ndarray | None], np.ndarray]) -> DataFrame:
    """``id``, ``hash``, and whether the hash is ``shared`` with another document and with an ``earlier`` one.

    ``hashes_of`` gives a text's hashes from its bytes and the third column of ``texts`` (id, text, ...).
    The first document of a hash in a task meets those of other tasks under the hash. The others know
    already that there is an earlier one, so they need not meet any and go under their id. ``known`` repeats the
    hash if the task has seen it in several documents, and is NULL, which takes next to no room, for all others.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, size = [], [], 0
        for batch in batches:
            given = batch.column(2) if batch.num_columns > 2 else None
            for i, data in enumerate(batch.column(1).cast(pa.binary())):
                if batch.column(0)[i].is_valid and data.is_valid and (given is None or given[i].is_valid):
                    hashes = hashes_of(data.as_py(), None if given is None else given[i].values.to_numpy())
                    ids.append(np.full(len(hashes), batch.column(0)[i].as_py(), np.int64))
                    found.append(hashes)
                    size += len(hashes)
                if size >= SLICE:
                    yield _settled(np.concatenate(ids), np.concatenate(found))
                    ids, found, size = [], [], 0
        if size:
            yield _settled(np.concatenate(ids), np.concatenate(found))

    rows = texts.mapInArrow(settle, "meet long, id long, known long")
    same = Window.partitionBy("meet")
    least, most = F.min("id").over(same), F.max("id").over(same)
    return rows.select(
        "id",
        F.coalesce("known", "meet").alias("hash"),
        (F.col("known").isNotNull() | (least < most)).alias("shared"),
        (F.coalesce(F.col("known") != F.col("meet"), F.lit(False)) | (least < F.col("id"))).alias("earlier"),
    )


def _anchors_in(data: bytes, _: None) -> np.ndarray:
    found = anchors(word_hashes(data))
    return found[np.diff(found, prepend=~found[:1]) != 0]


def _windows_over(data: bytes, shared: np.ndarray) -> np.ndarray:
    hashes = word_hashes(data)
    return runs(hashes, WINDOW)[np.isin(anchors(hashes), shared.view(np.uint64))]


def _cut(data: bytes, repeated: np.ndarray | None) -> tuple[str, int, int, list[dict[str, int]]]:
    """The text without the words under repeated windows, counts, and the spans of words that go."""
    words = data.split()  # of bytes: splits at ASCII white space only
    if repeated is None:
        return b" ".join(words).decode(), len(words), 0, []
    starts = np.isin(runs(word_hashes(data), WINDOW), repeated.view(np.uint64))
    steps = np.zeros(len(words) + 1, np.int64)
    steps[: len(starts)] += starts
    steps[WINDOW : WINDOW + len(starts)] -= starts
    gone = np.cumsum(steps[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
    spans = [{"start": a, "end": b} for a, b in edges.tolist()]
    return b" ".join(compress(words, ~gone)).decode(), len(words), int(gone.sum()), spans


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``text`` as it is kept, ``n_words``, ``n_removed`` and ``spans``.

    ``spans`` lists the removed stretches by word numbers from 0, the end excluded. Words are what white
    space separates; kept words are joined by one space. A passage that repeats within one document only
    stays. Windows are judged on the texts as given, not on what is left of them.

    Keys are integers. Rows that share a key count as one document, so none of them loses words to
    another; rows with a NULL key lose nothing and take nothing from others. A NULL text has no words and is returned
    as an empty text. Other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    shared = in_other_documents(texts, _anchors_in).where("shared")
    shared = shared.groupBy("id").agg(F.collect_set("hash").alias("hashes"))
    # Both joins are from the left, so that they read the same shuffle of the texts.
    windows = in_other_documents(texts.join(shared, "id", "left"), _windows_over).where("earlier")
    repeated = windows.groupBy("id").agg(F.collect_set("hash").alias("hashes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _cut(data.as_py() or b"", hashes.values.to_numpy() if hashes.is_valid else None)
                for data, hashes in zip(batch.column(1).cast(pa.binary()), batch.column(2))
            ]
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
            columns = [pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 4, kinds)]
            names = ["id", "text", "n_words", "n_removed", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kept = texts.join(repeated, "id", "left").mapInArrow(cut, KEPT)
    return kept.select(F.col("id").alias(key), F.col("text").alias(text), "n_words", "n_removed", "spans")


def repeated_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of earlier ones, and a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
