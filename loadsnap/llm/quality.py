"""Reject low-quality documents: simple counts, and a classifier trained on labelled documents.

The classifier is a logistic regression over hashed word pairs, words and groups of four bytes.
Its score is turned into a probability on labelled rows that it was not trained on (Platt's
method), so the fixed threshold means what it says. Counting, hashing and scoring happen in one
pass over whole texts, on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsnap.llm.tables import read_table
from loadsnap.llm.words import SPACE, per_text, runs, word_hashes

#: Hash buckets of the classifier, as a power of two.
BITS = 17
#: Labelled documents that it is trained on at most, two thirds for the weights and one third for
#: the probabilities. They are gathered on the driver as bucket counts.
SAMPLE = 2000
#: Documents whose probability of good quality is below this are rejected.
THRESHOLD = 0.15
#: Words of a repeated passage, and the share of words in such passages that is too much, in percent.
WINDOW, MOST_REPEATED, LEAST_WORDS = 8, 30, 20

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket; ``scale`` and ``shift`` turn a score into a probability."""

    weights: np.ndarray
    scale: float
    shift: float

    def probability(self, buckets: np.ndarray) -> float:
        score = float(self.weights[buckets].mean()) if len(buckets) else 0.0
        return 1 / (1 + np.exp(-np.clip(self.scale * score + self.shift, -30, 30)))


def gram_buckets(data: bytes, words: np.ndarray) -> np.ndarray:
    """Buckets of all words, word pairs and groups of four bytes of a text."""
    text = np.frombuffer(data, np.uint8).astype(np.uint32)
    fours = text[:-3] | text[1:-2] << 8 | text[2:-1] << 16 | text[3:] << 24 if len(text) > 3 else text[:0]
    fours = fours * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    grams = np.concatenate([words, runs(words, 2)]) >> np.uint64(64 - BITS)
    return np.concatenate([fours.astype(np.int32), grams.astype(np.int32)])


def text_counts(data: bytes, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = np.frombuffer(data, np.uint8)
    chars = int(np.count_nonzero(~SPACE[text] & ((text & 0xC0) != 0x80)))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeated = 0
    windows = runs(words, WINDOW)
    if len(windows):
        _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[place] > 1)
        steps = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + WINDOW, minlength=len(words) + 1)
        repeated = int(np.count_nonzero(np.cumsum(steps)))
    return len(words), chars, int(np.count_nonzero(SYMBOL[text])), len(lines) - len(set(lines)), repeated


def fails_counts(n_words: int, n_repeat_words: int) -> bool:
    return n_words < LEAST_WORDS or 100 * n_repeat_words > MOST_REPEATED * n_words


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, steps: int = 60) -> QualityModel | None:
    """Fit the classifier on ``docs`` (doc_id, text) labelled by ``labels`` (doc_id, quality 0 or 1).

    The sample is drawn by a hash of doc_id, so the same tables give the same model. Labels other than
    0 and 1 and labels of missing documents are left out. Without both labels there is no model.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi")

    def counted(data: bytes) -> tuple[list, list]:
        buckets, times = np.unique(gram_buckets(data, word_hashes(data)), return_counts=True)
        return buckets, times / max(1, times.sum())

    rows = per_text(texts, counted, "buckets array<int>, shares array<float>").toArrow()
    good = dict(known.toArrow().to_pandas().itertuples(index=False))
    ids = rows["doc_id"].to_pylist()
    order = np.argsort(np.array(ids, dtype=np.int64), kind="stable")
    label = np.array([good[i] for i in ids], np.float64)
    if len(set(label)) < 2:
        return None
    buckets, shares = rows["buckets"].combine_chunks(), rows["shares"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), np.diff(buckets.offsets.to_numpy()))
    buckets, shares = buckets.flatten().to_numpy(), shares.flatten().to_numpy()
    held_out = np.zeros(len(ids), bool)
    held_out[order[np.random.default_rng(1).permutation(len(ids))[::3]]] = True
    return _fit(buckets, shares, owner, label, held_out, steps)


def _fit(
    buckets: np.ndarray, shares: np.ndarray, owner: np.ndarray, label: np.ndarray, held_out: np.ndarray, steps: int
) -> QualityModel:
    """Adam over all training rows at once, each label with the same total weight; then Platt scaling."""
    n = len(label)
    importance = np.where(label == 1, 0.5 / max(1, (label[~held_out] == 1).sum()), 0.5 / max(1, (label[~held_out] == 0).sum()))
    importance[held_out] = 0
    weights, mean, square = (np.zeros(1 << BITS) for _ in range(3))
    scores = lambda: np.bincount(owner, weights[buckets] * shares, n)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-scores())) - label) * importance
        gradient = np.bincount(buckets, error[owner] * shares, 1 << BITS) + 1e-9 * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= 1.0 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-12)
    x, y = scores()[held_out], label[held_out]
    # Platt's smoothed labels keep the slope finite where the scores separate the labels.
    y = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    scale, shift = 1.0, 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(scale * x + shift, -30, 30)))
        v = p * (1 - p) + 1e-9
        hessian = np.array([[(v * x * x).sum() + 1e-6, (v * x).sum()], [(v * x).sum(), v.sum() + 1e-6]])
        move = np.linalg.solve(hessian, [((p - y) * x).sum(), (p - y).sum()])
        scale, shift = scale - move[0], shift - move[1]
    return QualityModel(weights.astype(np.float32), float(scale), float(shift))


def judge(data: bytes, model: QualityModel | None) -> tuple:
    """The counts, base_failed, kept and the probability of good quality."""
    words = word_hashes(data)
    counts = text_counts(data, words)
    failed = fails_counts(counts[0], counts[4])
    good = model.probability(gram_buckets(data, words)) if model else None
    return *counts, failed, not failed and (good is None or good >= THRESHOLD), good


JUDGEMENT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, good_probability double"
)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per input row: doc_id, the counts, and whether the document is kept.

    A NULL or empty text has no words and fails; repeated rows are judged one by one and other columns
    are ignored.
    """
    model = train(docs, labels)
    return per_text(docs, lambda data: judge(data, model), JUDGEMENT)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    model = train(docs, labels)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            yield batch.filter(pa.array([judge(t.as_py() or b"", model)[6] for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, by a classifier trained on the folder's labels."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
