"""Find stretches of text that repeat themselves, such as "and so on and so on and so on and so on".

A run is a stretch of words with period q (words q apart are equal) that lasts for at least four periods and
cannot be made longer. Texts may hold runs of any period, from one stuttered word to whole pages.

Periods are searched by doubling scales. At the scale B, for periods from B to 2B - 1, the text is cut into blocks
of B words. A run of such a period covers two neighbouring blocks that occur again, q words later. So each
block is slid along the words that follow it, and the sum of squared differences of the word numbers is zero
just where it occurs again. Those sums are convolutions: a number-theoretic transform gives them exactly,
modulo a prime, for all distances at once. Distances that fit both blocks are seeds, which are extended word
by word to the full run. The extension compares the words themselves, so a sum that is only a multiple of the
prime does no harm.

Few blocks need a transform: in a run every word comes again within a period, so blocks with a word that does not are
left out, as are those inside a run that is known already. Many texts are searched together, one after the
other with a separator between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsnap.llm.words import mix, power_tables, word_hashes

#: A run has at least this many words and this many periods.
SHORTEST, PERIODS = 6, 4
#: A prime with roots of unity for transforms of up to 2**27 words, and a generator of its group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Words of all texts that are searched together; a longer text is searched alone.
SLICE = 1_000_000
#: Numbers that one batch of transforms holds.
CELLS = 1 << 21

_P = np.uint64(PRIME)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * half, or of its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order. Row lengths are powers of two."""
    count, length = rows.shape
    half = length // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % _P, (low + _P - high) * _roots(half, False) % _P], axis=2)
        half //= 2
    return rows.reshape(count, length)


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    count, length = rows.shape
    half = 1
    while half < length:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % _P
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P], axis=2)
        half *= 2
    return rows.reshape(count, length) * np.uint64(pow(length, -1, PRIME)) % _P


def occurrences(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each block of ``size`` words: whether it occurs again at the distances size to 2 * size - 1."""
    block = words[starts[:, None] + np.arange(size)] % _P
    after = words[np.minimum(starts[:, None] + size + np.arange(2 * size), len(words) - 1)] % _P
    turned = np.zeros_like(after)
    turned[:, :size] = block[:, ::-1]
    products = restore(transform(turned) * transform(after) % _P)[:, size - 1 : 2 * size - 1]
    # Sums of fewer than 2**27 squares below 2**31 fit 64 bits only once they are reduced.
    squares = np.zeros((len(starts), 2 * size + 1), np.uint64)
    np.cumsum(after * after % _P, axis=1, out=squares[:, 1:])
    window = squares[:, size : 2 * size] - squares[:, :size]
    own = (block * block % _P).sum(1, keepdims=True)
    return (own + window) % _P == 2 * products % _P


def _same(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, in the direction ``step``, equal those ``distance`` further on."""
    done, size = 0, 64
    while True:
        low, high = (at + done, at + done + size) if step > 0 else (at - done - size + 1, at - done + 1)
        low, high = max(low, 0), min(high, len(words) - distance)
        if low >= high:
            return done
        unlike = np.flatnonzero((words[low:high] != words[low + distance : high + distance])[::step])
        if len(unlike):
            return done + int(unlike[0])
        done, size = done + high - low, size * 2


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of an array of word numbers as (start, period, end), in order."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)
    equal = words[order[1:]] == words[order[:-1]]
    again[order[:-1][equal]] = (order[1:] - order[:-1])[equal]
    power, inverse = power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(words) * power[:n], out=sums[1:])

    def stretch(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (sums[ends] - sums[starts]) * inverse[starts]

    found: dict[tuple[int, int], int] = {}
    known = np.zeros(n + 1, np.int64)  # for each word, the end of the furthest run over it
    size, furthest = 1, again
    while PERIODS * size <= n:
        starts = np.arange(len(furthest)) * size
        # Three blocks' length is certain to follow a block that starts a seed.
        fits = (furthest < 2 * size) & (starts + 3 * size <= n) & (starts + 3 * size > known[starts])
        fits[:-1] &= furthest[1:] < 2 * size
        fits[-1:] = False
        first = np.flatnonzero(fits)
        seeds = []
        for part in np.array_split(first, max(1, -(-len(first) * 2 * size // CELLS))):
            blocks = np.union1d(part, part + 1)
            if len(blocks):
                there = occurrences(words, blocks * size, size)
                own = np.searchsorted(blocks, part)
                row, column = np.nonzero(there[own] & there[own + 1])
                seeds.append(np.stack([column + size, part[row] * size]))
        if seeds:
            period, start = np.concatenate(seeds, axis=1)
            # A run goes on for three periods after the start of the block, and is not part of a known one.
            inside = (start + 3 * period <= n) & (start + period + size > known[start])
            period, start = period[inside], start[inside]
            inside = stretch(start, start + 2 * period) == stretch(start + period, start + 3 * period)
            _extend(words, period[inside], start[inside], found)
        for (start, end), period in found.items():
            if size <= period < 2 * size:
                np.maximum(known[start:end], end, out=known[start:end])
        even = furthest[: len(furthest) // 2 * 2]
        size, furthest = 2 * size, np.maximum(even[::2], even[1::2])
    return sorted((start, period, end) for (start, end), period in found.items())


def _extend(words: np.ndarray, periods: np.ndarray, starts: np.ndarray, found: dict[tuple[int, int], int]) -> None:
    """Add the runs that the seeds belong to. A run found before has a smaller period, which stays."""
    order = np.lexsort((starts, periods))
    last, reached = 0, 0
    for period, start in zip(periods[order].tolist(), starts[order].tolist()):
        if period == last and start < reached:
            continue
        before, after = _same(words, start - 1, period, -1), _same(words, start, period, 1)
        last, reached = period, start + after
        if before + after + period >= max(SHORTEST, PERIODS * period):
            found.setdefault((start - before, start + after + period), period)


def runs_in_texts(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, by start and period."""
    hashes = [word_hashes(data) for data in texts]
    starts = np.cumsum([0, *(len(h) + 1 for h in hashes)])
    gap = np.zeros(1, np.uint64)
    numbers = np.unique(np.concatenate([part for h in hashes for part in (h, gap)]), return_inverse=True)[1].astype(np.uint64)
    numbers[starts[1:] - 1] = numbers.max() + 1 + np.arange(len(texts), dtype=np.uint64)  # separators, all different
    result: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, period, end in find_runs(numbers):
        text = int(np.searchsorted(starts, start, "right")) - 1
        result[text].append((start - int(starts[text]), end - start, period))
    return result


def collapse(data: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words, joined by one space, with only the first period of each run."""
    words = data.split()  # of bytes: splits at ASCII white space only
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(compress(words, kept) if runs else words)


def collapse_repetition(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``runs`` and ``text`` with each run cut to its first period.

    ``runs`` lists start (word number from 0), length and period, by start and period; runs may overlap. Words are what
    white space separates, and kept words are joined by one space. A NULL or empty text has no runs and
    is returned as an empty text. Each row is judged by itself, so NULL and repeated keys are kept as they
    are. Other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [data.as_py() or b"" for data in batch.column(1).cast(pa.binary())]
            # A word takes two bytes of text at least.
            part = np.cumsum([len(t) // 2 for t in texts]) // SLICE
            for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
                if len(some):
                    own = texts[some[0] : some[-1] + 1]
                    runs = runs_in_texts(own)
                    rows = [[dict(zip(("start", "length", "period"), r)) for r in of_text] for of_text in runs]
                    kept = [collapse(data, r).decode() for data, r in zip(own, runs)]
                    columns = [batch.column(0)[some[0] : some[-1] + 1], pa.array(rows, RUNS), pa.array(kept, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "text"])

    schema = f"id {kind}, runs array<struct<start:long,length:long,period:long>>, text string"
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(search, schema)
    return found.select(F.col("id").alias(key), "runs", F.col("text").alias(text))


def repetition_report(docs: DataFrame) -> DataFrame:
    """For every document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run of equal ones is the first, then that of the smaller period; without runs its columns
    are NULL.
    """
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = collapse_repetition(docs).withColumn("longest", F.array_max(order)["run"])
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
