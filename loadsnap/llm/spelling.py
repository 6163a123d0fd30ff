"""Group spelling variants: tie each rare word to the frequent word that it is one edit away from.

Comparing all words of a vocabulary in pairs is out of the question, and so is listing all that one edit
can make of a word: with 60 letters that is over a thousand strings. So letters are first hashed to a few symbols. A reduced word has
some dozens of neighbours (strings one edit away), and if two words are one edit apart, then their reduced words are
equal or neighbours. Joining the neighbourhoods with the reduced vocabulary hence finds every pair, along
with words that only look alike when reduced; those are sorted out by the original strings.

The number of symbols grows slowly with the vocabulary, so that as many words as before share a reduced
word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsnap.llm.words import mix
from loadsnap.session import saved

#: Letters of words, once A to Z are lowered.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Words have at least this many letters and stand in the corpus this often.
SHORTEST, RAREST = 6, 5
#: A word is a variant of another that is this many times as frequent.
MORE_FREQUENT = 5
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000

_BASE, _BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, for all words long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= SHORTEST]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for data in batch.column(0).cast(pa.binary()):
                # Of bytes: lowers A to Z only.
                counts.update(LETTERS.findall((data.as_py() or b"").lower().decode()))
                if len(counts) >= COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    words = docs.select(text).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST)


def symbols_for(words: int) -> int:
    """Symbols of the reduced alphabet for a vocabulary of this size: 4 for 200,000 words, 10 for 10**9."""
    return max(3, round(words ** (1 / 9)))


def reduced(words: list[str], symbols: int) -> np.ndarray:
    """Words of one length as rows of symbols, numbered from 1."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return mix(letters.astype(np.uint64)) % np.uint64(symbols) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length, _BASE))])


def names(rows: np.ndarray) -> np.ndarray:
    """A number for each row of symbols: a polynomial in a fixed base, modulo 2**64."""
    return (rows * _powers(rows.shape[1])[:-1]).sum(1)


def neighbourhood(rows: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """The names of each row and of all rows one edit away from it, each once, and the rows they belong to."""
    count, length = rows.shape
    power = _powers(length)
    before = np.zeros((count, length + 1), np.uint64)  # what the symbols before each place add to the name
    np.cumsum(rows * power[:-1], axis=1, out=before[:, 1:])
    whole, every = before[:, -1:], np.ones((count, 1), bool)
    made, valid = [whole], [every]
    # Of equal symbols in a row only the last is deleted: the others give the same string.
    made.append(before[:, :-1] + (whole - before[:, 1:]) * _BACK)
    valid.append(np.hstack([rows[:, 1:] != rows[:, :-1], every]))
    for symbol in np.arange(1, symbols + 1, dtype=np.uint64):
        other = rows != symbol
        made.append(whole + (symbol - rows) * power[:-1])
        valid.append(other)
        # Before an equal symbol an insertion gives the same string as behind it.
        made.append(before + symbol * power + (whole - before) * _BASE)
        valid.append(np.hstack([other, every]))
    kept = np.hstack(valid)
    return np.hstack(made)[kept], np.nonzero(kept)[0]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for each two of ``words`` (word, n) that are one edit apart, both ways round."""
    symbols = symbols_for(words.count())

    def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
        for batch in batches:
            groups: dict[int, list[str]] = {}
            for word in batch.column(0).to_pylist():
                groups.setdefault(len(word), []).append(word)
            for length, group in groups.items():
                step = max(1, 2_000_000 // (length * symbols * 2))
                yield from (group[i : i + step] for i in range(0, len(group), step))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_length(batches):
            yield pa.RecordBatch.from_arrays([pa.array(names(reduced(group, symbols)).view(np.int64)), pa.array(group)], ["name", "other"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_length(batches):
            found, owners = neighbourhood(reduced(group, symbols), symbols)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(group).take(pa.array(owners))], ["near", "word"])

    near = words.select("word").mapInArrow(neighbours, "near long, word string")
    named = words.select("word").mapInArrow(name, "name long, other string")
    pairs = near.join(named, F.col("near") == F.col("name")).where(F.levenshtein("word", "other", 1) == 1)
    return pairs.select("word", "other").join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def group_variants(words: DataFrame) -> DataFrame:
    """One row per row of ``words`` (word, n), which has each word once: word, n, n_near, form, form_n, root.

    ``n_near`` counts the words that one inserted, deleted or replaced letter makes of it. ``form`` is the most
    frequent of them, the first in code point order if several are, provided that it is ``MORE_FREQUENT`` times as
    frequent as the word; else it is NULL, as is ``form_n``. ``root`` is where forms lead to in the end, the word itself
    if it has none.
    """
    words = saved(words, "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best")
    )
    more = -F.col("best.minus") >= MORE_FREQUENT * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(more, F.col("best.other")).alias("form"),
        F.when(more, -F.col("best.minus")).alias("form_n"),
    )
    found = saved(found, "forms")
    # Each round doubles the steps that `root` is ahead. As counts grow with each step, a few rounds suffice.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = saved(roots, "roots")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The grouped vocabulary (see ``group_variants``) of all texts. NULL texts have no words; other columns are ignored."""
    return group_variants(vocabulary(docs, text))
