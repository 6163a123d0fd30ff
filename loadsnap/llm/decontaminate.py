"""Find documents that hold passages of a benchmark, word for word or reworded.

1. Texts become sequences of benchmark words (0 for any other word), stored once for all later steps.
2. Counts over all passages of the corpus give each word its weight (TF-IDF). Very common words take theirs from the
   benchmark's passages: little if any two texts share them, much if copies of one item made them common.
3. A randomised singular value decomposition of the weighted passages finds the directions in which they
   differ most. It covers the benchmark's own passages and those of the corpus that hold about as much
   benchmark vocabulary; the rest could only add directions in which nothing is sought. Tasks add up their
   share of a small sketch, from which the directions follow.
4. In the space of these directions every passage is compared with every benchmark item by cosine. An item
   shorter than a block meets passages of about its own length, in which other words cannot outweigh it.
   A place that repeats an item's most telling run of words is compared as well, so no verbatim copy is missed.
5. Candidates are confirmed on the words: the longest common subsequence must cover most of the item, or a
   little less if the item's answer is there too.

The benchmark is taken in blocks of a bounded number of items, each compared with the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsnap.llm.tables import read_table, without
from loadsnap.llm.words import per_text, runs
from loadsnap.session import saved

#: Passages are two neighbouring blocks of this many words, so each block is in two passages.
HALF = 16
#: Blocks for items by length: an item is compared in the longest blocks that it fills.
HALVES = (HALF, 8, 4, 2, 1)
#: Directions that are kept, and items compared at once.
RANK, ITEMS = 96, 2000
#: Words in more than this share of all blocks are weighed by the benchmark alone.
VERY_COMMON = 0.1
#: A candidate's least cosine to an item's passage, its length along that passage's direction as a share of
#: the passage's own, and its squared weights as a share of the passage's.
COSINE, ALONG, WEIGHT = 0.5, 0.4, 0.4
#: Weight of the benchmark's own passages for each unit of weight of the corpus passages that are covered. A
#: share, so that the benchmark is as well represented in a large corpus as in a small one.
OWN = 4
#: Words in an item's most telling run, or all of a shorter item.
RUN = 8
#: Share of an item's words that must be found in their order; with the answer there, less is enough.
COMMON, COMMON_WITH_ANSWER = 0.8, 0.65
#: The answer of an item without one is its last words.
ANSWER = 5
#: Words that a task works on at once.
CHUNK = 50_000

#: ASCII white space and punctuation become spaces.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(data: bytes) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return data.decode().lower().encode().translate(_FOLD).split()


@dataclass(frozen=True)
class Item:
    """A benchmark item as word numbers."""

    key: int
    words: list[int]
    answer: list[int]


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, one bit of a number for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = open_ = (1 << len(item)) - 1
    for word in text:
        if here := places.get(word, 0):
            step = open_ & here
            open_ = (open_ + step | open_ - step) & full
    return len(item) - open_.bit_count()


def _chunks(batch: pa.RecordBatch, kind: np.dtype) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Documents of a batch in groups of about ``CHUNK`` words: ids, all words, and words by document."""
    ids, texts, have = [], [], 0
    for key, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        if data:
            ids.append(key)
            texts.append(data)
            have += len(data) // kind.itemsize
        if have >= CHUNK:
            yield ids, np.frombuffer(b"".join(texts), kind), np.array([len(t) // kind.itemsize for t in texts])
            ids, texts, have = [], [], 0
    if ids:
        yield ids, np.frombuffer(b"".join(texts), kind), np.array([len(t) // kind.itemsize for t in texts])


def _blocks(lengths: np.ndarray, half: int = HALF) -> tuple[np.ndarray, np.ndarray]:
    """Start of each block of ``half`` words, and the document it belongs to."""
    n = -(-lengths // half)
    owner = np.repeat(np.arange(len(lengths)), n)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    return (np.cumsum(lengths) - lengths)[owner] + within * half, owner


def _passages(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Sum of each block and the next one of the same document."""
    sums = values.copy()
    same = owner[1:] == owner[:-1]
    sums[:-1][same] += values[1:][same]
    return sums


def _block_sums(table: np.ndarray, weights: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the table's rows for the words of each block; words without weight are passed over."""
    known = np.flatnonzero(weights[words])
    first = np.searchsorted(known, starts)
    some = np.diff(np.append(first, len(known))) > 0
    sums = np.zeros((len(starts), *table.shape[1:]), table.dtype)
    if some.any():
        sums[some] = np.add.reduceat(table[words[known]], first[some])
    return sums


def item_passages(items: list[Item]) -> tuple[list[list[int]], np.ndarray]:
    """The passages of all items, and the number of the item that each belongs to."""
    cut = [
        (item.words[start : start + 2 * HALF], i)
        for i, item in enumerate(items)
        for start in range(0, max(1, len(item.words) - HALF), HALF)
    ]
    return [words for words, _ in cut], np.array([i for _, i in cut])


def telling_runs(items: list[Item], weights: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, item and place in the item of each item's heaviest run, by the length of the run and in order of hash."""
    by_length: dict[int, list[tuple]] = {}
    for i, item in enumerate(items):
        n = min(RUN, len(item.words))
        words = np.array(item.words)
        at = int(np.convolve(weights[words], np.ones(n), "valid").argmax())
        by_length.setdefault(n, []).append((int(runs(words[at : at + n].astype(np.uint64), n)[0]), i, at))
    kinds = np.uint64, np.int64, np.int64
    return {n: tuple(np.array(c, k) for c, k in zip(zip(*sorted(found)), kinds)) for n, found in by_length.items()}


def word_weights(texts: DataFrame, asked: list[list[int]], size: int, kind: np.dtype) -> np.ndarray:
    """log(blocks / blocks with the word) for each word number, 0 for other words.

    For very common words the benchmark's passages, ``asked``, are counted instead of blocks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for batch in batches:
            for _, words, lengths in _chunks(batch, kind):
                starts, _ = _blocks(lengths)
                block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
                known = words > 0
                pairs = np.unique(block[known] * size + words[known])
                seen += np.bincount(pairs % size, minlength=size)
                seen[0] += len(starts)
        word = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int32)), pa.array(seen[word])], ["word", "n"])

    counts = texts.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(size)
    n[counts["word"]] = counts["n"]
    weights = np.log((n[0] + 1) / np.maximum(n, 1))
    common = n > VERY_COMMON * max(n[0], 100)
    own = np.bincount(np.concatenate([np.unique(words) for words in asked]), minlength=size)
    weights[common] = np.log((len(asked) + 1) / np.maximum(own[common], 1))
    weights[0] = 0
    return weights


def directions(
    texts: DataFrame, asked: list[list[int]], weights: np.ndarray, kind: np.dtype, rank: int = RANK
) -> np.ndarray:
    """The leading right singular vectors of the passages-by-words matrix A, one row per word.

    With a random matrix R, each task sums up A'A R over its passages, and under word 0 their weight. From the total the Nystrom formula
    gives the singular vectors without another pass.
    """
    size, rank = len(weights), min(rank, len(weights))
    random = np.random.default_rng(3).standard_normal((size, rank))
    seen = (weights[:, None] * random).astype(np.float32)
    squares = weights**2
    enough = 0.5 * np.median([squares[words].sum() for words in asked])
    columns = [f"c{i}" for i in range(rank)]

    def add(total: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> None:
        starts, owner = _blocks(lengths)
        ends = np.minimum(starts + 2 * HALF, np.cumsum(lengths)[owner])
        held = _passages(_block_sums(squares, weights, words, starts), owner)
        covered = np.flatnonzero(held >= enough)
        counted = total[0, 0] + held[covered].sum()
        for p in covered:
            passage = words[starts[p] : ends[p]]
            np.add.at(total, passage, seen[passage].sum(0))
        total[0] = counted

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank))
        for batch in batches:
            for _, words, lengths in _chunks(batch, kind):
                add(total, words, lengths)
        word = np.flatnonzero(total.any(1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(word), *[pa.array(c) for c in total[word].T]], ["word", *columns])

    schema = "word int, " + ", ".join(f"{c} double" for c in columns)
    sums = texts.mapInArrow(sketch, schema).groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    y = np.zeros((size, rank))
    y[sums["word"]] = sums[columns].to_numpy()
    own = sum(squares[words].sum() for words in asked)
    times = OWN * y[0, 0] / own if y[0, 0] else 1.0
    for words in asked:
        np.add.at(y, words, times * seen[words].sum(0))
    y *= weights[:, None]
    values, vectors = np.linalg.eigh((random.T @ y + y.T @ random) / 2)
    good = values > 1e-9 * max(values.max(), 1e-300)
    return np.linalg.svd(y @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)[0]


def _confirm(item: Item, near: list[int]) -> tuple[float, bool] | None:
    """Share of common words and whether the answer is there, if they are enough for a leak."""
    missing = len(set(item.words).difference(near))
    if (len(item.words) - missing) / len(item.words) < COMMON_WITH_ANSWER:
        return None  # in whatever order the others stand
    share = common_words(item.words, near) / len(item.words)
    if share < COMMON_WITH_ANSWER:
        return None
    answered = common_words(item.answer, near) == len(item.answer)
    return (share, answered) if share >= COMMON or answered else None


def search(texts: DataFrame, items: list[Item], weights: np.ndarray, basis: np.ndarray, kind: np.dtype) -> DataFrame:
    """Leaks (id, item_id, similarity, common_share, has_answer): the best passage of each document and item."""
    place, squares = (weights[:, None] * basis).astype(np.float32), weights**2
    asked, owners = item_passages(items)
    queries = np.array([place[words].sum(0) for words in asked])
    lengths_q = np.linalg.norm(queries, axis=1) + 1e-9
    units = (queries / lengths_q[:, None]).T
    weights_q = np.array([squares[words].sum() for words in asked])
    halves = np.array([next(h for h in HALVES if len(items[i].words) >= h) for i in owners])
    by_half = [(h, np.flatnonzero(halves == h)) for h in HALVES if (halves == h).any()]

    def near_passages(words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Document, start, end, item and cosine of each passage that is near an item's."""
        fine, _ = _blocks(lengths, by_half[-1][0])
        fine_held, fine_sums = (_block_sums(table, weights, words, fine) for table in (squares, place))
        for half, some in by_half:
            starts, owner = _blocks(lengths, half)
            first = np.searchsorted(fine, starts)  # longer blocks are sums of the shortest
            ends = np.minimum(starts + 2 * half, np.cumsum(lengths)[owner])
            held = _passages(np.add.reduceat(fine_held, first), owner)[:, None]
            passages = _passages(np.add.reduceat(fine_sums, first), owner)
            along = passages @ units[:, some]
            size = np.linalg.norm(passages, axis=1)[:, None]
            near = (along >= COSINE * size) & (along >= ALONG * lengths_q[some]) & (held >= WEIGHT * weights_q[some])
            for p, q in zip(*np.nonzero(near & (size > 0))):
                yield owner[p], starts[p], ends[p], owners[some[q]], float(along[p, q] / size[p, 0])

    telling = telling_runs(items, weights)
    wholes = [place[item.words].sum(0) for item in items]

    def copied_runs(words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """The same for each place that holds an item's most telling run."""
        ends = np.cumsum(lengths)
        for n, (hashes, of, at) in telling.items():
            here = runs(words.astype(np.uint64), n)
            places = np.flatnonzero(np.isin(here, hashes))
            first, last = (np.searchsorted(hashes, here[places], side) for side in ("left", "right"))
            for p, a, b in zip(places, first, last):
                doc = np.searchsorted(ends, p, "right")
                for i, before in zip(of[a:b], at[a:b]):
                    start = max(p - before, ends[doc] - lengths[doc])
                    end = min(p - before + len(items[i].words), ends[doc])
                    passage = place[words[start:end]].sum(0)
                    cosine = passage @ wholes[i] / (np.linalg.norm(passage) * np.linalg.norm(wholes[i]) + 1e-9)
                    yield doc, start, end, i, float(cosine)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, tuple] = {}
            for ids, words, lengths in _chunks(batch, kind):
                begins, ends = np.cumsum(lengths) - lengths, np.cumsum(lengths)
                for doc, start, end, i, cosine in chain(near_passages(words, lengths), copied_runs(words, lengths)):
                    item, reach = items[i], len(items[i].words)
                    near = words[max(begins[doc], start - reach) : min(ends[doc], end + reach)]
                    if leak := _confirm(item, near.tolist()):
                        key = ids[doc], item.key
                        found[key] = max(found.get(key, (0.0, 0.0, False)), (leak[0], cosine, leak[1]))
            rows = [(*key, cosine, share, answered) for key, (share, cosine, answered) in found.items()]
            types = [batch.schema.field(0).type, pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "similarity", "common_share", "has_answer"])

    key = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        find, f"id {key}, item_id long, similarity double, common_share double, has_answer boolean"
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it.

    ``benchmark`` has item_id, text and, if there is one, a column ``answer``. Items and documents without
    words are never found, items of the same text are found together, and rows that share a key are
    reported one by one. Other columns are ignored.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    asked = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).where("text is not null")
    blocks = max(1, ceil(asked.count() / ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    narrow = docs.select(F.col(key).alias("id"), text)
    results = []
    for i in range(blocks):
        rows = asked.where(block == i).orderBy("item_id", "text").collect()
        numbers: dict[bytes, int] = {}
        number = lambda words: [numbers.setdefault(w, len(numbers) + 1) for w in words]
        items = []
        for r in rows:
            words = number(plain_words(r["text"].encode()))
            if words:
                items.append(Item(r["item_id"], words, number(plain_words((r["answer"] or "").encode())) or words[-ANSWER:]))
        kind = np.dtype(np.int16 if len(numbers) < 1 << 15 else np.int32)

        def numbered(data: bytes, numbers=numbers, kind=kind) -> tuple[bytes]:
            return (np.array([numbers.get(w, 0) for w in plain_words(data)], kind).tobytes(),)

        if items:
            texts = saved(per_text(narrow, numbered, "words binary", "id", text), "benchmark-words")
            asked_words = item_passages(items)[0]
            weights = word_weights(texts, asked_words, len(numbers) + 1, kind)
            results.append(search(texts, items, weights, directions(texts, asked_words, weights, kind), kind))
    if not results:
        nothing = "cast(null as long) item_id, 0d similarity, 0d common_share, false has_answer"
        results = [narrow.limit(0).selectExpr("id", *nothing.split(", "))]
    leaks = results[0]
    for more in results[1:]:
        leaks = leaks.union(more)
    return leaks.withColumnRenamed("id", key)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that hold a benchmark item."""
    return without(docs, saved(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks"))


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
