"""Find near-duplicate texts: equal or largely overlapping sets of five-word shingles.

1. Each text gets a MinHash signature. Texts with the same shingle set become one class.
2. Every class is posted under its rarest coordinate values; classes of one posting are compared by
   signature. Those that agree on enough coordinates are joined to one candidate group. Two classes that
   agree on m of n coordinates share one of their n - m + 1 rarest, whatever the order of rarity, so the
   postings lose no such pair. Pages of one template agree on values that many have, and do not meet.
   Comparing skips classes that are already joined, so a group of similar texts costs about one
   comparison for each and gives one link for each, never all pairs.
3. In each candidate group the full shingle sets are compared in the same way, so every link is exact.
4. Connected components of the links are the groups of near-duplicates.

Long postings and groups are split into parts, and each two parts meet in one task: no task holds
more than two parts, and no two members go uncompared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsnap.llm.tables import read_table, small_side, without
from loadsnap.llm.words import mix, per_text, runs, word_hashes
from loadsnap.operators.components import connected_components
from loadsnap.session import saved

SHINGLE = 5
#: Two texts are linked if they share at least this percentage of all shingles of either.
SIMILAR = 85
#: Signature coordinates. Texts that share half of their shingles agree on too few of them to be compared.
COORDINATES = 64
#: Shingles hashed at once; their values for all coordinates fit the processor's cache.
SLICE = 512
#: Coordinate values are counted in this many bins, which hold 8 MB at any size of the corpus.
BINS = 1 << 20
#: Members, and shingles of members, in one part of a posting or group.
PART_MEMBERS, PART_SHINGLES = 2000, 1_000_000

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, (2, COORDINATES), np.uint64) | np.uint64(1)


def shingle_set(data: bytes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is one shingle."""
    words = word_hashes(data.lower())  # of bytes: lowers A to Z only
    return np.unique(runs(words, min(SHINGLE, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest value of each of ``COORDINATES`` hash functions over the set."""
    factors, masks = _FACTORS[:, :, None]
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), SLICE):
        hashed = shingles[start : start + SLICE] ^ masks
        hashed *= factors
        np.minimum(lowest, hashed.min(1), out=lowest)
    return lowest


def describe(data: bytes) -> tuple:
    """Size of the shingle set, two hashes that name the set, and the signature with 32 bits for each coordinate."""
    shingles = shingle_set(data)
    if not len(shingles):
        return 0, None, None, None
    names = shingles.sum(), (shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum()
    return len(shingles), *np.array(names).view(np.int64).tolist(), mix(signature(shingles)).astype(np.uint32).tobytes()


def _coordinates(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Signatures as rows of numbers, and a hash of each coordinate with its value."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return values, mix(values | (np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32)))


def value_counts(classes: DataFrame) -> np.ndarray:
    """How many coordinate values of all signatures fall in each bin."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            total += np.bincount(_coordinates(batch.column(0))[1].ravel() % BINS, minlength=BINS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bin", "n"])

    counts = classes.select("signature").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    found, total = counts.toArrow(), np.zeros(BINS, np.int64)
    total[found["bin"].to_numpy()] = found["n"].to_numpy()
    return total


def postings(classes: DataFrame, matches: int) -> DataFrame:
    """Each class (id, signature) under its rarest coordinate values: grp, id, size and data.

    ``data`` has one byte for each coordinate; unlike values agree by chance in 1 of 256 cases.
    """
    counts, posted = value_counts(classes), COORDINATES - matches + 1

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, keys = _coordinates(batch.column(1))
            rarity = counts[keys % BINS].astype(np.uint64) << np.uint64(24) | keys >> np.uint64(40)
            rarest = np.take_along_axis(keys, np.argsort(rarity, 1, "stable")[:, :posted], 1)
            owners = pa.array(np.repeat(np.arange(len(batch)), posted))
            data = pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())
            columns = [pa.array(rarest.ravel().view(np.int64)), batch.column(0).take(owners), data.take(owners)]
            yield pa.RecordBatch.from_arrays(columns, ["grp", "id", "data"])

    posted_rows = classes.select("id", "signature").mapInArrow(post, "grp long, id long, data binary")
    return posted_rows.select("grp", "id", F.lit(0).alias("size"), "data")


def join_similar(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect n members as all similar pairs would.

    ``similar`` tells which of the given members are similar to one. Members that are reached are not
    compared with each other.
    """
    left, links = np.arange(n), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            found = similar(one, left)
            new = left[found]
            links.extend((one, other) for other in new.tolist())
            reached.extend(new.tolist())
            left = left[~found]
    return links


def matches_for(similar: int) -> int:
    """Agreeing coordinates that make a candidate: a pair just similar enough has fewer in 1 case of a million."""
    share, missed, matches = similar / 100, 0.0, 0
    while missed <= 1e-6:
        missed += comb(COORDINATES, matches) * share**matches * (1 - share) ** (COORDINATES - matches)
        matches += 1
    return matches - 1


def linked_by_signature(sizes: np.ndarray, signatures: list[bytes], matches: int) -> list[tuple[int, int]]:
    rows = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, COORDINATES)

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        return (rows[others] == rows[one]).sum(1) >= matches

    return join_similar(len(rows), similar)


def linked_by_shingles(sizes: np.ndarray, sets: list[bytes], least: int) -> list[tuple[int, int]]:
    """Links between sets of 64-bit hashes whose overlap reaches ``least`` percent."""
    numbers = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)[1].astype(np.int32)
    ends = np.cumsum(sizes)
    own = np.split(numbers, ends[:-1])
    there = np.zeros(numbers.max() + 1, np.int32)

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        fits = np.minimum(sizes[others], sizes[one]) * 100 >= least * np.maximum(sizes[others], sizes[one])
        near = others[fits]
        if len(near):
            there[own[one]] = 1
            shared = np.add.reduceat(there[np.concatenate([own[i] for i in near])], np.cumsum(sizes[near]) - sizes[near])
            there[own[one]] = 0
            fits[fits] = 100 * shared >= least * (sizes[near] + sizes[one] - shared)
        return fits

    return join_similar(len(sizes), similar)


def links_in_groups(members: DataFrame, link: Callable, members_per_part: int = PART_MEMBERS) -> DataFrame:
    """Edges (a, b) that ``link`` finds in each group of ``members`` (grp, id, size, data).

    A group is dealt by a hash of the id to as many parts as its length asks for; a row goes once to
    each pair of parts that its own belongs to.
    """
    totals = members.groupBy("grp").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / members_per_part, F.col("total") / PART_SHINGLES)).cast("int")
    totals = totals.select(F.col("grp").alias("of"), parts.alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != own) | (F.col("parts") == 1))
    dealt = members.join(totals, F.col("grp") == F.col("of")).select(
        "grp", F.explode(others).alias("other"), own.alias("own"), "id", "size", "data"
    )
    dealt = dealt.select("grp", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "id", "size", "data")
    ordered = dealt.repartition("grp", "p", "q").sortWithinPartitions("grp", "p", "q", "id")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, data in _groups(batches):
            found = link(np.array(sizes, np.int64), data)
            if found:
                a, b = zip(*found)
                take = np.array(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(take[list(a)]), pa.array(take[list(b)])], ["a", "b"])

    return ordered.mapInArrow(edges, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """Consecutive rows with the same first three columns, as lists of the other three."""
    now, rows = None, ([], [], [])
    for batch in batches:
        keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        change = np.zeros(len(batch), bool)
        for k in keys:
            change[1:] |= k[1:] != k[:-1]
        starts = [0, *np.flatnonzero(change).tolist(), len(batch)] if len(batch) else []
        values = [batch.column(i).to_pylist() for i in range(3, 6)]
        for start, end in zip(starts, starts[1:]):
            key = tuple(int(k[start]) for k in keys)
            if key != now and rows[0]:
                yield rows
                rows = ([], [], [])
            now = key
            for have, more in zip(rows, values):
                have.extend(more[start:end])
    if rows[0]:
        yield rows


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: int = SIMILAR) -> DataFrame:
    """One row per input row: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts that share ``similar`` percent of all shingles of either are linked.

    ``component_id`` is the smallest key that links lead to, the row's own included; ``kept`` marks
    that row. A text without words is linked with nothing. Keys are integers; rows that share a key
    are one node, and rows with a NULL key are linked with nothing and kept. Other columns are ignored.
    """
    schema = "size long, name_1 long, name_2 long, signature binary"
    about = saved(per_text(docs.select(F.col(key).cast("long").alias("id"), text), describe, schema, "id", text), "signatures")
    name = [F.col("name_1"), F.col("name_2"), F.col("size")]
    named = about.where("id is not null and size > 0")
    classes = saved(
        named.groupBy(*name).agg(F.min(F.struct("id", "signature")).alias("first")).select(*name, "first.*"),
        "classes",
    )

    matches = matches_for(similar)
    posted = postings(classes, matches)
    candidates = connected_components(links_in_groups(posted, partial(linked_by_signature, matches=matches)))
    candidates = saved(candidates, "candidates")

    chosen = small_side(candidates.select(F.col("node").alias("id"), "component"))
    texts = docs.select(F.col(key).cast("long").alias("id"), text).join(chosen.select("id"), "id", "left_semi")
    sets = per_text(texts, lambda data: (shingle_set(data).tobytes(),), "data binary", "id", text)
    members = sets.join(chosen, "id").select(
        F.col("component").alias("grp"), "id", (F.length("data") / 8).cast("long").alias("size"), "data"
    )
    links = links_in_groups(saved(members, "shingle-sets"), partial(linked_by_shingles, least=similar))
    same = named.join(classes.select(*name, F.col("id").alias("first")), ["name_1", "name_2", "size"])
    same = same.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = saved(connected_components(links.union(same)), "near-duplicates")

    component = F.coalesce("component", "id")
    return about.join(small_side(groups), F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def distinct_documents(docs: DataFrame, similar: int = 80) -> DataFrame:
    """The rows of ``docs`` with one row of each group of near-duplicates: that of the smallest ``doc_id``.

    Every row counts by itself: of repeated rows one stays, and rows that share a ``doc_id`` or have none are
    compared like all others. Rows without any words all stay.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, "_row", similar=similar).where("n_shingles > 0").select("_row", "component_id")
    groups = groups.join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first")
    groups = saved(groups, "groups")
    firsts = groups.groupBy("component_id").agg(first, F.count("*").alias("n")).where("n > 1")
    gone = groups.join(firsts, "component_id").where(F.col("_row") != F.col("first"))
    return without(rows, saved(gone.select("_row"), "copies"), "_row").drop("_row")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and which document of each group to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))
