"""Latest row per key: hand-made golden cases, schema drift, comment metrics and properties."""

from __future__ import annotations

import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from loadsnap.operators.latest import latest_per_key
from loadsnap.plans.comments import average_upvotes, comment_metrics, unique_authors

SCHEMA = StructType(
    [StructField("k", StringType()), StructField("load_date", IntegerType()), StructField("v", IntegerType())]
)


def latest(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(
        (tuple(r) for r in latest_per_key(df, ["k"], tiebreak=["v"]).collect()),
        key=lambda t: (t[0] is not None, t[0] or ""),
    )


def test_golden_cases(spark):
    assert latest(spark, [("n", 2, 20), ("n", 1, 10)]) == [("n", 20)]
    assert latest(spark, [("a", 1, 10), ("a", 2, None)]) == [("a", None)]
    assert latest(spark, [("b", None, 5), ("b", 1, 6)]) == [("b", 6)]
    assert latest(spark, [("c", None, 7)]) == [("c", 7)]
    assert latest(spark, [(None, 1, 8), (None, 2, 9)]) == [(None, 9)]
    assert latest(spark, [("t", 1, 1), ("t", 1, 2)]) == [("t", 2)]
    assert latest(spark, [("d", 1, 3), ("d", 1, 3)]) == [("d", 3)]
    assert latest(spark, [("x", 1, 1), ("y", 1, 2), ("y", 2, 3)]) == [("x", 1), ("y", 3)]


def test_empty_input_keeps_schema(spark):
    df = latest_per_key(spark.createDataFrame([], SCHEMA), ["k"])
    assert df.count() == 0
    assert df.columns == ["k", "v"]


def test_nested_payloads_pass_through(spark):
    rows = [("a", 1, {"x": 1}, [1, 2]), ("a", 2, {"x": 2}, [3])]
    df = spark.createDataFrame(rows, "k string, load_date int, m map<string,int>, arr array<int>")
    out = latest_per_key(df, ["k"], tiebreak=["arr"]).collect()
    assert out[0]["m"] == {"x": 2} and out[0]["arr"] == [3]


def test_comment_metrics_examples(spark):
    # Made-up comments: two authors, one missing upvote, one missing author.
    rows = [("a", 1), ("a", 3), ("b", None), (None, 8)]
    df = spark.createDataFrame(rows, StructType([StructField("author", StringType()), StructField("ups", LongType())]))
    both = comment_metrics(df).first()
    assert both["unique_authors"] == 2 and both["average_upvotes"] == 4.0
    assert unique_authors(df).first()[0] == 2 and average_upvotes(df).first()[0] == 4.0
    empty = comment_metrics(df.where("false")).first()
    assert empty["unique_authors"] == 0 and empty["average_upvotes"] is None


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    max_size=25,
)


def brute_force(rows):
    """The newest row per key by direct comparison (NULL load lowest, ties to greater v)."""
    best = {}
    for k, ld, v in rows:
        rank = (ld is not None, ld if ld is not None else 0, v is not None, v if v is not None else 0)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, v))
    return sorted((b[1] for b in best.values()), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, seed=st.integers(0, 1000))
def test_properties(spark, rows, seed):
    expected = brute_force(rows)
    got = sorted(latest(spark, rows), key=repr)
    assert got == expected
    # Order of input rows does not matter, nor does partitioning.
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
    again = sorted((tuple(r) for r in latest_per_key(df, ["k"], tiebreak=["v"]).collect()), key=repr)
    assert again == expected
    # latest(latest(A) + B) == latest(A + B), keeping the version for the merge.
    half = len(rows) // 2
    a = spark.createDataFrame(rows[:half], SCHEMA)
    b = spark.createDataFrame(rows[half:], SCHEMA)
    kept = latest_per_key(a, ["k"], columns=["k", "load_date", "v"], tiebreak=["v"])
    merged = latest_per_key(kept.unionByName(b), ["k"], tiebreak=["v"])
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == expected
    # One row per key, and every output row is an input row.
    assert len({r[0] for r in got}) == len(got)
    assert all(any(r[0] == k and r[1] == v for k, _, v in rows) for r in got)


def test_duplicates_do_not_change_result(spark):
    rows = [("a", 1, 1), ("a", 2, 5), ("b", None, 2)]
    doubled = rows + rows
    assert latest(spark, rows) == latest(spark, doubled)
    df = spark.createDataFrame(doubled, SCHEMA).withColumn("load_date", F.col("load_date"))
    assert latest_per_key(df, ["k"]).count() == 2
