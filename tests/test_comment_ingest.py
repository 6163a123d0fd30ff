"""A comment dump as a table by day. All comments are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from loadsnap.jobs.comments import ingest_comments
from loadsnap.sources.comments import parse_comments

DAY = 1_704_067_200  # 2024-01-01


def test_every_line_is_a_comment_or_broken(spark, scratch_dir):
    good = [
        {"id": 1, "author": "a", "created_utc": DAY, "ups": 4, "more": {"x": [1]}},
        {"id": 1, "author": "a", "created_utc": DAY + 86_399, "ups": None},
        {"id": 2, "author": "b", "created_utc": DAY + 86_400, "ups": "many"},
        {"author": None, "ups": 7},
        {},
    ]
    broken = ['{"id": 3, "author": "c", "created_utc": 1704067200', "[1]", " no json\t", ""]
    lines = [json.dumps(g) for g in good] + broken
    with open(f"{scratch_dir}/dump.jsonl", "w") as file:
        file.write("\n".join(lines) + "\n")
    for _ in range(2):  # a rerun replaces the table and doubles nothing
        days = {r["day"]: tuple(r)[1:] for r in ingest_comments(spark, f"{scratch_dir}/dump.jsonl", f"{scratch_dir}/out").collect()}
        first = dt.date(2024, 1, 1)
        assert days == {first: (2, 1, 4.0), first + dt.timedelta(days=1): (1, 1, None), None: (2, 0, 7.0)}
        assert sorted(r[0] for r in spark.read.text(f"{scratch_dir}/out/broken").collect()) == sorted(broken)


def test_values_of_another_type_are_null(spark):
    row = parse_comments(spark.createDataFrame([('{"id": [1], "ups": {}, "author": "x", "created_utc": 1e30}',)], "value string")).first()
    assert row["whole"] and (row["id"], row["ups"], row["author"], row["created_utc"], row["day"]) == (None, None, "x", None, None)
