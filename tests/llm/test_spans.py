"""Places of matches against Python's own, also in texts with very many of them."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from loadsnap.llm.licenses import detect_licenses
from loadsnap.llm.sanitise import find_personal_data
from loadsnap.llm.spans import Pattern, as_text, find_spans, outside

WORDS, NUMBERS = r"[a-cé]+", r"[0-9]{2,}"


def expected(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, regex) in enumerate((("word", WORDS), ("number", NUMBERS)))
             for m in re.finditer(regex, text or "")]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_places_equal_those_of_python(docs):
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcé𝄞 .123") for _ in range(draw.randint(0, 90))) for _ in range(200)]
    texts += [None, "", "a", "same 11", "same 11"]
    found = find_spans(docs(texts), "text", [Pattern("word", WORDS), Pattern("number", NUMBERS)])
    got = dict(found.select("doc_id", as_text(F.col("spans"))).collect())
    assert [got[i] for i in range(len(texts))] == [expected(t) for t in texts]


def test_a_hundred_thousand_matches_in_one_text(docs):
    text = "ab 12 " * 100_000
    start = time.monotonic()
    found = find_spans(docs([text]), "text", [Pattern("word", WORDS), Pattern("number", NUMBERS)])
    assert found.select(as_text(F.col("spans"))).first()[0] == expected(text)
    assert time.monotonic() - start < 30


def test_spans_outside_others(spark):
    draw = random.Random(3)
    some = lambda n, rank: [(s, rank, s + draw.randint(1, 6), "k", "m") for s in (draw.randint(0, 80) for _ in range(n))]
    rows = [(i, some(i % 7, 0), some(i % 11, 4)) for i in range(150)]
    span = "array<struct<start:int,rank:int,end:int,kind:string,match:string>>"
    table = spark.createDataFrame(rows, f"id int, fixed {span}, others {span}")
    both = outside(F.col("fixed"), F.col("others"), 4)
    got = {r[0]: [tuple(s) for s in r[1]] for r in table.select("id", both).collect()}
    for i, fixed, others in rows:
        apart = [t for t in others if not any(s[0] < t[2] and t[0] < s[2] for s in fixed)]
        assert got[i] == sorted(fixed + apart)


def test_detections_inside_longer_ones_are_dropped(docs):
    text = "licensed under the mit license. " * 5_000
    row = detect_licenses(docs([text])).first()
    assert len(row["detections"]) == 5_000
    assert {(d["label"], d["end"] - d["start"]) for d in row["detections"]} == {("mit", len("licensed under the mit license"))}


def test_copied_pages_with_thousands_of_addresses(docs, prose):
    # Made-up addresses, the same list on four pages.
    page = "Zebulon " + " ".join(f"user{i}@example.org" for i in range(10_000))
    found = find_personal_data(docs([page] * 4 + [prose(30) for _ in range(40)]))
    rows = {r["doc_id"]: r for r in found.select("doc_id", F.size("spans").alias("n"), F.get("spans", F.lit(0))["match"].alias("first")).collect()}
    assert all(rows[i]["n"] == 10_001 and rows[i]["first"] == "Zebulon" for i in range(4))
    assert all(rows[i]["n"] == 0 for i in range(4, 44))
