"""Jobs that compare documents with each other, against plain Python. Texts are made up."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from loadsnap.llm.chat import argument_errors, depths, link_tool_calls
from loadsnap.llm.cuckoo import CuckooFilter
from loadsnap.llm.decontaminate import common_words, directions, find_leaks
from loadsnap.llm.line_dedup import add_documents, drop_repeated_lines, index_lines, remove_documents
from loadsnap.llm.mixing import mix
from loadsnap.llm.near_dedup import describe, matches_for, near_duplicates, postings
from loadsnap.llm.words import per_text


def test_cuckoo_filter_adds_and_deletes():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64)
    one = CuckooFilter.empty(5000)
    assert one.insert(keys) and one.contains(keys).all()
    one.delete(keys[:2500])
    assert one.contains(keys[2500:]).all() and one.contains(keys[:2500]).mean() < 0.01
    assert not CuckooFilter.empty(16).insert(keys)


def kept_texts(docs, index):
    return {r["doc"]["doc_id"]: r["kept"]["text"] for r in drop_repeated_lines(docs, index).collect()}


def test_line_dedup_is_reversible(docs):
    first = docs([f"Menu \nown {i}\n\nÉ" for i in range(3)] + [None, ""])
    more = docs([" menu\nother", "MENU\té", "é"], ids=[10, 11, 12])
    index = index_lines(first, repeated=4)
    assert kept_texts(first, index) == {0: "Menu \nown 0\n\nÉ", 1: "Menu \nown 1\n\nÉ", 2: "Menu \nown 2\n\nÉ", 3: "", 4: ""}
    grown = add_documents(index, more)
    assert kept_texts(first, grown)[0] == "own 0\n\nÉ" and kept_texts(more, grown) == {10: "other", 11: "MENU\té", 12: "é"}
    back = remove_documents(grown, more)
    assert kept_texts(first, back)[0] == "Menu \nown 0\n\nÉ"
    assert sorted(back.counts.collect()) == sorted(index.counts.collect())


def components(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_equal_brute_force(docs, prose):
    base = prose(200).split()
    chain = [" ".join([*base[: 6 * i], *(["new"] * 6 if i else []), *base[6 * i + 6 :]]) for i in range(12)]
    texts = [prose(50), *chain, *[prose(30)] * 40, "one two", "One  two", "", None, None, " ", *[prose(60) for _ in range(60)]]
    got = near_duplicates(docs(texts).repartition(5)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == components(dict(enumerate(texts)))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert near_duplicates(docs([])).count() == 0


def test_pages_of_one_template_do_not_meet(docs, prose):
    template = prose(160)
    pages = docs([f"{template} {prose(140)}" for _ in range(1500)])
    about = per_text(pages, describe, "size long, name_1 long, name_2 long, signature binary").withColumnRenamed("doc_id", "id")
    together = postings(about, matches_for(85)).groupBy("grp").count().agg({"count": "max"}).first()[0]
    assert together <= 30


def test_common_words_is_the_longest_common_subsequence():
    assert common_words([1, 2, 3, 4], [4, 1, 9, 3, 4, 2]) == 3
    assert common_words([5, 5, 6], [5, 6, 5]) == 2


def test_leaks_word_for_word_and_reworded(spark, docs, prose):
    items = [prose(n) for n in (12, 25, 60)]
    reworded = items[1].split()
    reworded[3::9] = ["changed"] * len(reworded[3::9])
    texts = [prose(80) for _ in range(150)] + [f"{prose(37)} {items[0].upper()} {prose(50)}", f"{prose(9)}, {' '.join(reworded)}."]
    texts += [f"{prose(200)}\n{items[2]}", None, "", "?"]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    assert {(r[0], r[1]) for r in find_leaks(docs(texts), benchmark).collect()} == {(150, 0), (151, 1), (152, 2)}
    assert find_leaks(docs(texts), benchmark.limit(0)).count() == 0


def test_short_items_are_found_among_other_benchmark_words(spark, docs, prose):
    items = [prose(6 + i % 7) for i in range(150)]
    hosts = [prose(120).split() for _ in items]
    texts = [" ".join([*h[: 50 + i % 16], items[i], *h[50 + i % 16 :]]) for i, h in enumerate(hosts)]
    benchmark = spark.createDataFrame([*enumerate([*items, *(prose(60) for _ in range(150))])], "item_id long, text string")
    found = {(r[0], r[1]) for r in find_leaks(docs(texts), benchmark).collect()}
    assert {(i, i) for i in range(150)} <= found


def test_an_item_in_a_third_of_all_documents_is_found(spark, docs, prose):
    items = [prose(20) for _ in range(30)]
    copies = []
    for i in range(100):
        words = items[0].split()
        words[i % 6 :: 6] = ["changed"] * len(words[i % 6 :: 6])
        copies.append(" ".join([prose(1 + i % 5), *words, prose(4)]))
    texts = copies + [prose(28) for _ in range(200)]
    leaks = find_leaks(docs(texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    expected = {i for i, t in enumerate(copies) if common_words(items[0].split(), t.split()) >= 16}
    assert len(expected) > 60 and expected <= {r["doc_id"] for r in leaks.where("item_id = 0").collect()}


def test_directions_do_not_depend_on_the_size_of_the_corpus(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.integers(1, 200, 64).astype(np.int16).tobytes()) for i in range(60)]
    texts = spark.createDataFrame(rows, "id long, words binary")
    asked, weights = draw.integers(1, 200, (20, 30)).tolist(), np.r_[0, draw.uniform(1, 5, 199)]
    one, many = (
        directions(t, asked, weights, np.dtype(np.int16), rank=12)
        for t in (texts, texts.crossJoin(spark.range(50).select("id").toDF("copy")).select("id", "words"))
    )
    assert np.allclose(one @ one.T, many @ many.T, atol=1e-6)


def test_mix_meets_targets(docs, prose):
    sizes = [(i * 37) % 90 + 1 for i in range(1200)]
    sources = ["a" if i < 700 else "b" if i < 900 else None if i < 1000 else "c" for i in range(1200)]
    table = docs([" ".join(["w"] * n) for n in sizes] + [None, ""], sources=[*sources, "a", "only empty"])
    rows = mix(table, (3, 1, 2), 1.5, 2.0).collect()
    assert len(rows) == 1202 and all(r["taken"] <= 2 * r["size"] for r in rows)
    total = Counter()
    for s, n in zip(sources, sizes):
        total[s] += n
    weights = dict(zip(["a", "b", "c", None], (3, 1, 2, 1)))  # "only empty" takes the next weight, 3
    weights[None] = 1
    targets, open_ = {}, set(total)
    while True:
        level = (1.5 * sum(total.values()) - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] >= 2 * total[s]}
        if not full:
            break
        targets |= {s: 2.0 * total[s] for s in full}
        open_ -= full
    targets |= {s: level * weights[s] for s in open_}
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["taken"]
        if r["source"] in targets:
            assert abs(r["target"] - targets[r["source"]]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 90 for s in targets)
    again = mix(table.repartition(7), (3, 1, 2), 1.5, 2.0).collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in rows}


def test_depths_of_a_long_chain_and_a_cycle(spark):
    chain = [(i, i - 1 if i else None) for i in range(40)]
    nodes = spark.createDataFrame([*chain, (100, 101), (101, 100), (102, 100), (200, 999)], "node long, parent long")
    got = {r[0]: r[1] for r in depths(nodes).collect()}
    assert got == {i: i for i in range(40)} | {100: None, 101: None, 102: None, 200: 0}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schema = "conv_id long, event_id long, parent_id long, kind string, role string, content string, call_id string, name string, arguments string"
    events = [
        (1, 9, None, "result", "tool", "42", "c1", None, None),
        (1, 4, 5, "call", "assistant", None, "c1", "add", '{"b": 2,  "a": 1}'),
        (1, 5, None, "message", "user", "add", None, None, None),
        (1, 6, 9, "call", "assistant", None, "c2", "add", '{"a": "x", "z": 0}'),
        (1, 7, 6, "call", "assistant", None, "c3", "add", "{broken"),
        (1, 8, 7, "result", "tool", "lost", "c9", None, None),
        (None, None, None, None, None, None, None, None, None),
    ]
    tools = {"add": {"a": ("integer", True), "b": ("integer", True)}}
    got = {r["event_id"]: r for r in link_tool_calls(spark.createDataFrame(events, schema), tools).collect()}
    assert len(got) == len(events)
    assert [got[i]["position"] for i in (5, 4, 9, 6, 7, 8)] == [0, 1, 2, 3, 4, 5]
    assert [got[i]["linked"] for i in (5, 4, 9, 6, 8)] == [None, True, True, False, False]
    assert got[4]["errors"] == [] and got[7]["errors"] == ["not a JSON object"]
    assert got[6]["errors"] == ["a is not integer", "missing b", "unknown z"]
    assert r'"arguments":"{\"a\":1,\"b\":2}"' in got[4]["line"]


def test_nested_arguments_are_checked(spark):
    """The tool and its calls are made up."""
    place = {"city": ("string", True), "zone": (frozenset(["north", "south"]), False)}
    tools = {"route": {"stops": ([place], True), "grid": ([["integer"]], False), "mode": (frozenset(["car", "foot"]), True)}}
    calls = {
        '{"stops": [{"city": "A"}, {"city": "B", "zone": "south"}], "mode": "car", "grid": [[1, 2], []]}': [],
        '{"stops": [], "mode": "foot"}': [],
        '{"stops": {"city": "A"}, "mode": 3}': ["stops is not array", "mode is not one of car, foot"],
        '{"stops": [{"zone": "up", "x": 1}, "B", null], "mode": "car", "grid": [[1, "2"], 3]}': [
            "missing stops[0].city", "stops[0].zone is not one of north, south", "unknown stops[0].x",
            "stops[1] is not object", "stops[2] is not object", "grid[0][1] is not integer", "grid[1] is not array",
        ],
    }
    table = spark.createDataFrame([("route", c) for c in calls], "name string, arguments string")
    found = table.select("arguments", argument_errors(table["name"], table["arguments"], tools).alias("errors"))
    assert {r["arguments"]: r["errors"] for r in found.collect()} == calls
