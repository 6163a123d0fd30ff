"""Removal of passages that earlier documents hold, against plain Python. Texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loadsnap.llm import passages


def plain(rows):
    """Words, removed words and kept text of each row, by comparing all windows of 13 words."""
    first = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for j in range(len(words) - 12):
            w = tuple(words[j : j + 13])
            if i is not None:
                first[w] = min(i, first.get(w, i))
    out = []
    for i, words in split:
        gone = set()
        for j in range(len(words) - 12):
            if i is not None and first[tuple(words[j : j + 13])] < i:
                gone.update(range(j, j + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), kept))
    return out


def texts(prose):
    draw = random.Random(3)
    shared = [prose(n) for n in (12, 13, 14, 60)]
    rows = [(i, f"{prose(draw.randint(0, 40))} {draw.choice(shared)} {prose(draw.randint(0, 40))}") for i in range(80)]
    rows += [(80 + i, rows[i][1].upper() if i % 2 else rows[i][1]) for i in range(20)]
    rows += [(-5, shared[3]), (200, "a " * 50), (201, "a\n" * 14), (202, None), (203, ""), (204, " \t"), (205, "é\u00a0b " * 30)]
    return rows + [(None, shared[3]), (200, "a " * 50), (206, shared[1]), (207, f"x\x0b{shared[1]}\x0c")]


@pytest.mark.parametrize("slice_size", [50, 2_000_000])
def test_equals_comparing_all_windows(docs, prose, monkeypatch, slice_size):
    monkeypatch.setattr(passages, "SLICE", slice_size)
    rows = texts(prose)
    random.Random(1).shuffle(rows)
    table = docs([t for _, t in rows], ids=[i for i, _ in rows]).repartition(3)
    got = passages.drop_repeated_passages(table).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in got), key=key) == sorted(plain(rows), key=key)
    assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_removed"] for r in got)
    assert all(a["end"] < b["start"] for r in got for a, b in zip(r["spans"], r["spans"][1:]))


def test_digest_of_a_folder_of_documents(spark, docs, prose, tmp_path):
    rows = [(i, t) for i, t in texts(prose) if i is not None][:60]
    docs([t for _, t in rows], ids=[i for i, _ in rows]).write.parquet(f"{tmp_path}/documents.parquet")
    got = passages.repeated_passages_in_documents(spark, str(tmp_path)).collect()
    want = {(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain(rows)}
    assert {tuple(r) for r in got} == want


def test_no_documents(docs):
    assert passages.drop_repeated_passages(docs([])).count() == 0
