"""Stages that choose documents account for every row: NULL and repeated ids, repeated rows. Texts are made up."""

from __future__ import annotations

from collections import Counter

from loadsnap.llm.mixing import mixed_documents
from loadsnap.llm.near_dedup import distinct_documents


def test_one_row_of_each_group_stays(docs, prose):
    a, b, c, d = (prose(60) for _ in range(4))
    near = " ".join(["changed", *a.split()[1:]])
    rows = [(3, a), (3, a), (1, near), (None, b), (None, b), (7, c), (7, d), (None, a), (None, None), (None, None), (8, "")]
    table = docs([t for _, t in rows], ids=[i for i, _ in rows]).repartition(3)
    kept = distinct_documents(table)
    assert kept.columns == table.columns
    want = Counter([(1, near), (None, b), (7, c), (7, d), (None, None), (None, None), (8, "")])
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == want


def test_texts_that_share_four_fifths_are_near(docs, prose):
    words = prose(400).split()
    changed = [*words[:100], "new", *words[101:200], "new", *words[201:300], "new", *words[301:]]  # 15 of 396 shingles
    far = [w if i % 20 else "new" for i, w in enumerate(words)]
    fifth = [w if i % 50 != 25 else "new" for i, w in enumerate(words)]  # about 82% of all shingles
    texts = [" ".join(t) for t in (words, changed, far, fifth)]
    assert {r["doc_id"] for r in distinct_documents(docs(texts)).collect()} == {0, 2}
    assert {r["doc_id"] for r in distinct_documents(docs(texts), 85).collect()} == {0, 2, 3}


def test_the_mix_keeps_each_row_apart(docs, prose):
    texts = [prose(20 + i % 7) for i in range(300)]
    ids = [None if i % 3 == 0 else i // 2 for i in range(300)]
    table = docs([*texts, texts[0], None, ""], ids=[*ids, None, None, None], sources=["a", "b", "c"] * 101)
    used = mixed_documents(table.repartition(5)).collect()
    given = Counter((r["doc_id"], r["text"]) for r in table.collect())
    got = Counter((r["doc_id"], r["text"]) for r in used)
    assert all(got[k] <= given[k] for k in got) and all(1 <= r["copies"] <= 2 for r in used)
    words = sum(len(t.split()) for t in [*texts, texts[0]])
    assert abs(sum(len(r["text"].split()) * r["copies"] for r in used) - 1.5 * words) <= 3 * 27
    again = mixed_documents(table.repartition(2)).collect()
    # Equal rows may swap their copies.
    assert Counter((r["text"], r["copies"]) for r in again) == Counter((r["text"], r["copies"]) for r in used)
