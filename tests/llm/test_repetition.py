"""Runs of repeated words, against a search of every period. Texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from loadsnap.llm.repetition import PRIME, collapse_repetition, repetition_report, restore, runs_in_texts, transform


def plain(words):
    """Start, length and period of all runs, by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(seed, letters):
    draw, words = random.Random(seed), []
    for _ in range(draw.randint(0, 8)):
        unit = [draw.choice(letters) for _ in range(draw.choice([1, 2, 2, 3, 5, 9, 17, 33, 70]))]
        words += (unit * 8)[: draw.randint(1, 7 * len(unit))]
    return " ".join(words)


def test_transform_gives_exact_products():
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, PRIME, (2, 3, 16), np.uint64)
    got = restore(transform(a) * transform(b) % np.uint64(PRIME))
    want = [[sum(int(x[i]) * int(y[(k - i) % 16]) for i in range(16)) % PRIME for k in range(16)] for x, y in zip(a, b)]
    assert got.tolist() == want


def test_runs_equal_a_search_of_every_period():
    for seed in range(150):
        texts = [made_up(seed * 10 + i, "abc" if i % 2 else "abcdefghijkl") for i in range(seed % 5 + 1)]
        assert runs_in_texts([t.encode() for t in texts]) == [plain(t.split()) for t in texts]


def test_long_repetitive_texts_finish():
    assert runs_in_texts([b"ha " * 500_000]) == [[(0, 500_000, 1)]]
    assert runs_in_texts([b" ".join([b"a " * 40 + b"b"] * 3000)])[0][0] == (0, 40, 1)


def test_rows_are_judged_by_themselves(docs, prose):
    texts = [made_up(i, "abcd") for i in range(40)] + [prose(50), None, "", "\x0b", "ja " * 6, "é\u00a0è " * 9, "ja " * 5]
    ids = [*range(len(texts) - 2), None, None]
    table = docs([*texts, texts[0]], ids=[*ids, 0]).repartition(3)
    got = sorted((str(r["doc_id"]), [tuple(x) for x in r["runs"]], r["text"]) for r in collapse_repetition(table).collect())
    want = []
    for i, text in zip([*ids, 0], [*texts, texts[0]]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((str(i), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want)
    assert collapse_repetition(docs([])).count() == 0


def test_report(docs):
    text = "x y x y x y x y z z z z z z z z"
    row, none = repetition_report(docs([text, None])).orderBy("doc_id").collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(row) == (0, 2, 0, 8, 2, 4000, digest("0,8,2\n8,8,1\n"), digest("x y z"))
    assert tuple(none) == (1, 0, None, None, None, None, digest(""), digest(""))
