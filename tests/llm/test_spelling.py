"""Spelling variants against a comparison of all pairs of words. Words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from loadsnap.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1 :])


def plain(texts):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (counts[word], len(near[word]), form[word], counts.get(form[word]), root)
    return rows


@pytest.mark.parametrize("counted", [3, 500_000])
def test_equals_comparing_all_pairs(docs, monkeypatch, counted):
    monkeypatch.setattr(spelling, "COUNTED", counted)
    draw, words = random.Random(5), {}
    for _ in range(60):
        word, n = "".join(draw.choice("abcéÉÿ") for _ in range(draw.randint(5, 9))), 700
        while n >= 3:  # a chain of ever rarer misspellings
            words[word] = n
            place, n = draw.randrange(len(word)), n // draw.choice([2, 5, 6])
            word = word[:place] + draw.choice(["", "a", "ab"]) + word[place + draw.randint(0, 1) :]
    flat = [w.upper() if w.isascii() and i % 3 == 0 else w for w, n in words.items() for i in range(n)]
    draw.shuffle(flat)
    texts = [" 1,".join(flat[i : i + 900]) for i in range(0, len(flat), 900)] + [None, "", "-", "x" * 40_000]
    texts += ["Tausendłtausend tausend_tausend tausend"]
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(docs(texts).repartition(3)).collect()}
    want = plain(texts)
    assert got == want and any(v[4] != v[2] for v in want.values() if v[2])


def test_neighbourhood_has_every_string_once():
    rows = np.array([[1, 1, 2, 3], [2, 2, 2, 2]], np.uint64)
    found, owners = spelling.neighbourhood(rows, 3)
    for i, row in enumerate(rows.tolist()):
        strings = {tuple(row)}
        for at in range(5):
            strings |= {(*row[:at], s, *row[at:]) for s in (1, 2, 3)}
            if at < 4:
                strings |= {(*row[:at], *row[at + 1 :])} | {(*row[:at], s, *row[at + 1 :]) for s in (1, 2, 3)}
        want = [int(spelling.names(np.array([s], np.uint64))[0]) for s in strings]
        assert sorted(found[owners == i].tolist()) == sorted(want)


def test_no_documents(docs):
    assert spelling.spelling_variants(docs([])).count() == 0
