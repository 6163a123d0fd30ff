"""Products entered twice, against a comparison of all pairs. Descriptions are made up."""

from __future__ import annotations

import random

import pytest

from loadsnap.jobs import reports
from loadsnap.plans.duplicates import duplicate_product_groups, similar_texts


def distance(a, b, most=4):
    if abs(len(a) - len(b)) >= most:
        return most
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        if min(row) >= most:
            return most
    return min(row[-1], most)


def plain(products):
    texts = {}
    for code, text in products:
        for letter in ("İ", "i̇", "İ", "ı", "I"):
            text = (text or "").replace(letter, "i")
        if code is not None and text.split():
            texts[code] = " ".join(text.lower().split())
    group, near = {c: {c} for c in texts}, {}
    for a in texts:
        for b in texts:
            if a < b and (d := distance(texts[a], texts[b])) <= min(3, max(len(texts[a]), len(texts[b])) // 10):
                near[a], near[b] = min(d, near.get(a, 9)), min(d, near.get(b, 9))
                if group[a] is not group[b]:
                    joined = group[a] | group[b]
                    group |= {c: joined for c in joined}
    return {c: (min(group[c]), len(group[c]), d) for c, d in near.items()}


def found(df):
    return {r["product_code"]: (r["group_code"], r["group_size"], r["nearest_distance"]) for r in df.collect()}


def test_groups_equal_comparing_all_pairs(spark):
    draw, names = random.Random(4), []
    part = lambda: "".join(draw.choice("aeiıkmrsş") for _ in range(draw.randint(2, 7)))
    for _ in range(60):
        name = " ".join([part() for _ in range(draw.randint(1, 5))] + draw.choice([[], ["Sınırlı", "Seri"], ["Limited", "Edition"]]))
        for _ in range(draw.randint(1, 5)):
            names.append(name)
            for _ in range(draw.randint(0, 2)):
                at = draw.randrange(len(name))
                name = name[:at] + draw.choice(["", "x", "ab"]) + name[at + draw.randint(0, 1) :]
    names += ["ISI  İ x", " ısı i x\t", "isi i̇ x", "", " ", None, "a", "A", "0123456789", "012345678", "0123456789" * 200]
    products = [(f"U{i:04d}", n) for i, n in enumerate(names)] + [(None, names[0]), ("U9999", "0123456789" * 199 + "01234567xx")]
    draw.shuffle(products)
    got = found(duplicate_product_groups(spark.createDataFrame(products, "product_code string, product_desc string")))
    want = plain(products)
    assert got == want and {d for _, _, d in want.values()} == {0, 1, 2, 3}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_given_products(spark, request, folder):
    folder = request.getfixturevalue(folder)
    products = reports.snapshot(spark, folder, "product").select("product_code", "product_desc").collect()
    assert found(reports.duplicate_product_groups(spark, folder)) == plain(map(tuple, products))


def test_a_common_ending_brings_no_products_together(spark):
    # 20,000 made-up names of one length with the same long ending: comparing them all would take hours.
    names = spark.range(20_000).selectExpr("cast(id as string) product_code", "concat(substring(sha2(cast(id as string), 256), 1, 24), ' limited edition') product_desc")
    assert duplicate_product_groups(names).count() == 0


def test_pieces_of_the_texts_are_not_sent_to_every_task(spark):
    # Each text has some hundred pieces, so a table of texts that is small enough to be broadcast has pieces that are not.
    texts = spark.range(100).selectExpr("sha2(cast(id as string), 256) text")
    assert "Broadcast" not in similar_texts(texts)._jdf.queryExecution().executedPlan().toString()
