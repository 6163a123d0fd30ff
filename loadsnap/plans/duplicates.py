"""Products that were entered more than once, found by nearly equal descriptions.

Two descriptions of which one is turned into the other by at most k edits need not be compared letter by letter to be found:
cut the longer one into more pieces than k, and at most k of them are touched, so the others stand in the shorter
one too, moved by k letters at most. Any k + 1 pieces have one that is untouched. So each description
is looked for by its k + 1 rarest pieces only: words that many products share ("limited edition") never bring
them together, and no group of products is compared whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsnap.operators.components import connected_components
from loadsnap.session import saved

#: Edits between two descriptions at most: this many, and this share of the longer one's length.
EDITS, SHARE = 3, 10


def comparable_description(c: str) -> Column:
    """Letters in lower case, the four Turkish forms of i as one, white space as single spaces between words."""
    spaced = F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    return F.lower(F.regexp_replace(spaced, "[I\u0130\u0131i]\u0307?", "i"))


def _edits(length: Column) -> Column:
    return F.least(F.lit(EDITS), F.floor(length / SHARE)).cast("int")


def _pieces(length: Column) -> Column:
    """Number, start and end (from 0, excluded) of the pieces of a text of this length: two for each piece needed."""
    count = 2 * (_edits(length) + 1)
    bound = lambda i: F.floor(i * length / count).cast("int")
    return F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.struct(i.alias("piece"), bound(i).alias("start"), bound(i + 1).alias("end"))
    )


def similar_texts(texts: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``distance`` for all two of the distinct, non-empty ``texts`` (text) that are few edits apart."""
    sized = saved(texts.select("text", F.length("text").alias("length")), "texts")
    cut = lambda text, start, size: F.substring(text, start + 1, size)

    own = sized.where(_edits(F.col("length")) > 0).select("text", "length", F.explode(_pieces(F.col("length"))).alias("p"))
    own = own.select("text", "length", "p.piece", cut(F.col("text"), F.col("p.start"), F.col("p.end") - F.col("p.start")).alias("part"))
    counts = own.groupBy("length", "piece", "part").agg(F.count("*").alias("n"))
    # The saved texts are small beside their pieces. Sizes are estimated from the former, hence the hints against a broadcast.
    counted = own.join(counts.hint("merge"), ["length", "piece", "part"])
    rarest = counted.groupBy("text", "length").agg(F.sort_array(F.collect_list(F.struct("n", "piece", "part"))).alias("parts"))
    rarest = rarest.select(
        F.col("text").alias("a"), "length", F.explode(F.slice("parts", F.lit(1), _edits(F.col("length")) + 1)).alias("p")
    ).select("a", "length", "p.piece", "p.part")

    # A shorter text holds a piece of a longer one so far from its place that the edits before and behind it suffice.
    longer = sized.select("text", F.explode(F.sequence(F.col("length"), F.col("length") + EDITS)).alias("length"))
    missing = F.col("length") - F.length("text")
    longer = longer.where((_edits(F.col("length")) > 0) & (missing <= _edits(F.col("length"))))
    places = longer.select("text", "length", missing.alias("missing"), F.explode(_pieces(F.col("length"))).alias("p"))
    moves = F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))).alias("move")
    places = places.select("text", "length", "missing", "p", moves).where(
        F.abs("move") + F.abs(F.col("move") + F.col("missing")) <= _edits(F.col("length"))
    )
    start, size = F.col("p.start") + F.col("move"), F.col("p.end") - F.col("p.start")
    places = places.where((start >= 0) & (start + size <= F.length("text"))).select(
        F.col("text").alias("b"), "length", "p.piece", cut(F.col("text"), start, size).alias("part")
    )
    pairs = rarest.join(places.hint("merge"), ["length", "piece", "part"]).where((F.length("b") < F.col("length")) | (F.col("b") < F.col("a")))
    distance = F.levenshtein("a", "b", EDITS)
    pairs = pairs.select("a", "b", distance.alias("distance"), _edits(F.col("length")).alias("most"))
    return pairs.where("distance between 1 and most").select("a", "b", "distance").distinct()


def duplicate_product_groups(product: DataFrame) -> DataFrame:
    """Groups of products whose descriptions are linked by few edits, directly or through others.

    Products with the same comparable description are one text, so copies are never compared with each other.
    """
    named = product.select("product_code", comparable_description("product_desc").alias("text")).where("product_code is not null and text <> ''")
    named = saved(named, "descriptions")
    texts = named.groupBy("text").agg(F.min("product_code").alias("code"), F.count("*").alias("n"))
    texts = saved(texts, "distinct-descriptions")
    links = saved(similar_texts(texts), "links")
    both = links.select("a", "distance").union(links.select("b", "distance")).groupBy("a").agg(F.min("distance").alias("nearest"))
    groups = connected_components(links.select("a", "b")).select(F.col("node").alias("text"), "component")
    linked = texts.join(groups, "text", "left").join(both.withColumnRenamed("a", "text"), "text", "left")
    linked = linked.withColumn("component", F.coalesce("component", "text"))
    totals = linked.groupBy("component").agg(F.min("code").alias("group_code"), F.sum("n").alias("group_size")).where("group_size > 1")
    nearest = F.when(F.col("n") > 1, F.lit(0)).otherwise(F.col("nearest")).cast("int")
    return (
        linked.join(totals, "component")
        .select("text", "group_code", "group_size", nearest.alias("nearest_distance"))
        .join(named, "text")
        .select("product_code", "group_code", "group_size", "nearest_distance")
    )
