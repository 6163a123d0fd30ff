"""Mix sources to target weights: decide how many copies of each document a mix takes.

Every source gets a target in words by its weight. A source may be used at most ``most`` times
over; what it cannot take is shared among the others by weight. Each document of a source is
then wanted the same number of times, usually a fraction such as 1.3: once for sure, and a second
time with probability 0.3.

Rounding each document on its own would miss the target by chance. Pivotal rounding instead
settles two documents against each other: words move from one to the other, in a random
direction with the expectations kept, until one of the two is a whole number of copies. The words
of the pair stay the same throughout. What is left over, one open document for a pair, meets the
next; so only the last document of a source is rounded by itself, and the source's total is its
target to within that document. Blocks of a source are settled in parallel and their left-overs
meet in the next round, as in a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsnap.llm.tables import read_table, small_side
from loadsnap.operators.running import running_total
from loadsnap.session import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one task settles in a row.
BLOCK = 200
#: Fractions closer to a whole number than this are whole.
CLOSE = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` in words, ``n_docs``.

    ``sizes`` has one row per document (source, size). Weights are dealt to the sources in code
    point order, NULL last, and repeat. The targets add up to ``share`` of all words.

    A source is full if its share of what is left, once the sources that fill up before it have
    taken their limit, reaches its own limit. Sources fill up in the order of limit / weight, so
    running totals in that order tell it for all sources at once, however many there are.
    """
    totals = saved(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")), "source-sizes"
    )
    by_name = [F.col("source").isNull(), F.col("source")]
    dealt = running_total(totals.withColumn("one", F.lit(1)), by_name, "one")
    turn = ((F.col("position") - 1) % len(weights)).cast("int")
    dealt = dealt.select(
        *totals.columns,
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * most).alias("limit"),
    )
    by_filling = [F.col("limit") / F.col("weight"), *by_name]
    limits = running_total(dealt, by_filling, "limit").select(
        *dealt.columns,
        (F.col("grand_total") * share / most - F.col("running_total") + F.col("limit")).alias("left"),
    )
    weighed = running_total(limits, by_filling, "weight")
    weight_left = F.col("grand_total") - F.col("running_total") + F.col("weight")
    full = F.col("left") * F.col("weight") >= F.col("limit") * weight_left
    judged = saved(weighed.select(*limits.columns, full.alias("full"), weight_left.alias("weight_left")), "source-levels")
    # The first source that is not full sees what all sources that are not full share.
    level = judged.where(~F.col("full")).agg(F.max(F.struct("weight_left", "left"))).first()[0]
    per_weight = level["left"] / level["weight_left"] if level else 0.0
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * per_weight)
    return judged.select("source", "source_size", "n_docs", target.alias("target"))


ITEM = "struct<size:bigint,mix:bigint,id:{0},part:double>"


def _whole(part: Column) -> Column:
    return (part < CLOSE) | (part > 1 - CLOSE)


def _settle(state: Column, new: Column, seed: int, kind: str) -> Column:
    """Settle the open document of ``state`` against a new one; one of the two is then whole."""
    old = state["open"]
    to_old = F.least((1 - old["part"]) * old["size"], new["part"] * new["size"])
    to_new = F.least(old["part"] * old["size"], (1 - new["part"]) * new["size"])
    chance = F.pmod(F.xxhash64(old["mix"], new["mix"], F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    moved = F.when(chance * (to_old + to_new) < to_new, to_old).otherwise(-to_new)
    with_part = lambda item, part: F.struct(item["size"], item["mix"], item["id"], part).cast(kind)
    old_after = F.when(_whole(old["part"]), old["part"]).otherwise(old["part"] + moved / old["size"])
    new_after = F.when(_whole(old["part"]), new["part"]).otherwise(new["part"] - moved / new["size"])
    after = F.array(F.struct(with_part(old, old_after).alias("a"), with_part(new, new_after).alias("b")))
    return F.transform(
        after,
        lambda two: F.when(
            _whole(two["a"]["part"]),
            F.struct(two["b"].alias("open"), F.concat(state["done"], F.array(two["a"])).alias("done")),
        ).otherwise(F.struct(two["a"].alias("open"), F.concat(state["done"], F.array(two["b"])).alias("done"))),
    )[0]


def round_copies(wanted: DataFrame, seed: int = 0) -> DataFrame:
    """Round ``part``, a fraction from 0 to 1, to 0 or 1 for every row (source, id, size, n_docs, part).

    The random draws follow from ``id`` and ``size``, or from ``draw`` instead of ``id`` if there is such a column.
    Returns source, id, size and ``extra``. Within a source the sum of size * part is kept to within
    one row. Rounds go on until every source is one block, so their number is that of the digits of
    the largest source to the base ``BLOCK``.
    """
    kind = ITEM.format(wanted.schema["id"].dataType.simpleString())
    largest = wanted.agg(F.max("n_docs")).first()[0] or 0
    draw = F.xxhash64("draw" if "draw" in wanted.columns else "id", "size", F.lit(seed))
    items = wanted.select("source", "n_docs", F.struct("size", draw, "id", "part").cast(kind).alias("item"))
    results, width, turn = [], BLOCK, 0
    while True:
        blocks = F.ceil(F.col("n_docs") / width)
        block = F.pmod(F.xxhash64(F.col("item.mix"), F.lit(turn)), blocks)
        lists = items.groupBy("source", "n_docs", block.alias("block")).agg(
            F.sort_array(F.collect_list("item"), asc=False).alias("items")
        )
        start = F.struct(F.get("items", F.lit(0)).alias("open"), F.array().cast(f"array<{kind}>").alias("done"))
        state_type = f"struct<open:{kind},done:array<{kind}>>"
        state = F.aggregate(
            F.slice("items", 2, F.size("items")),
            start.cast(state_type),
            lambda s, new: _settle(s, new, seed + turn, kind).cast(state_type),
        )
        settled = saved(lists.select("source", "n_docs", state.alias("state")), "mixing-round")
        results.append(settled.select("source", F.explode("state.done").alias("item")))
        items = settled.select("source", "n_docs", F.col("state.open").alias("item"))
        if largest <= width:
            break
        width, turn = width * BLOCK, turn + 1
    results.append(items.select("source", "item"))
    done = results[0]
    for more in results[1:]:
        done = done.union(more)
    return done.select("source", "item.id", "item.size", F.round("item.part").cast("int").alias("extra"))


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    most: float,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    draw: str | None = None,
) -> DataFrame:
    """How often the mix takes each row of ``docs``: key, source, size, source_size, target, copies, taken.

    ``size`` and ``taken`` count words. A NULL or empty text has size 0 and is not copied; NULL is a
    source of its own. Repeated rows are separate documents; other columns are ignored. The same
    rows give the same mix, whatever their order and partitioning. If ``draw`` is given, the random draws follow
    from that column and not from the key.
    """
    more = ["draw"] if draw else []
    sizes = docs.select(
        F.col(key).alias("id"),
        F.col(source).alias("source"),
        F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0)).cast("long").alias("size"),
        *([F.col(draw).alias("draw")] if draw else []),
    ).withColumn("size", F.greatest("size", F.lit(0)))
    sizes = saved(sizes, "document-sizes")
    targets = saved(source_targets(sizes, weights, share, most), "source-targets")
    per_doc = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sure = F.floor(per_doc + CLOSE)
    wanted = (
        sizes.withColumnRenamed("source", "from")
        .join(small_side(targets), F.col("from").eqNullSafe(F.col("source")))
        .select("source", "id", "size", "n_docs", F.greatest(per_doc - sure, F.lit(0.0)).alias("part"), *more)
    )
    some = round_copies(wanted.where("size > 0"))
    none = wanted.where("size = 0").select("source", "id", "size", F.lit(0).alias("extra"))
    copies = F.when(F.col("size") > 0, sure + F.col("extra")).otherwise(F.lit(0)).cast("int")
    return (
        some.union(none)
        .withColumnRenamed("source", "from")
        .join(small_side(targets), F.col("from").eqNullSafe(F.col("source")))
        .select(F.col("id").alias(key), "source", "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


#: The mix of the corpus: weights by source, words of the mix for each word of the corpus, and how
#: often a source may be used.
WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2.0


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    mixed = mix(read_table(spark, folder, "documents"), WEIGHTS, SHARE, MOST)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix uses, with ``copies``, how often each is to be used.

    Every row counts by itself, whether its ``doc_id`` is NULL, repeated or neither. Rows of texts without
    words, and those that the mix takes no copy of, are left out.
    """
    rows = saved(docs.drop("copies").withColumn("_row", F.monotonically_increasing_id()), "numbered")
    named = rows.select("_row", "text", "source", F.xxhash64("doc_id", "text").alias("_name"))
    taken = mix(named, WEIGHTS, SHARE, MOST, key="_row", draw="_name").where("copies > 0").select("_row", "copies")
    return rows.join(small_side(saved(taken, "mix")), "_row").drop("_row")
