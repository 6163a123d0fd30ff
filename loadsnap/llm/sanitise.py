"""Find personal data, and the terms that would give it away after its removal.

Addresses and numbers are found by pattern. Removing them is not enough if a rare term of the
same text points to the same person: the corpus tells how strongly. A term's disclosure of a
protected value is their pointwise mutual information over documents, as a share of the
information content of the value:

    log(N * both / (with_term * with_value)) / log(N / with_value)

It is 1 if the term stands only in documents that hold the value, and 0 if the two are
independent. Terms at or above a threshold are reported beside the value they disclose, and
``sanitised`` replaces values by their kind and removes or generalises such terms.

All terms of a document are judged against every value in it that enough documents hold, however
far apart they stand. Spellings of a value that differ in case or separators are one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsnap.llm.spans import Pattern, as_text, count_kind, find_spans, matching, of_kinds, outside
from loadsnap.llm.tables import read_table, small_side
from loadsnap.session import saved

# The start of a run of the given characters, or where the last match ended: a match never
# starts later in a run than that, and a long run is then read once instead of once a character.
_RUN = r"(?:\G|(?<![{0}]))[{0}]++"

PERSONAL = (
    Pattern(
        "email",
        _RUN.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Pattern(
        "ip",
        _RUN.format("0-9") + r"(?:\.[0-9]++){3}",
        lambda m: F.forall(F.split(m, r"\."), lambda part: part.rlike(r"^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$")),
    ),
    Pattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m)),
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(10, 15),
        needs="+",
    ),
)
KINDS = tuple(p.kind for p in PERSONAL)

#: Terms: runs of letters and digits; ASCII letters are compared in lower case.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]{2,}"
#: Disclosure from which a term is reported, and the documents that must hold both it and the
#: value: fewer say nothing about how the two are related.
THRESHOLD, SUPPORT = 0.8, 3


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def _values(found: DataFrame) -> DataFrame:
    """The distinct values of each key, without case and, in numbers, without separators."""

    def plain(span: Column) -> Column:
        number = span["kind"].isin("card", "phone")
        return F.concat_ws(":", span["kind"], F.when(number, _digits(span["match"])).otherwise(F.lower(span["match"])))

    return found.select("key", F.explode(F.transform("spans", plain)).alias("value")).distinct()


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def telling_terms(
    docs: DataFrame, found: DataFrame, threshold: float = THRESHOLD, support: int = SUPPORT
) -> DataFrame:
    """``of``, the key of a document, and ``terms``, those that disclose a protected value in it.

    ``docs`` (key, text) is the whole corpus; ``found`` (key, text, spans) holds the personal data
    in it. Rows that share a key count as one document. Values that stand in the same documents are
    disclosed by the same terms, so they are judged as one class: a list of thousands of addresses
    that is copied from page to page costs as much as one address.
    """
    held = saved(_values(found), "values")
    same_documents = [F.bit_xor(F.xxhash64("key", F.lit(seed))) for seed in (1, 2)]
    values = held.groupBy("value").agg(
        F.count("*").alias("with_value"), F.struct(*same_documents).alias("documents")
    )
    values = saved(values.where(F.col("with_value") >= support), "common-values")
    classes = held.join(small_side(values), "value").select("key", F.struct("with_value", "documents").alias("class"))
    by_key = classes.groupBy(F.col("key").alias("of")).agg(F.collect_set("class").alias("classes"))
    by_key = saved(by_key, "value-classes")
    # One row for each document, so that its pairs are distinct and are counted before they are sent.
    pairs = (
        found.where("text is not null")
        .join(by_key, F.col("key").eqNullSafe(F.col("of")))
        .groupBy("key")
        .agg(F.first("classes").alias("classes"), F.array_distinct(F.flatten(F.collect_list(_terms(F.col("text"))))).alias("terms"))
        .select("classes", F.explode("terms").alias("term"))
        .select("term", F.explode("classes").alias("class"))
        .groupBy("class", "term")
        .agg(F.count("*").alias("both"))
        .where(F.col("both") >= support)
    )
    pairs = saved(pairs, "value-terms")
    wanted = saved(pairs.select("term").distinct(), "terms")
    with_term = (
        docs.select(F.explode(_terms(F.col("text"))).alias("term"))
        .join(small_side(wanted), "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    n = F.lit(docs.count())
    with_value = F.col("class.with_value")
    information = F.log(n / with_value)
    shared = F.log(n * F.col("both") / (F.col("with_term") * with_value))
    # A value in every document carries no information, so nothing can disclose it.
    terms = (
        pairs.join(with_term, "term")
        .where((information > 0) & (shared >= threshold * information))
        .groupBy("class")
        .agg(F.collect_set("term").alias("terms"))
    )
    return (
        by_key.select("of", F.explode("classes").alias("class"))
        .join(terms, "class")
        .groupBy("of")
        .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    )


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``text`` where anything was found, and ``spans``.

    Spans of kind ``term`` are telling terms; they stand outside the others. A NULL or empty text
    has no spans, repeated rows are reported one by one and other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = find_spans(docs, "text", PERSONAL).withColumn("text", F.when(F.size("spans") > 0, F.col("text")))
    found = saved(found, "personal-data")
    marked = found.join(telling_terms(docs, found), F.col("key").eqNullSafe(F.col("of")), "left")
    marked = marked.withColumn("_told", F.when(F.col("terms").isNotNull(), F.col("text")))
    marked = find_spans(marked, "_told", [Pattern("term", TERM)], "_all_terms", first_rank=len(PERSONAL))
    told = matching(F.col("_all_terms"), F.coalesce("terms", F.array().cast("array<string>")))
    marked = marked.withColumn("_told_spans", told)
    spans = outside(F.col("spans"), F.col("_told_spans"), len(PERSONAL))
    return marked.select(F.col("key").alias(key), F.col("text").alias(text), spans.alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with values replaced by their kind; telling numbers and names are generalised, other
    telling terms removed. Of overlapping spans the first counts."""
    instead = lambda s: (
        F.when(s["kind"] != "term", F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        .when(s["match"].rlike("[0-9]"), F.lit("[NUMBER]"))
        .when(s["match"].rlike(r"^\p{Lu}"), F.lit("[NAME]"))
        .otherwise(F.lit(""))
    )

    def replace(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] < done["at"], done).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["out"], kept, instead(s)).alias("out"))
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(spans, start, replace, rest)


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, all places, and a digest of the patterns'."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    by_pattern = of_kinds(F.col("spans"), KINDS)
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(as_text(by_pattern).cast("binary"), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
        F.when(F.size("spans") > 0, sanitised(F.col("text"), F.col("spans"))).alias("sanitised_text"),
    )
