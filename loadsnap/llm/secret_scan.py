"""Find credentials in texts: fixed formats, and random-looking strings by their entropy.

Secrets of a known format are found by pattern. For the rest, every long run of characters of
a class (hexadecimal, or letters, digits and ``+/_=-``) is a candidate: a window slides over
it while the count of each character is kept up to date, so the Shannon entropy of each window
follows from that of the one before. A candidate is reported if a window reaches the class's
threshold and no allow-list pattern names it as harmless (words, paths, UUIDs, placeholders).
All work is done row by row with built-in functions, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsnap.llm.spans import Pattern, as_text, count_kind, find_spans, of_kinds
from loadsnap.llm.tables import read_table

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

#: Credentials of a known format. The minimum lengths of the last two stand in their patterns.
FORMATS = (
    Pattern("assign", ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 6, needs="=:"),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", needs=["AKIA"]),
    Pattern("hex", r"[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of one class: runs of ``alphabet`` of at least ``window`` characters."""

    kind: str
    regex: str
    alphabet: str
    window: int
    threshold: float


#: Thresholds in bits a character. Random characters of the second class reach about 4.25 bits
#: in a window of 24, text of natural languages stays below 3.8 and hexadecimal below 4.
CLASSES = (
    CharacterClass("entropy_hex", r"[0-9A-Fa-f]{24,}", "0123456789abcdef", 24, 3.0),
    CharacterClass(
        "entropy_base64",
        r"[A-Za-z0-9+/_=-]{24,}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-",
        24,
        4.0,
    ),
)

#: Harmless strings that can look random.
ALLOWED = (
    r"^[A-Za-z]?[a-z]+$",  # a long word
    r"^[A-Z]+$",  # a long word in capitals
    r"^[0-9]+$",  # a number
    r"^([A-Za-z]*[-_/=])*[A-Za-z]*$",  # words joined to a path or an identifier, a ruler line
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # a UUID
    r"(?i)(example|sample|placeholder|changeme|x{6})",
)


def _weight(n: Column) -> Column:
    """n * log2(n), 0 for none."""
    return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))


def highest_entropy(text: Column, alphabet: str, window: int) -> Column:
    """The greatest Shannon entropy, in bits a character, of any ``window`` characters of ``text``.

    Sliding on by one character changes two counts; the sum of n * log2(n) over the counts, and
    with it the entropy log2(window) - sum / window, is adjusted by these two alone. Characters
    outside the alphabet count as one more character; a text shorter than the window has 0.
    """
    chars = F.split(text, "")
    slot = lambda c: F.position(c, F.lit(alphabet)) + 1  # 1 for characters outside the alphabet
    moves = F.transform(
        F.array(chars),
        lambda cs: F.transform(
            cs,
            lambda c, i: F.struct(
                slot(c).alias("enter"), F.coalesce(slot(F.get(cs, i - window)), F.lit(0)).alias("leave")
            ),
        ),
    )[0]

    def slide(state: Column, move: Column) -> Column:
        counts, enter, leave = state["counts"], move["enter"], move["leave"]
        entering, leaving = F.get(counts, enter - 1), F.coalesce(F.get(counts, leave - 1), F.lit(0))
        change = F.when(enter == leave, F.lit(0.0)).otherwise(
            _weight(entering + 1) - _weight(entering) + _weight(leaving - 1) - _weight(leaving)
        )
        total = state["total"] + change
        return F.struct(
            F.transform(
                counts, lambda n, k: n + (k + 1 == enter).cast("int") - (k + 1 == leave).cast("int")
            ).alias("counts"),
            total.alias("total"),
            (state["seen"] + 1).alias("seen"),
            F.when(state["seen"] + 1 >= window, F.least(state["lowest"], total))
            .otherwise(state["lowest"])
            .alias("lowest"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("seen"),
        F.lit(window * math.log2(window)).alias("lowest"),
    )
    return F.aggregate(moves, start, slide, lambda s: F.lit(math.log2(window)) - s["lowest"] / window)


def looks_random(match: Column, cls: CharacterClass, allowed: Sequence[str] = ALLOWED) -> Column:
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | match.rlike(pattern)
    text = F.lower(match) if cls.alphabet == cls.alphabet.lower() else match
    return ~harmless & (highest_entropy(text, cls.alphabet, cls.window) >= cls.threshold)


def scan_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """One row per input row: ``key`` and ``spans``, all secrets found in ``text``.

    A NULL or empty text has no spans. Repeated rows are scanned one by one and other columns of
    ``docs`` are ignored. Spans of known formats are never suppressed by the allow-list.
    """
    random = [Pattern(c.kind, c.regex, partial(looks_random, cls=c, allowed=allowed)) for c in classes]
    return find_spans(docs.select(key, text), text, [*FORMATS, *random]).select(key, "spans")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by format, all places, and a digest of the known formats."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    known = of_kinds(F.col("spans"), [p.kind for p in FORMATS])
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), p.kind).alias(f"n_{p.kind}") for p in FORMATS],
        F.sha2(as_text(known).cast("binary"), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
