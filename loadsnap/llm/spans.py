"""Places of regular-expression matches in a text, with built-in functions only.

Spark returns the matched strings but not their places. Splitting the text at the same
pattern gives the gaps between them, and the running total of gap and match lengths gives
every place in code points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a list of spans holds. ``rank`` is the place of the kind in the list of patterns.
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,match:string>>"


@dataclass(frozen=True)
class Pattern:
    """A kind of span: its regular expression and a test that a match must pass.

    ``needs`` lists strings of which every match holds at least one; a text without any is not
    searched with the regular expression.
    """

    kind: str
    regex: str
    accept: Callable[[Column], Column] | None = None
    needs: Sequence[str] = ()


def _found(text: str, pattern: Pattern) -> Column:
    matches = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    if not pattern.needs:
        return matches
    worth = reduce(or_, [F.contains(F.col(text), F.lit(s)) for s in pattern.needs])
    return F.when(worth, matches)


def running(values: Column, size: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each of the ``size`` elements of an array combined with all elements before it.

    Every pass joins an element with the one 1, 2, 4, ... places before it, so n elements take
    log2(n) passes. ``combine`` must be associative; where it gives NULL the element stays.
    """

    def widen(done: Column, doubling: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), doubling)
        return F.transform(done, lambda x, i: F.coalesce(combine(F.get(done, i - back), x), x))

    passes = F.length(F.bin(F.greatest(size - 1, F.lit(0))))
    return F.aggregate(F.sequence(F.lit(0), passes - 1), values, widen)


def ends(gaps: Column, matches: Column) -> Column:
    """End of each match: the running total of gap and match lengths."""
    sizes = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.length(g) + F.length(m))
    return running(sizes, F.size(matches), add)


def _accepted(i: int, pattern: Pattern, rank: int) -> Column:
    spans = F.zip_with(
        F.col(f"_ends_{i}"),
        F.coalesce(F.col(f"_found_{i}"), F.array().cast("array<string>")),
        lambda end, match: F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(pattern.kind).alias("kind"),
            match.alias("match"),
        ),
    )
    return F.filter(spans, lambda s: pattern.accept(s["match"])) if pattern.accept else spans


def find_spans(
    df: DataFrame, text: str, patterns: Sequence[Pattern], out: str = "spans", first_rank: int = 0
) -> DataFrame:
    """Add ``out``: all accepted matches in ``text`` by start, then in the order of ``patterns``.

    Matches of one kind are leftmost and do not overlap; a match that fails its test is
    dropped and its text is not searched again. A NULL text has no spans.
    """
    found = {f"_found_{i}": _found(text, p) for i, p in enumerate(patterns)}
    df = df.withColumns(found)
    none = F.array().cast("array<int>")
    df = df.withColumns(
        {
            f"_ends_{i}": F.when(
                F.size(f"_found_{i}") > 0, ends(F.split(text, p.regex, -1), F.col(f"_found_{i}"))
            ).otherwise(none)
            for i, p in enumerate(patterns)
        }
    )
    lists = [_accepted(i, p, first_rank + i) for i, p in enumerate(patterns)]
    merged = F.array_sort(F.concat(*lists)).cast(SPAN)
    return df.withColumn(out, merged).drop(*found, *[f"_ends_{i}" for i in range(len(patterns))])


def matching(spans: Column, words: Column) -> Column:
    """The ``spans`` whose match, in lower case, is one of ``words``.

    Both are sorted together, so that each word stands right before its matches.
    """
    entry = lambda word, known, span: F.struct(
        word.alias("word"), F.lit(known).alias("known"), span.cast(SPAN[6:-1]).alias("span")
    )
    entries = F.array_sort(
        F.concat(
            F.transform(words, lambda w: entry(w, 0, F.lit(None))),
            F.transform(spans, lambda s: entry(F.lower(s["match"]), 1, s)),
        )
    )

    def judged(both: Column) -> Column:
        latest = running(F.transform(both, lambda e: F.when(e["known"] == 0, e["word"])), F.size(both), F.greatest)
        return F.zip_with(both, latest, lambda e, word: F.when((e["known"] == 1) & (e["word"] == word), e["span"]))

    return F.array_compact(F.flatten(F.transform(F.array(entries), judged)))


def outside(spans: Column, others: Column, first: int) -> Column:
    """``spans`` together with those of ``others`` that overlap none of them, sorted.

    The ranks of ``others`` start at ``first``, those of ``spans`` are lower.
    """
    size = F.size(spans) + F.size(others)

    def judged(both: Column) -> Column:
        fixed = lambda s, value: F.when(s["rank"] < first, value)
        # How far the spans up to each place reach, and where the next one from there starts.
        reach = running(F.transform(both, lambda s: fixed(s, s["end"])), size, F.greatest)
        ahead = F.reverse(running(F.reverse(F.transform(both, lambda s: fixed(s, s["start"]))), size, F.least))
        return F.zip_with(
            both,
            F.arrays_zip(reach.alias("reach"), ahead.alias("ahead")),
            lambda s, near: F.when(
                (s["rank"] < first)
                | (
                    (F.coalesce(near["reach"], F.lit(0)) <= s["start"])
                    & (F.coalesce(near["ahead"], s["end"]) >= s["end"])
                ),
                s,
            ),
        )

    both = F.array_sort(F.concat(spans, others))
    return F.array_compact(F.flatten(F.transform(F.array(both), judged)))


def as_text(spans: Column) -> Column:
    """``kind:start:end``, comma-joined."""
    one = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    )
    return F.array_join(one, ",")


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")
