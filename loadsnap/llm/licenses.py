"""Name the licences that a text is under, from the phrases that state them.

A text is reduced to its words, so line breaks and punctuation inside a notice do not matter.
Rules are regular expressions over these words, in order of how surely they name a licence: a
full notice, an SPDX tag, "licensed under ...", the bare name. Each rule has a keyword that every
match holds; only rules whose keyword stands in the text are run. A detection that lies inside
another of the same or a higher rank is dropped ("gpl 3" inside "lgpl 3 or later").
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsnap.llm.spans import ends, running
from loadsnap.llm.tables import read_table

#: Phrases whose every place is counted, and the licences they name.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Licence label, keywords of which every spelling of the name holds one, and the name as a pattern.
NAMES = (
    ("mit", "mit", "(?:the )?mit"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("x11", "x11", "x11"),
    ("apache-1.1", "apache", "apache (?:software )?(?:license )?(?:version |v)?1 1"),
    ("apache-2", "apache", "apache (?:software )?(?:license )?(?:version |v)?2(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "bsd", "(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("isc", "isc", "isc"),
    ("gpl-1", "gpl|general public", "(?:gnu )?(?:gpl|general public license) (?:version |v)?1(?: 0)?"),
    ("gpl-2", "gpl|general public", "(?:gnu )?(?:gpl|general public license) ?(?:version |v)?2(?: 0)?"),
    ("gpl-3", "gpl|general public", "(?:gnu )?(?:gpl|general public license) ?(?:version |v)?3(?: 0)?"),
    ("lgpl-2", "lgpl|general public", "(?:gnu )?(?:lgpl|library general public license) ?(?:version |v)?2(?: 0)?"),
    ("lgpl-2.1", "lgpl|general public", "(?:gnu )?(?:lgpl|lesser general public license) ?(?:version |v)?2 1"),
    ("lgpl-3", "lgpl|general public", "(?:gnu )?(?:lgpl|lesser general public license) ?(?:version |v)?3(?: 0)?"),
    ("agpl-3", "agpl|affero", "(?:gnu )?(?:agpl|affero general public license) ?(?:version |v)?3(?: 0)?"),
    ("fdl-1.3", "fdl|free documentation", "(?:gnu )?(?:gfdl|fdl|free documentation license) ?(?:version |v)?1 3"),
    ("mpl-1.1", "mpl|mozilla", "(?:mpl|mozilla public license) ?(?:version |v)?1 1"),
    ("mpl-2", "mpl|mozilla", "(?:mpl|mozilla public license) ?(?:version |v)?2(?: 0)?"),
    ("epl-1", "epl|eclipse", "(?:epl|eclipse public license) ?(?:version |v)?1(?: 0)?"),
    ("epl-2", "epl|eclipse", "(?:epl|eclipse public license) ?(?:version |v)?2(?: 0)?"),
    ("cddl-1", "cddl|common development", "(?:cddl|common development and distribution license) ?(?:version |v)?1(?: [01])?"),
    ("eupl-1.2", "eupl|european union", "(?:eupl|european union public licen[cs]e) ?(?:version |v)?1 2"),
    ("artistic-2", "artistic", "(?:perl )?artistic(?: license)? (?:version |v)?2(?: 0)?"),
    ("boost-1", "boost", "boost software(?: license)?(?: version)?(?: 1 0)?"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "python|psf", "(?:python software foundation|psf|python)(?: license)?(?: version)? 2(?: 0)?"),
    ("ofl-1.1", "ofl|open font", "(?:sil )?(?:open font license|ofl) ?(?:version |v)?1 1"),
    ("cc0", "cc0|creative commons", "(?:creative commons zero|cc0)(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by|creative commons", "(?:creative commons attribution|cc by)(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by|creative commons", "(?:creative commons attribution share ?alike|cc by sa)(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by|creative commons", "(?:creative commons attribution no ?deriv(?:ative)?s|cc by nd)(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by|creative commons", "(?:creative commons attribution non ?commercial|cc by nc)(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by|creative commons", "(?:creative commons attribution non ?commercial share ?alike|cc by nc sa)(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by|creative commons", "(?:creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd)(?: [1-4] [05])?"),
)

#: The ways in which a text refers to a licence by name, and how sure a reference of the kind is.
#: The first has the highest rank.
REFERENCES = (
    ("spdx license identifier {name}", 1.0),
    (
        "(?:licensed|released|distributed|published|available|provided|covered) under (?:the terms of )?(?:the )?"
        "{name}(?: licen[cs]e)?",
        0.95,
    ),
    ("(?:subject to|governed by|in accordance with) (?:the terms of )?(?:the )?{name}(?: licen[cs]e)?", 0.9),
    ("under (?:the )?{name}(?: licen[cs]e)?", 0.85),
    ("licen[cs]e {name}", 0.8),
    ("{name} licen[cs]e", 0.7),
)

#: Sentences that only the full text or notice of a licence holds: label, keyword, sentence. The BSD
#: licences start alike; the longest that matches covers the others.
NOTICES = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby granted", "permission to use copy modify and or distribute this software for any purpose"),
    ("apache-2", "apache org", "you may obtain a copy of the license at https? www apache org licenses license 2 0"),
    ("gpl-3", "free software", "gnu general public license as published by .{0,60}either version 3"),
    ("gpl-2", "free software", "gnu general public license as published by .{0,60}either version 2"),
    ("bsd-3-clause", "neither the name", "neither the name of .{1,80} may be used to endorse or promote products"),
    ("mpl-2", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("bsd-2-clause", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    (
        "bsd-3-clause",
        "binary forms",
        "redistribution and use in source and binary forms .{0,900}neither the name .{1,200}endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising materials",
        "redistribution and use in source and binary forms .{0,900}all advertising materials mentioning features .{0,400}"
        "neither the name .{1,200}endorse or promote products derived from this software",
    ),
    ("lgpl-2", "library general", "gnu library general public license as published by .{0,60}either version 2"),
    ("lgpl-2.1", "lesser general", "gnu lesser general public license as published by .{0,60}either version 2 1"),
    ("lgpl-3", "lesser general", "gnu lesser general public license as published by .{0,60}either version 3"),
    ("agpl-3", "affero", "gnu affero general public license as published by .{0,60}either version 3"),
    ("fdl-1.3", "free documentation", "modify this document under the terms of the gnu free documentation license version 1 3"),
    ("epl-1", "eclipse", "made available under the terms of the eclipse public license (?:version |v ?)?1 0"),
    ("epl-2", "eclipse", "made available under the terms of the eclipse public license (?:version |v ?)?2 0"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("cddl-1", "common development", "subject to the terms of the common development and distribution license"),
    ("ofl-1.1", "open font", "this font software is licensed under the sil open font license version 1 1"),
    ("boost-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("zlib", "held liable", "without any express or implied warranty in no event will the authors be held liable"),
    ("postgresql", "written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("cc-by", "creative commons", "licensed under a creative commons attribution [1-4] [05]"),
    ("cc-by-sa", "creative commons", "licensed under a creative commons attribution share ?alike [1-4] [05]"),
    ("cc-by-nd", "creative commons", "licensed under a creative commons attribution no ?deriv(?:ative)?s [1-4] [05]"),
    ("cc-by-nc", "creative commons", "licensed under a creative commons attribution non ?commercial [1-4] [05]"),
    ("cc-by-nc-sa", "creative commons", "licensed under a creative commons attribution non ?commercial share ?alike [1-4] [05]"),
    (
        "cc-by-nc-nd",
        "creative commons",
        "licensed under a creative commons attribution non ?commercial no ?deriv(?:ative)?s [1-4] [05]",
    ),
    ("cc-by", "creativecommons org", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", "creativecommons org", "creativecommons org licenses by sa [1-4] [05]"),
    ("cc-by-nd", "creativecommons org", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-nc", "creativecommons org", "creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nc-sa", "creativecommons org", "creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", "creativecommons org", "creativecommons org licenses by nc nd [1-4] [05]"),
    ("cc0", "creativecommons org", "creativecommons org publicdomain zero 1 0"),
)

#: Everything but ASCII letters and digits and what lies beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PLACE = "array<struct<start:int,end:int,rank:int,label:string,score:double>>"


def signature_rules() -> list[tuple[str, list[tuple[int, str, str, float]]]]:
    """Keywords, each with its rules (rank, label, regular expression, score)."""
    notices = [(key, [(0, label, text, 1.0)]) for label, key, text in NOTICES]
    names = [
        (keys, [(i, label, way.format(name=name), score) for i, (way, score) in enumerate(REFERENCES, 1)])
        for label, keys, name in NAMES
    ]
    return notices + names


def _rule_table() -> Column:
    rule = lambda r: F.struct(*[F.lit(v).alias(n) for v, n in zip(r, ("rank", "label", "regex", "score"))])
    return F.array(
        *[
            F.struct(
                F.array(*[F.lit(k) for k in keys.split("|")]).alias("keys"),
                F.array(*[rule(r) for r in rules]).alias("rules"),
            )
            for keys, rules in signature_rules()
        ]
    )


def as_words(text: Column) -> Column:
    """The text's words in lower case, with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), BETWEEN_WORDS, " ")


def _places(words: Column, rank: Column, label: Column, regex: Column, score: Column) -> Column:
    """Where a rule matches whole words."""
    whole = F.concat(F.lit("(?<= )(?:"), regex, F.lit(")(?= )"))
    place = lambda end, match: F.struct(
        (end - F.length(match)).alias("start"),
        end.alias("end"),
        rank.alias("rank"),
        label.alias("label"),
        score.alias("score"),
    )
    matches = F.regexp_extract_all(words, whole, F.lit(0))
    return F.when(
        F.size(matches) > 0,
        F.zip_with(ends(F.split(words, whole, -1), matches), matches, place),
    ).otherwise(F.array().cast(PLACE))


def _by_start(places: Column) -> Column:
    """Places by start, the longest first: a place then stands after all that cover it."""
    return F.array_sort(
        F.transform(places, lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("back"), p.alias("place")))
    )


def _extent(place: Column) -> Column:
    """A number that is greater for a later end and, at the same end, for an earlier start."""
    return place["end"].cast("long") * (1 << 32) - place["start"]


def _reach(ordered: Column) -> Column:
    """For each rank, the greatest extent up to each place among places of that or a higher rank."""
    of_rank = lambda r: F.transform(ordered, lambda o: F.when(o["place"]["rank"] <= r, _extent(o["place"])))
    return F.array(*[running(of_rank(r), F.size(ordered), F.greatest) for r in range(len(REFERENCES) + 1)])


def _not_covered(ordered: Column, reach: Column) -> Column:
    """Places that lie in no longer place of the same or a higher rank."""
    stays = lambda r: lambda o, i: F.get(F.get(r, o["place"]["rank"]), i) <= _extent(o["place"])
    # A lambda's argument is computed once; a column named inside the filter might be for every place.
    kept = F.flatten(F.transform(F.array(reach), lambda r: F.filter(ordered, stays(r))))
    return F.array_sort(F.transform(kept, lambda o: o["place"]))


def detect_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``words`` (see ``as_words``), ``phrases`` and ``detections``.

    ``phrases`` are the places of ``PHRASES``, ``detections`` those of the rules after suppression,
    both as character places in ``words``. A NULL or empty text has none; repeated rows are
    scanned one by one and other columns are ignored.
    """
    words = F.col("words")
    phrases = [_places(words, F.lit(0), F.lit(label), F.lit(phrase), F.lit(1.0)) for phrase, label in PHRASES.items()]
    active = F.filter(_rule_table(), lambda g: F.exists(g["keys"], lambda k: F.contains(words, k)))
    found = F.transform(
        F.flatten(F.transform(active, lambda g: g["rules"])),
        lambda r: _places(words, r["rank"], r["label"], r["regex"], r["score"]),
    )
    return (
        docs.select(key, as_words(F.col(text)).alias("words"))
        .withColumn("phrases", F.array_sort(F.concat(*phrases)))
        .withColumn("all_found", _by_start(F.flatten(found)))
        .withColumn("reach", _reach(F.col("all_found")))
        .withColumn("detections", _not_covered(F.col("all_found"), F.col("reach")))
        .drop("all_found", "reach")
    )


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document, with the word places of the counted phrases."""
    found = detect_licenses(read_table(spark, folder, "documents"))
    labels = lambda places: F.transform(places, lambda p: p["label"])
    spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    word = lambda place: (spaces(F.substring("words", F.lit(1), place["start"])) - 1).cast("long")
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id",
        F.greatest(spaces(F.col("words")) - 1, F.lit(0)).cast("long").alias("n_words"),
        F.size("phrases").cast("long").alias("n_base"),
        word(F.get("phrases", F.lit(0))).alias("first_word"),
        word(F.get("phrases", F.size("phrases") - 1)).alias("last_word"),
        joined(labels(F.col("phrases"))).alias("base_labels"),
        joined(F.concat(labels(F.col("phrases")), labels(F.col("detections")))).alias("labels"),
        F.greatest(
            F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.lit(0.0)),
            F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)),
        ).alias("score"),
    )
