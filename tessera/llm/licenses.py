"""License notices in documents.

Two things are found in every text: fixed phrases, wherever their words stand
one after the other, and passages that hold most words of a known notice,
however its lines are broken.  The second is an exact set-similarity join over
blocks: overlapping runs of words, so long that every passage lies whole in one.
The words of each notice are ordered from rare to frequent over the whole
corpus.  A block that holds enough of a notice must hold one of its first,
rarest words, have as many words as are needed, and still be able to reach
that number after the rarest word they share; only in blocks that pass these
filters are passages compared.  All steps are built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are of ASCII letters, digits and anything beyond ASCII.  What stands between them
# has its own class, as Java matches runs of a negated class several times slower.
_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Notice(NamedTuple):
    """A wording that puts a text under the license ``label`` (SPDX identifiers,
    or ``-text`` for words that a family of licenses shares).  One of the
    phrases ``telling`` it from other licenses must stand word for word."""

    label: str
    text: str
    telling: tuple[str, ...]


def _gnu(label: str, kind: str, version: str) -> list[Notice]:
    name = f"gnu {kind} public license"
    by = "as published by the free software foundation"
    between = (" version ", " v", " v ", " ", " either version ", f" {by} version ", f" {by} either version ")
    telling = (*(f"{name}{x}{version}" for x in between), f"version {version} of the {name}")
    header = f"this program is free software you can redistribute it and or modify it under the terms of the {name} {by}"
    return [Notice(label, f"licensed under the {name}", telling), Notice(label, header, telling)]


def _creative_commons(terms: str, name: str, version: int) -> list[Notice]:
    label, short, long = f"cc-{terms.replace(' ', '-')}-{version}.0", f"cc {terms} {version} 0", f"creative commons {name}"
    return [
        Notice(label, f"licensed under {short}", (short,)),
        Notice(label, f"licensed under a {long} license", (f"{long} {version} 0",)),
    ]


NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Notice("apache-2.0", "licensed under the apache license 2 0", ("apache license 2 0",)),
    Notice("apache-1.1", "the apache software license version 1 1", ("apache software license version 1 1",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice(
        "mit",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge"
        " publish distribute sublicense and or sell copies of the software",
        ("publish distribute sublicense and or sell copies of the software",),
    ),
    Notice(
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        ("any person obtaining a copy of this software",),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("with or without fee is hereby granted provided that",),
    ),
    Notice(
        "bsd-text",
        "redistribution and use in source and binary forms with or without modification are permitted",
        ("use in source and binary forms",),
    ),
    Notice(
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ("mozilla public license v 2 0", "mozilla public license version 2 0"),
    ),
    Notice(
        "mpl-1.1",
        "the contents of this file are subject to the mozilla public license version 1 1",
        ("mozilla public license version 1 1",),
    ),
    Notice(
        "epl-2.0",
        "made available under the terms of the eclipse public license",
        ("eclipse public license 2 0", "eclipse public license v 2 0", "eclipse public license v2 0"),
    ),
    Notice(
        "cc0-1.0",
        "to the extent possible under law has waived all copyright and related or neighboring rights to",
        ("waived all copyright and related or neighboring rights",),
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software released into the public domain",),
    ),
    *_gnu("gpl-2.0", "general", "2"),
    *_gnu("gpl-3.0", "general", "3"),
    *_gnu("lgpl-2.0", "library general", "2"),
    *_gnu("lgpl-2.1", "lesser general", "2 1"),
    *_gnu("lgpl-3.0", "lesser general", "3"),
    *_gnu("agpl-3.0", "affero general", "3"),
    *(
        notice
        for version, fixed in ((3, "noderivs"), (4, "noderivatives"))
        for terms, name in (
            ("by", "attribution"),
            ("by sa", "attribution sharealike"),
            ("by nd", f"attribution {fixed}"),
            ("by nc", "attribution noncommercial"),
            ("by nc sa", "attribution noncommercial sharealike"),
            ("by nc nd", f"attribution noncommercial {fixed}"),
        )
        for notice in _creative_commons(terms, name, version)
    ),
)


def _texts(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _phrase_pattern(phrases: Sequence[str]) -> str:
    """A pattern for the phrases as whole words with anything but word
    characters between them; its case folding touches only A-Z."""
    joined = "|".join(rf"[{_GAP}]+".join(p.split()) for p in phrases)
    return rf"(?i)(?<![{_WORD}])(?:{joined})(?![{_WORD}])"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(rf"[{_WORD}]+")).cast("long")


def find_phrases(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Where the phrases stand in each text: ``n_words``, ``n_base`` (all
    places), ``first_word`` and ``last_word`` (number of the word at which
    the first and the last one starts, from 0; else null), ``base_labels``
    (array)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    anywhere = _phrase_pattern(list(phrases))
    folded = F.lower(text)
    likely = F.lit(False)
    for phrase in phrases:
        likely = likely | folded.contains(max(phrase.split(), key=len))
    if_any = lambda value: F.when(F.col("n_base") > 0, value)
    group = anywhere.removeprefix("(?i)")
    labels = F.array_compact(F.array(*[F.when(F.col("text").rlike(_phrase_pattern([p])), F.lit(v)) for p, v in phrases.items()]))
    counted = docs.select(
        "doc_id",
        text.alias("text"),
        _count_words(text).alias("n_words"),
        F.when(likely, F.regexp_count(text, F.lit(anywhere))).otherwise(0).cast("long").alias("n_base"),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "n_base",
        if_any(_count_words(F.regexp_extract("text", rf"(?is)\A(.*?){group}", 1))).alias("first_word"),
        if_any(_count_words(F.regexp_extract("text", rf"(?is)\A(.*){group}", 1))).alias("last_word"),
        F.coalesce(if_any(labels), _texts([])).alias("base_labels"),
    )


def _words(text: Column) -> Column:
    return F.split(F.lower(text), rf"[{_GAP}]+")


def passage_words(notice: Notice) -> int:
    """How many words in a row may hold a notice: twice its own, which leaves
    room for markup and names between them."""
    return 2 * len(notice.text.split())


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Every block of text with a passage of :func:`passage_words` that holds
    at least ``threshold`` of the words of a notice and a phrase telling it
    from others: ``doc_id``, ``block`` (its number, from 0), ``label`` and
    ``score`` (the largest share of the notice's words in such a passage).

    Blocks start every so many words as the longest passage has, and are
    twice as long; what lies where two overlap is found in both."""
    step = max(map(passage_words, notices), default=1)
    words = [set(notice.text.split()) for notice in notices]
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    listed = _texts(sorted(set().union(*words)))
    held = texts.select(F.explode(F.array_intersect(_words(F.col("text")), listed)).alias("word"))
    frequency = {r[0]: r[1] for r in held.groupBy("word").count().collect()}  # no more than the words of the notices
    order = sorted(frequency, key=lambda w: (frequency[w], w))
    rows = []
    for notice, own in zip(notices, words):
        need = math.ceil(threshold * len(own) - 1e-9)
        present = [w for w in order if w in own]
        telling = [f" {phrase} " for phrase in notice.telling]
        rest = (notice.label, present, need, len(own), passage_words(notice), telling)
        rows += [(w, i, *rest) for i, w in enumerate(present[: max(0, len(present) - need + 1)])]
    columns = "word string, place int, label string, notice array<string>, need int, size int, passage int, telling array<string>"
    rare = docs.sparkSession.createDataFrame(rows, columns)
    starts = _texts(sorted({r[0] for r in rows}))
    likely = texts.where(F.arrays_overlap(_words(F.col("text")), starts))
    spread = likely.select("doc_id", F.array_remove(_words(F.col("text")), "").alias("words"))
    last = F.greatest(F.floor((F.size("words") - 1) / step).cast("int") - 1, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i * step + 1, 2 * step))
    blocks = spread.select("doc_id", F.posexplode(runs).alias("block", "run"))
    known = blocks.select("doc_id", "block", "run", F.array_intersect(_texts(order), F.col("run")).alias("known"))
    met = known.select("*", F.posexplode("known").alias("at", "word")).join(F.broadcast(rare), "word")
    reachable = F.least(F.size("notice") - F.col("place"), F.size("known") - F.col("at"))
    passages = F.sequence(F.lit(1), F.greatest(F.size("run") - F.col("passage") + 1, F.lit(1)))
    told = lambda part: F.exists("telling", lambda phrase: F.concat(F.lit(" "), F.array_join(part, " "), F.lit(" ")).contains(phrase))
    passage = lambda start: F.slice("run", start, F.col("passage"))
    held = lambda start: F.when(told(passage(start)), F.size(F.array_intersect("notice", passage(start)))).otherwise(0)
    return (
        met.where((F.size("known") >= F.col("need")) & (reachable >= F.col("need")))
        .where((F.size(F.array_intersect("notice", "known")) >= F.col("need")) & told(F.col("run")))
        .withColumn("overlap", F.array_max(F.transform(passages, held)))
        .where("overlap >= need")
        .groupBy("doc_id", "block", "label")
        .agg(F.max(F.col("overlap") / F.col("size")).alias("score"))
    )


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """The license marks of every document: the columns of
    :func:`find_phrases`, ``labels`` (array, of phrases and notices) and
    ``score``, the best share of a notice's words found in a block, or 1 with
    a phrase.  Null counts as empty; one row per distinct ``doc_id`` and
    text."""
    found = find_notices(docs, notices).groupBy("doc_id").agg(F.collect_set("label").alias("noticed"), F.max("score").alias("best"))
    marks = find_phrases(docs, phrases).join(found, "doc_id", "left")
    labels = F.array_union("base_labels", F.coalesce("noticed", _texts([])))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
    return marks.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", labels.alias("labels"), score.alias("score")
    )
