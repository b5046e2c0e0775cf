"""License notices: phrases by exact match, templates by an exact set-similarity join.

A text block matches a template if it holds at least ``THRESHOLD`` of the template's distinct words, among them
those that name the license, and none that name another. A block may cross line breaks. It is as long as the
template would be if only ``THRESHOLD`` of its words were the template's, so words scattered over a long
sentence don't count.

Template words are ordered by how many documents hold them, rarest first. A block with enough words in common
must hold one of a template's first few, its prefix, and must begin and end within the length. Where its first
common word stands in the order limits how many can follow. Only blocks that pass are compared in full.
Templates are few and short, so they travel with the plan as literals and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.llm.text import ascii_lower, free_name

#: Phrases and the labels they stand for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Words that name further terms of a Creative Commons license.
_TERMS = "noncommercial sharealike noderivatives noderivs nc sa nd"
#: Notices in normalised words, their labels, the words that a match can't lack, and those that it can't have.
TEMPLATES = (
    ("licensed under the apache license version 2 0", "apache-2.0", "apache 2", ""),
    ("you may not use this file except in compliance with the license", "apache-2.0", "except compliance license", ""),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0", "gnu 3", ""),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl", "gnu license", ""),
    ("released under the mit license", "mit", "mit license", ""),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit",
     "permission obtaining copy software", ""),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0", "cc by nc 4", "sa nd"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by-4.0", "commons attribution 4", _TERMS),
    ("this work is licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc-4.0",
     "commons attribution noncommercial 4", "sharealike noderivatives noderivs"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", "redistribution binary forms", ""),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0", "mozilla 2", ""),
)
THRESHOLD = 0.8
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased, joined by single spaces; ASCII marks part words."""
    return F.trim(F.regexp_replace(ascii_lower(text), _GAPS, " "))


def _spaces(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(words: Column, phrase: str) -> Column:
    """``places``, ``first`` and ``last`` (word numbers) of ``phrase``; null where it doesn't occur."""
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    parts = F.split(padded, f" (?={phrase} )", -1)  # what follows the last cut has a space per word
    return F.when(F.contains(padded, F.lit(f" {phrase} ")), F.struct(
        (F.size(parts) - 1).cast("long").alias("places"), _spaces(F.get(parts, F.lit(0))).cast("long").alias("first"),
        (_spaces(padded) - 1 - _spaces(F.element_at(parts, -1))).cast("long").alias("last")))


def _literal(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def word_order(docs: DataFrame, templates: Sequence[tuple[str, str, str, str]], words_col: str) -> list[str]:
    """The templates' words by the number of documents that hold them, rarest first.

    Each text is split once; only one number per template word reaches the driver.
    """
    vocabulary = sorted({w for text, *_ in templates for w in text.split()})
    held = docs.select(F.explode(F.array_intersect(_literal(vocabulary), F.split(words_col, " "))).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _template_matches(words: Column, order: Sequence[str], templates: Sequence[tuple[str, str, str, str]],
                      threshold: float) -> tuple[Column, list[str]]:
    """``label`` and ``share`` of each template that a block of a text's ``words`` matches, and the words of all prefixes.

    Only words that some template knows are kept, with their places. A block starts at one of them.
    """
    rank = {w: k for k, w in enumerate(order)}
    vocabulary = sorted({w for text, _, _, bad in templates for w in f"{text} {bad}".split()})
    known = F.filter(F.transform(F.split(words, " "), lambda w, k: F.struct(w.alias("word"), k.alias("at"))),
                     lambda x: x["word"].isin(vocabulary))
    first: set[str] = set()

    def match(known: Column, text: str, label: str, names: str, others: str) -> Column:
        own = sorted(set(text.split()), key=rank.__getitem__)
        need, span = math.ceil(threshold * len(own) - 1e-9), math.ceil(len(text.split()) / threshold - 1e-9)
        prefix = own[:len(own) - need + 1]
        first.update(prefix)

        def common(x: Column, k: Column) -> Column:
            """How many template words the block from word x on has, or null if the filters rule it out."""
            block = F.transform(F.filter(F.slice(known, k + 1, F.lit(span)), lambda y: y["at"] < x["at"] + span), lambda y: y["word"])
            shared = F.array_intersect(_literal(own), block)  # in the global order
            wrong = F.size(F.array_except(_literal(names.split()), block)) > 0
            if others:
                wrong = wrong | F.arrays_overlap(_literal(others.split()), block)
            return F.when(x["word"].isin(own) & (F.get(known, k + (need - 1))["at"] < x["at"] + span), F.get(F.transform(F.array(shared), lambda s: F.when(
                (F.array_position(_literal(own), F.get(s, F.lit(0))) <= len(prefix)) & (F.size(s) >= need) & ~wrong, F.size(s))), F.lit(0)))

        every = F.transform(known, lambda x: x["word"])
        possible = F.arrays_overlap(every, _literal(prefix)) & (F.size(F.array_except(_literal(names.split()), every)) == 0)
        return F.transform(F.filter(F.array(F.when(possible, F.array_max(F.transform(known, common)))), lambda n: n.isNotNull()),
                           lambda n: F.struct(F.lit(label).alias("label"), (n / len(own)).alias("share")))

    # As the element of an array, the known words are found once and not for every use.
    found = F.flatten(F.flatten(F.transform(F.array(known), lambda known: F.array(*(match(known, *t) for t in templates)))))
    return found, sorted(first, key=rank.__getitem__)


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
                  templates: Sequence[tuple[str, str, str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with the licenses that each text names, and the names of the added columns.

    Added are ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, else null), ``base_labels`` and ``labels`` (sorted, distinct; the latter
    with those of templates) and ``score`` (the largest share of a template that a block holds,
    1 for a phrase, else 0). A null text counts as empty and has no labels.
    """
    new = {n: free_name(docs, n) for n in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
                                           "words", "places", "matches")}
    words, places, matches = (F.col(new[n]) for n in ("words", "places", "matches"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    spread = docs.withColumn(new["words"], normalised(text))
    order = word_order(spread, templates, new["words"])
    found, first = _template_matches(words, order, templates, threshold)
    nothing = F.array().cast("array<struct<label:string,share:double>>")
    held = F.concat(F.lit(" "), words, F.lit(" ")).rlike(f" (?:{'|'.join(first)}) ")
    spread = spread.withColumn(new["places"], F.filter(F.array(*(
        F.when(_phrase_places(words, p).isNotNull(), F.struct(F.lit(label).alias("label"), _phrase_places(words, p).alias("at")))
        for p, label in phrases.items())), lambda p: p.isNotNull()).cast(
            "array<struct<label:string,at:struct<places:long,first:long,last:long>>>")).withColumn(new["matches"], F.when(held, found).otherwise(nothing))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = F.transform(places, lambda p: p["label"])
    add = {
        "n_words": F.when(words == "", F.lit(0)).otherwise(_spaces(words) + 1).cast("long"),
        "n_base": F.aggregate(places, F.lit(0).cast("long"), lambda n, p: n + p["at"]["places"]),
        "first_word": F.array_min(F.transform(places, lambda p: p["at"]["first"])),
        "last_word": F.array_max(F.transform(places, lambda p: p["at"]["last"])),
        "base_labels": joined(base),
        "labels": joined(F.concat(base, F.transform(matches, lambda m: m["label"]))),
        "score": F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform(matches, lambda m: m["share"])), F.lit(0.0))),
    }
    return (spread.select(*docs.columns, *(column.alias(new[n]) for n, column in add.items())), {n: new[n] for n in add})
