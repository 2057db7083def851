"""License notices found by an exact set-similarity join with license templates.

A text block matches a template when it holds at least `containment` of the template's
distinct words. Around each of a template's rare words lies a block of as many words to
both sides as the template has, so a notice may be wrapped at any width. Words are ordered
by how many documents of the whole collection hold them, rarest first. A matching block
must share one of the template's first words in that order (prefix filter), be long enough
(length filter), and hold enough words that come later in that order than the shared one
(positional filter); only such pairs are verified. Plain license names are located word by word besides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import bind, lower_ascii, matches, whole_text

# Runs of letters and digits; every character beyond ASCII belongs to a word.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names that count wherever their words stand in a row, with their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening sentences of common licenses and usual one-line notices, with their labels.
TEMPLATES = (
    ("mit-notice", "released under the mit license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                 "and associated documentation files to deal in the software without restriction"),
    ("apache-notice", "licensed under the apache license version 2 0"),
    ("apache-text", "you may not use this file except in compliance with the license"),
    ("gpl-notice", "this work is licensed under the gnu general public license version 3"),
    ("gpl-text", "this program is free software you can redistribute it and or modify it under the terms of "
                 "the gnu general public license"),
    ("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("creative-commons", "licensed under cc by 4 0"),
    ("mpl-notice", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def name_places(words: Column, names: dict[str, str]) -> Column:
    """A struct (at, label) for each place where the words of a name stand in a row."""
    def places(name: str, label: str) -> Column:
        first, *rest = name.split()
        starts = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
        held = F.filter(starts, lambda i: F.array_join(F.slice(words, i + 2, len(rest)), " ") == " ".join(rest))
        return F.transform(held, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))

    return F.concat(*[places(name, label) for name, label in names.items()])


def template_matches(texts: DataFrame, frequencies: dict[str, int], templates=TEMPLATES,
                     containment: float = 0.8) -> DataFrame:
    """Blocks of `texts` (id, text) that hold enough of a template: id, label, containment.

    A matching run of words no longer than the template holds one of the template's first
    words in order of frequency, so it lies in the block around that word.
    """
    def rank(word: str) -> tuple[int, str]:
        return frequencies.get(word, 0), word

    vocabulary = sorted({w for _, template in templates for w in template.split()}, key=rank)
    rows, leads = [], set()
    for label, template in templates:
        ordered = sorted(set(template.split()), key=rank)
        needed = math.ceil(containment * len(ordered) - 1e-9)
        for word in ordered[: len(ordered) - needed + 1]:
            later = vocabulary[vocabulary.index(word) + 1:]
            rows.append((word, later, label, ordered, needed, len(template.split())))
            leads.add(word)
    # The templates are a fixed list, so this side of the join is small whatever the input.
    prefixes = F.broadcast(texts.sparkSession.createDataFrame(
        rows, "lead string, later array<string>, label string, template array<string>, needed int, reach int"))
    screen = "(^|(?<=[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]))(" + "|".join(sorted(leads)) + \
        ")($|[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F])"
    longest = max((len(template.split()) for _, template in templates), default=0)

    def surroundings(words: Column) -> Column:
        """Each lead word with the words before it, and with itself and those behind it."""
        places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(sorted(leads)), i)), lambda i: i.isNotNull())
        return F.transform(places, lambda i: F.struct(
            words[i].alias("lead"), F.slice(words, F.greatest(i - longest, F.lit(0)) + 1, F.least(i, F.lit(longest)))
            .alias("before"), F.slice(words, i + 1, longest + 1).alias("behind")))

    pairs = texts.where(F.col("text").rlike(screen)) \
        .select("id", F.explode(bind(matches(F.col("text"), WORD), surroundings)).alias("near")) \
        .select("id", "near.*").join(prefixes, "lead") \
        .withColumn("words", F.array_distinct(F.concat(
            F.slice("before", F.greatest(F.size("before") - F.col("reach"), F.lit(0)) + 1, F.col("reach")),
            F.slice("behind", F.lit(1), F.col("reach") + 1)))) \
        .where(F.size("words") >= F.col("needed")) \
        .where(F.size(F.array_intersect("words", "later")) >= F.col("needed") - 1)
    shared = F.size(F.array_intersect("words", "template"))
    return pairs.where(shared >= F.col("needed")) \
        .select("id", "label", (shared / F.size("template")).alias("containment"))


def document_frequencies(texts: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """How many of all documents hold each word of a fixed vocabulary."""
    known = F.array(*[F.lit(w) for w in sorted(vocabulary)])
    counts = texts.select(F.explode(F.array_intersect(matches(F.col("text"), WORD), known)).alias("word")) \
        .groupBy("word").agg(F.count("*").alias("n"))
    return {row["word"]: row["n"] for row in counts.collect()}


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", names: dict[str, str] = NAMES,
                 templates=TEMPLATES, containment: float = 0.8) -> DataFrame:
    """One row per input row: word count, places of license names, labels and a score.

    The score is the largest containment of a template in one block, 1 where a license name
    stands. A null text counts as empty: no words, no labels, score 0. Rows that share an
    id share the labels of their template matches. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(whole_text(text_col)).alias("text"))
    named = F.when(F.col("text").rlike("|".join(sorted({n.split()[-1] for n in names}))),
                   bind(matches(F.col("text"), WORD), lambda w: name_places(w, names))) \
        .otherwise(F.array().cast("array<struct<at:bigint,label:string>>"))
    places = texts.select("id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
                          named.alias("places"))
    vocabulary = {w for _, template in templates for w in template.split()}
    found = template_matches(texts, document_frequencies(texts, vocabulary), templates, containment) \
        .groupBy("id").agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    names_found = F.transform("places", lambda p: p["label"])
    first_last = [f(F.transform("places", lambda p: p["at"])) for f in (F.array_min, F.array_max)]
    return places.join(found.withColumnRenamed("id", "found_id"), F.col("id").eqNullSafe(F.col("found_id")), "left") \
        .select(F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
                first_last[0].alias("first_word"), first_last[1].alias("last_word"),
                joined(names_found).alias("base_labels"),
                joined(F.concat(names_found, F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
                F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
