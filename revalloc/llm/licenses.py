"""Find licence wording in texts by diagonal voting.

Every two neighbouring words of a text are joined by hash with the places where a
template has them too. A pair at place p of the text and place t of the template votes
for the diagonal p - t: the place where the template would begin. A template quoted
word for word gathers all its votes on one diagonal, and one with words added or left
out on a few close ones, which are merged. What remains is verified: how many of the
template's word pairs stand there, compared as text.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revalloc.session import materialize

# Words hold letters, digits and whatever is beyond ASCII.
SEPARATORS = "".join(c for c in map(chr, range(128)) if c not in string.ascii_letters + string.digits)
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """Wording to look for, of two words at least.

    ``share`` of its word pairs must be found, on diagonals at most ``slack`` apart.
    A ``phrase`` must stand word for word.
    """

    label: str
    text: str
    phrase: bool = False
    share: float = 0.75
    slack: int = 4


def phrase(label: str, text: str) -> Template:
    return Template(label, text, True, 1.0, 0)


PHRASES = (
    phrase("mit", "MIT License"),
    phrase("apache", "Apache License"),
    phrase("gpl", "General Public License"),
)

# The notices by which widely used licences are granted in files and pages.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
             "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Template("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
             "compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
             "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
             "later version."),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
             "the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc", "Licensed under CC BY 4.0", True, 1.0, 0),
    Template("cc-sa", "Licensed under CC BY-SA 4.0", True, 1.0, 0),
    Template("cc-nc", "Licensed under CC BY-NC 4.0", True, 1.0, 0),
)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SEPARATORS))
    return F.when(inner != "", F.split(inner, BETWEEN_WORDS)).otherwise(F.array().cast("array<string>"))


def lower_words(text: str) -> Column:
    """The words of a text column with A to Z, and nothing else, lower-cased."""
    return words_of(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_pairs(texts: DataFrame, place: str) -> DataFrame:
    """One row per word of ``words`` with its ``place``, itself, the ``next`` one and the ``hash`` of both."""
    pairs = texts.select("*", F.posexplode_outer("words").alias(place, "word")).withColumn("next", F.get("words", F.col(place) + 1))
    return pairs.withColumn("hash", F.xxhash64("word", "next"))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Per document: doc_id, n_words, ``spans`` and ``score``.

    ``spans`` lists where templates stand, as (start, end, template, label, phrase, share):
    places are words from 0, ``end`` is exclusive, and ``template`` is the place in
    ``templates``. ``score`` is the largest share of a template's word pairs found
    anywhere, 0 without any. Null and empty texts have no words and no spans. Repeated
    rows each come with the same result.
    """
    spark = docs.sparkSession
    # Read back, the templates have a known size, by which Spark decides whether to broadcast them.
    known = materialize(word_pairs(
        spark.createDataFrame([(i, *t) for i, t in enumerate(templates)],
                              "template int, label string, text string, phrase boolean, least double, slack int")
        .withColumn("words", lower_words("text")).withColumn("length", F.size("words")), "at"
    ).where("next is not null").select(
        "template", "label", "phrase", "least", "slack", "length", "at", F.col("word").alias("one"), F.col("next").alias("two"), "hash"))
    # Two rows with one doc_id are told apart by their texts.
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), lower_words("text").alias("words"))
    document = ["doc_id", "digest"]
    template = [*document, "template", "label", "phrase", "least", "slack", "length"]
    same = (F.col("word") == F.col("one")) & (F.col("next") == F.col("two"))
    diagonals = (
        word_pairs(texts, "place").join(known, "hash").withColumn("diagonal", F.col("place") - F.col("at"))
        .groupBy(*template, "diagonal").agg(F.collect_set(F.when(same, F.col("at"))).alias("met"))
    )
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(along))
    start = F.col("diagonal") + F.col("at")
    spans = (
        merged.withColumn("at", F.explode("met")).groupBy(*template, "run")
        .agg((F.count_distinct("at") / (F.first("length") - 1)).alias("share"), F.min(start).alias("start"), (F.max(start) + 2).alias("end"))
    )
    there = F.when(F.col("share") >= F.col("least"), F.struct("start", "end", "template", "label", "phrase", "share"))
    found = spans.groupBy(*document).agg(F.array_sort(F.collect_list(there)).alias("spans"), F.max("share").alias("score"))
    other = found.select(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest"), "spans", "score")
    sized = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast(found.schema["spans"].dataType)
    return sized.join(other, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("digest") == F.col("_digest")), "left").select(
        "doc_id", "n_words", F.coalesce("spans", none).alias("spans"), F.coalesce("score", F.lit(0.0)).alias("score"))
