"""Find licence notices in documents by diagonal voting.

Every pair of neighbouring words in a text is looked up, by its hash, among
the word pairs of the notices. A hit votes for the diagonal on which the
notice would lie: the text position less the position in the notice. Votes
are added up per diagonal, diagonals a few words apart are merged, since a
word more or less in the text shifts the rest of a notice, and a merged span
stands if it holds enough of the notice's word pairs. Phrases that count only
word for word need all their pairs on one diagonal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from feedhouse.llm.rows import KEY, attach, keyed

# Runs of ASCII letters and digits and of any character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A label and the words that stand for it. ``exact`` ones count at every
    place where precisely these words follow each other."""

    label: str
    words: str
    exact: bool = False


PHRASES = [
    Notice("cc-by", "cc by", exact=True),
    Notice("gpl", "general public license", exact=True),
    Notice("reserved", "all rights reserved", exact=True),
]

# Customary wording of common licences and their short forms. A licence counts as found
# by any of its sentences, so that excerpts and file headers are found as well.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0"),
    Notice("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    Notice("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    Notice("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    Notice("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    Notice("cc0", "has waived all copyright and related or neighboring rights to"),
    Notice("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    Notice("gnu-gpl", "licensed under the gnu general public license version"),
    Notice("gnu-gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"),
    Notice("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    Notice("mit", "released under the mit license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    Notice("mpl-2.0", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    Notice("ofl-1.1", "this font software is licensed under the sil open font license version 1 1"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    Notice("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software"),
]

LONGEST_NOTICE = 64


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased; letters beyond ASCII stay beyond it. Only the dotted
    capital I and the Kelvin sign have ASCII letters in their lower case."""
    return F.lower(F.replace(F.replace(text, F.lit("İ"), F.lit("ı")), F.lit("K"), F.lit("ĸ")))


def _notice_pairs(df: DataFrame, notices: list[Notice]) -> DataFrame:
    rows = []
    for i, notice in enumerate(notices):
        words = notice.words.split()
        if not 2 <= len(words) <= LONGEST_NOTICE:
            raise ValueError(f"a notice has 2 to {LONGEST_NOTICE} words: {notice.words!r}")
        rows += [(i, notice.label, notice.exact, len(words), at, a, b) for at, (a, b) in enumerate(zip(words, words[1:]))]
    schema = "notice int, label string, exact boolean, length int, at int, first string, second string"
    return df.sparkSession.createDataFrame(rows, schema).withColumn("pair_hash", F.xxhash64("first", "second"))


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    notices: list[Notice] | None = None,
    coverage: float = 0.8,
    slack: int = 2,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words`` and ``spans``, the
    notices found, each with its ``label``, ``exact``, ``start`` and ``end``
    (word numbers from 0; the end is the one after the last) and ``score``,
    the share of the notice's word pairs present, at least ``coverage``.

    Diagonals up to ``slack`` words apart are merged for notices that aren't
    exact. Null and empty texts have no words and no spans; repeated rows have
    the same spans each; other columns are left out. ``notices`` are held in
    memory by the caller, so the broadcast table of their word pairs is small.
    """
    pairs = _notice_pairs(docs, PHRASES + NOTICES if notices is None else notices)
    rows = keyed(docs, doc_id, text)
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0))
    split = rows.select(*KEY, words.alias("words")).where(F.size("words") > 1)
    neighbours = F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), F.size("words") - 1).alias("b"))
    hits = (
        split.select(*KEY, F.posexplode(neighbours).alias("place", "pair"))
        .select(*KEY, "place", F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))
        .where(F.col("b").isNotNull())
        .withColumn("pair_hash", F.xxhash64("a", "b"))
        .join(F.broadcast(pairs), "pair_hash")
        .where((F.col("a") == F.col("first")) & (F.col("b") == F.col("second")))
    )
    whole = [*KEY, "notice", "label", "exact", "length"]
    diagonals = hits.groupBy(*whole, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes"),
        F.min("place").alias("start"),
        (F.max("place") + 2).alias("end"),
    )
    along = Window.partitionBy(*KEY, "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(slack)
    spans = (
        diagonals.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(along))
        .groupBy(*whole, "span")
        .agg(F.bit_or("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("score", F.bit_count("votes") / (F.col("length") - 1))
        .where(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(coverage))
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "label", "exact", "score"))).alias("spans"))
    )
    counted = rows.select(*KEY, F.size(words).cast("long").alias("n_words"))
    none = F.array().cast(T.ArrayType(spans.schema["spans"].dataType.elementType))
    return attach(counted, spans).select(
        F.col("row_id").alias("doc_id"), "n_words", F.coalesce("spans", none).alias("spans")
    )
