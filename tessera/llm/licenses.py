"""License notices in documents by diagonal voting.

Every rolling word k-gram of every text is joined to the positions where license templates hold the
same k-gram. Each match votes for a diagonal, the text position minus the template position. A notice
copied word for word puts all its votes on one diagonal; small edits spread them over neighbouring
ones, which are merged. A span stands if enough of its template was found, with all words that tell
its license from similar ones. Where spans of several notices overlap, the best one stands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import SEPARATORS, alnum_words, ascii_lower
from tessera.tables import read_table, spread

GRAM = 3
#: Neighbouring diagonals this far apart are one span; at most this many words were added or lost.
DRIFT = 3


@dataclass(frozen=True)
class License:
    """A notice to find. ``exact`` ones must stand word for word, others to the share ``least``.

    ``deciding`` is a part of the text, of three words or more, that must stand word for word in any case.
    """

    label: str
    text: str
    deciding: tuple[str, ...] = ()
    exact: bool = False
    least: float = 0.6


# Phrases that name a license on their own.
PHRASES = (
    License("mit", "under the mit license", exact=True),
    License("apache-2", "apache license version 2", exact=True),
    License("cc-by-nc", "cc by nc", exact=True),
)
# Openings of common license texts and notices.
NOTICES = (
    License("gpl-3", "licensed under the GNU General Public License, version 3", ("License, version 3",)),
    License("gpl-2", "licensed under the GNU General Public License, version 2", ("License, version 2",)),
    *(License(f"gpl-{n}", "under the terms of the GNU General Public License as published by the Free Software "
                          f"Foundation, either version {n} of the License", ("GNU General Public", f"version {n} of")) for n in (2, 3)),
    *(License(f"gpl-{n}", f"under the terms of the GNU General Public License version {n} as published by the Free Software "
                          "Foundation", ("GNU General Public", f"License version {n}")) for n in (2, 3)),
    *(License("lgpl", f"under the terms of the GNU {kind} General Public License as published by the Free Software Foundation",
              (f"GNU {kind} General",)) for kind in ("Lesser", "Library")),
    License("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                   "associated documentation files"),
    License("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                   "is hereby granted"),
    License("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                   "provided that the following conditions are met"),
    License("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                        "License at http://www.apache.org/licenses/LICENSE-2.0"),
    License("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *(License(label, f"licensed under a Creative Commons Attribution-{terms} 4.0 International License", (f"Commons Attribution-{terms} 4",), least=0.5)
      for label, terms in (("cc-by-sa", "ShareAlike"), ("cc-by-nc", "NonCommercial"), ("cc-by-nd", "NoDerivatives"),
                           ("cc-by-nc-sa", "NonCommercial-ShareAlike"), ("cc-by-nc-nd", "NonCommercial-NoDerivatives"))),
    License("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike", ("Commons Attribution-ShareAlike",)),
    License("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("Commons Attribution 4",)),
    License("unlicense", "This is free and unencumbered software released into the public domain"),
)


def template_grams(spark: SparkSession, licenses) -> DataFrame:
    """Hash and position of every k-gram of every template (a few hundred rows)."""
    rows = []
    for number, x in enumerate(licenses):
        words = [w.decode() for w in alnum_words(x.text)]
        grams = len(words) - GRAM + 1
        needed = []
        for part in ([w.decode() for w in alnum_words(d)] for d in x.deciding):
            at = next(k for k in range(grams) if words[k:k + len(part)] == part)
            needed += range(at, at + len(part) - GRAM + 1)
        rows += [(number, k, words[k:k + GRAM], x.label, x.exact, grams, 1.0 if x.exact else x.least, needed) for k in range(grams)]
    made = spark.createDataFrame(rows, "template int, at int, words array<string>, label string, exact boolean, grams int, least double, needed array<int>")
    return made.withColumn("gram", F.xxhash64(*[F.col("words")[k] for k in range(GRAM)])).drop("words")


def find_licenses(docs: DataFrame, licenses=PHRASES + NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with n_words and ``spans``.

    A span has template number, label, exact, start word (from 0) and found share of the template.
    Templates need at least three words. Null and empty texts have no words and no spans. Rows that
    repeat both doc_id and text come out as often as they came in.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    words = F.filter(F.split(text, SEPARATORS), lambda w: w != "")
    grams = F.transform(F.sequence(F.lit(0), F.size("words") - GRAM),
                        lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(GRAM)]))
    # Place 0 holds no k-gram; it keeps every document in the result, with or without a match.
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words")).select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(0).cast("long")), F.when(
            F.size("words") >= GRAM, grams).otherwise(F.array().cast("array<bigint>")))).alias("place", "gram"))
    templates = template_grams(docs.sparkSession, licenses)
    keep = docs.sparkSession.range(1).select(
        F.lit(-1).alias("template"), F.lit(0).alias("at"), F.lit(None).cast("string").alias("label"), F.lit(True).alias("exact"),
        F.lit(1).alias("grams"), F.lit(1.0).alias("least"), F.array().cast("array<int>").alias("needed"), F.lit(0).cast("long").alias("gram"))
    hits = split.join(F.broadcast(templates.unionByName(keep)), "gram").where((F.col("template") < 0) == (F.col("place") == 0))
    doc = ["doc_id", "text_hash", "n_words"]
    about = ["template", "label", "exact", "grams", "least", "needed"]
    lines = hits.groupBy(*doc, *about, (F.col("place") - 1 - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("found"), F.count("*").alias("votes"))
    order = Window.partitionBy(*doc, "template").orderBy("diagonal")
    far = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(DRIFT)
    merged = (lines.withColumn("new", F.coalesce(far, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("new").over(order)).groupBy(*doc, *about, "span")
              .agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
                   F.min(F.col("diagonal") + F.array_min("found")).alias("start"), F.max("votes").alias("votes")))
    share = F.size("found") / F.col("grams")
    decided = F.size(F.array_except("needed", "found")) == 0
    # Sorted by these fields, better spans come first.
    span = F.when((F.col("template") >= 0) & (share >= F.col("least")) & decided, F.struct(
        (-share).alias("rank"), (-F.col("grams")).alias("size"), "template", "label", "exact",
        F.col("start").cast("long").alias("start"), share.alias("share")))
    return (merged.groupBy(*doc).agg(_best_spans(F.array_sort(F.collect_list(span))).alias("spans"),
                                     F.max(F.when(F.col("template") < 0, F.col("votes"))).alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc_id", "n_words", "spans"))


def _best_spans(ranked: Column) -> Column:
    """All exact spans, and the others that overlap no better one; by template and start."""
    end = lambda s: s["start"] - s["size"] + GRAM - 1
    overlap = lambda s, t: ~s["exact"] & ~t["exact"] & (s["start"] < end(t)) & (t["start"] < end(s))
    kept = F.aggregate(ranked, F.filter(ranked, lambda s: F.lit(False)), lambda kept, s: F.when(
        F.exists(kept, lambda t: overlap(s, t)), kept).otherwise(F.concat(kept, F.array(s))))
    return F.array_sort(F.transform(kept, lambda s: F.struct(*[s[f].alias(f) for f in ("template", "label", "exact", "start", "share")])))


def run_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the number and reach of the exact phrases."""
    found = find_licenses(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["start"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
