"""Find license notices in texts with an exact set-similarity join.

Every notice is a set of words. Ordered from the rarest to the most frequent word of the
whole corpus, a block of text can only reach the containment threshold if it holds one of
the notice's first few words (prefix filter); it must also be long enough (length filter).
The rarest word that a block shares with the notice comes before all others they share, so
enough words that follow it in that order must stand around it (positional filter). Only
places that pass are compared in full.

A block is any run of as many words as the notice has. Phrases are notices that must
stand word for word; they are found by the same join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.columns import LOWER, UPPER, saved, text_of

#: Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
THRESHOLD = 0.9

#: (label, words) of phrases that count word for word.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: (label, words) of notices that count by containment.
NOTICES = (
    ("agpl-3.0", "gnu affero general public license version 3"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("gpl-2.0", "gnu general public license version 2"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)


def license_words(text: Column) -> Column:
    """The words of ``text`` in order, with A-Z in lower case; no words give an empty array."""
    spaced = F.btrim(F.regexp_replace(text, SEPARATORS, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(F.translate(spaced, UPPER, LOWER), " "))


def notice_prefixes(docs: DataFrame, phrases=PHRASES, notices=NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """The words whose presence makes a text block a candidate, one row per word and notice.

    ``later`` holds the word and those of the notice that are more frequent.
    Frequencies count every word of every document; only words of notices are kept.
    """
    spark = docs.sparkSession
    rows = [(i, label, words.split(), exact) for i, (label, words, exact) in enumerate(
        [(*p, True) for p in phrases] + [(*n, False) for n in notices])]
    table = spark.createDataFrame(rows, "notice int, label string, words array<string>, exact boolean")
    wanted = sorted({w for r in rows for w in r[2]})
    found = docs.select(F.explode(F.filter(license_words(text_of()), lambda w: w.isin(*wanted))).alias("word"))
    counts = saved(found.groupBy("word").count(), "notice_words")
    tokens = table.select("*", F.size(F.array_distinct("words")).alias("n"), F.explode(F.array_distinct("words")).alias("word"))
    order = W.partitionBy("notice").orderBy(F.coalesce("count", F.lit(0)), "word")
    rank, later = F.row_number().over(order), F.collect_list("word").over(order.rowsBetween(0, W.unboundedFollowing))
    need = F.when(F.col("exact"), F.col("n")).otherwise(F.ceil(F.col("n") * threshold)).cast("int")
    ranked = tokens.join(counts, "word", "left").withColumn("rank", rank).withColumn("later", later).withColumn("need", need)
    return ranked.filter(F.col("n") - F.col("rank") + 1 >= F.col("need")).select(
        "notice", "label", "words", "exact", "n", "need", "word", "later", (F.array_position("words", F.col("word")) - 1).cast("int").alias("at"))


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """License labels of every document.

    Returns per row of ``docs``: ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and ``last_word``
    (places of the phrases: how many, and the first and last word index at which one starts);
    ``base_labels`` and ``labels`` (of phrases; of phrases and notices; distinct, sorted,
    comma-joined); ``score`` (the best containment, 1 for a phrase, 0 without a match).

    A null text has no words. Null ids are allowed, equal rows get equal results, an empty table
    gives an empty table, and other columns are ignored.
    """
    prefixes = saved(notice_prefixes(docs, phrases, notices, threshold), "notice_prefixes")
    # Bounded by the notices, not by the data.
    rare = sorted({r.word for r in prefixes.select("word").distinct().collect()})
    reach = max(len(words.split()) for _, words in (*phrases, *notices))

    words = docs.select("doc_id", F.xxhash64("text").alias("digest"), license_words(text_of()).alias("all"))
    places = F.filter(F.transform("all", lambda w, i: F.when(w.isin(*rare), i)), lambda i: i.isNotNull())
    around = F.transform(places, lambda i: F.struct(
        i.alias("at"), F.greatest(i - reach, F.lit(0)).alias("from"),
        F.slice("all", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1).alias("near")))
    scanned = saved(words.select("doc_id", "digest", F.size("all").cast("long").alias("n_words"), around.alias("places")), "license_places")

    seen = (scanned.filter(F.size("places") > 0).select("doc_id", "digest", F.explode("places").alias("p"))
            .select("doc_id", "digest", F.col("p.at").alias("pos"), F.col("p.from").alias("from"), F.col("p.near").alias("near"))
            .withColumn("word", F.get("near", F.col("pos") - F.col("from"))))
    pairs = seen.join(prefixes, "word").filter(F.size("near") >= F.col("need"))
    pairs = pairs.filter(F.size(F.array_intersect("later", "near")) >= F.col("need"))
    length = F.size("words")
    # Word for word: the phrase can only start where its rarest word puts it.
    start = F.col("pos") - F.col("at") - F.col("from")
    stands = (start >= 0) & (F.slice("near", F.greatest(start, F.lit(0)) + 1, length) == F.col("words"))
    # By containment: the best run of words around the place that matched.
    offset = F.col("pos") - F.col("from")
    best = F.array_max(F.transform(
        F.sequence(F.greatest(offset - length + 1, F.lit(0)), offset),
        lambda o: F.size(F.array_intersect(F.col("words"), F.slice("near", o + 1, length)))))
    matched = F.when(F.col("exact"), F.when(stands, F.col("n")).otherwise(0)).otherwise(best)
    hits = pairs.withColumn("matched", matched).filter(F.col("matched") >= F.col("need"))
    place = F.when(F.col("exact"), F.col("pos") - F.col("at")).cast("long")
    found = hits.groupBy("doc_id", "digest").agg(
        F.count_distinct("notice", place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max(F.col("matched") / F.col("n")).alias("score"))
    same = F.col("docs.doc_id").eqNullSafe(F.col("hits.doc_id")) & (F.col("docs.digest") == F.col("hits.digest"))
    return scanned.select("doc_id", "digest", "n_words").alias("docs").join(found.alias("hits"), same, "left").select(
        "docs.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
