"""Licence notices in texts, found by votes of matching word sequences for a common offset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polyscan.llm.common import stored

# Short phrases that count only word by word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices that count if most of their word sequences are found in order.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "released under the mit license": "mit",
    "spdx license identifier": "spdx",
}
# Words of the notices that name the licence; without them, a similar text is about something else.
NAMES = {
    "licensed under the apache license version 2 0": "apache license",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "permission is hereby granted free of charge",
    "redistribution and use in source and binary forms with or without modification are permitted": "redistribution and use in source and binary forms",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gnu",
    "subject to the terms of the mozilla public license": "mozilla public license",
    "licensed under a creative commons attribution": "creative commons attribution",
    "released under the mit license": "mit license",
    "spdx license identifier": "spdx license identifier",
}
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Matching:
    """Sizes and limits of the search."""

    phrase_gram: int = 2
    notice_gram: int = 3
    nearby: int = 3  # offsets this close are one place with words added or left out
    least_share: float = 0.7  # of a notice's word sequences


def words_of(text: str) -> str:
    """SQL for the words of a text: small letters, digits and characters beyond ASCII."""
    return f"array_remove(split(translate({text}, '{CAPITALS}', '{SMALL}'), '[^a-z0-9\\\\x{{80}}-\\\\x{{10FFFF}}]+'), '')"


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str], by: Matching) -> DataFrame:
    """Word sequences of all phrases and notices: gram, template, place, n_grams, label and exact."""
    rows = [(t, label, True, by.phrase_gram) for t, label in phrases.items()]
    rows += [(t, label, False, by.notice_gram) for t, label in notices.items()]
    frame = spark.createDataFrame(rows, "template STRING, label STRING, exact BOOLEAN, k INT")
    frame = frame.withColumn("words", F.split("template", " ")).withColumn("n_grams", F.size("words") - F.col("k") + 1)
    places = frame.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("n_grams") - 1)))
    pair = F.xxhash64(F.get("words", F.col("place")), F.get("words", F.col("place") + 1))
    triple = F.xxhash64(*(F.get("words", F.col("place") + i) for i in range(3)))
    return places.select("template", "label", "exact", "n_grams", "place", F.when(F.col("k") == 2, pair).otherwise(triple).alias("gram"))


def licence_places(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, by: Matching = Matching()) -> DataFrame:
    """Where `docs` (doc_id, text) hold phrases or notices: doc_id, label, exact, start (in words) and share.

    The hashes of all two- and three-word sequences are joined to those of
    the templates. Each match votes for the offset between text and
    template. Phrases need all votes of one offset, which proves every word.
    For notices, offsets up to three words apart are merged. If enough of the
    template's sequences were found, the words of the place are compared with
    the template's: as large a share must be there, and the licence's name.
    """
    pair = lambda w, i: F.xxhash64(w, F.get("words", i + 1))
    triple = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    grams = F.flatten(F.transform("words", lambda w, i: F.array(pair(w, i), triple(w, i))))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.expr(words_of("text")).alias("words"))
    rolled = texts.select("doc_id", F.posexplode(grams).alias("at", "gram"))
    # The templates are constants, so their table is small whatever the corpus.
    known = F.broadcast(templates(docs.sparkSession, phrases, notices, by))
    offset = F.floor(F.col("at") / 2) - F.col("place")
    votes = rolled.join(known, "gram").groupBy("doc_id", "template", "label", "exact", "n_grams", offset.alias("start"))
    votes = stored(votes.agg(F.collect_set("place").alias("places")), "licence-votes")
    phrase = votes.where(F.col("exact") & (F.size("places") == F.col("n_grams")))
    order = Window.partitionBy("doc_id", "template").orderBy("start")
    apart = F.coalesce((F.col("start") - F.lag("start").over(order) > by.nearby).cast("int"), F.lit(1))
    notice = (
        votes.where(~F.col("exact"))
        .withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(order))
        .groupBy("doc_id", "template", "label", "n_grams", "run")
        .agg(F.min("start").alias("start"), F.max("start").alias("last"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
        .withColumn("share", F.col("found") / F.col("n_grams"))
        .where(F.col("share") >= by.least_share)
    )
    begin = F.greatest("start", F.lit(0))
    template = F.split("template", " ")
    span = F.slice("words", (begin + 1).cast("int"), (F.col("last") + F.size(template) - begin).cast("int"))
    names = F.create_map(*(F.lit(x) for t in notices for x in (t, NAMES.get(t, t))))
    present = F.size(F.array_intersect(template, "span")) >= by.least_share * F.size(F.array_distinct(template))
    named = F.concat(F.lit(" "), F.array_join("span", " "), F.lit(" ")).contains(F.concat(F.lit(" "), names[F.col("template")], F.lit(" ")))
    notice = texts.join(notice, "doc_id").withColumn("span", span).where(present & named).select("doc_id", "label", "start", "share").distinct()
    return phrase.select("doc_id", "label", "exact", "start", F.lit(1.0).alias("share")).unionByName(
        notice.select("doc_id", "label", F.lit(False).alias("exact"), "start", "share")
    )


def licence_labels(docs: DataFrame) -> DataFrame:
    """Licence labels of each row of `docs` (doc_id, text).

    Returns doc_id, n_words, n_base (places of exact phrases), first_word and
    last_word (their smallest and largest start; null without any),
    base_labels and labels (distinct, sorted, joined by commas; the latter
    with notices) and score (largest share of a phrase or notice found).
    Null text has no words. Rows that repeat a doc_id and its text each get
    the same result, counted once.
    """
    exact = F.col("exact")
    joined = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    found = (
        licence_places(docs)
        .groupBy("doc_id")
        .agg(
            F.count(F.when(exact, 1)).alias("n_base"),
            F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
            joined(F.when(exact, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    counted = docs.select("doc_id", F.coalesce(F.expr(f"size({words_of('text')})"), F.lit(0)).cast("long").alias("n_words"))
    counted = counted.withColumn("n_words", F.greatest("n_words", F.lit(0)))
    return counted.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
