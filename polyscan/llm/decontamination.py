"""Places in documents that hold passages of benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import stored
from polyscan.llm.licenses import words_of

WINDOW = 10
SHINGLE = 3


def _shingles(sizes: list[int]) -> Column:
    """Hashes of the runs of `sizes` words at each place of `words`; near the end they cover fewer words."""
    run = lambda w, i, k: F.xxhash64(F.lit(k), w, *(F.get("words", i + j) for j in range(1, k)))
    return F.transform("words", lambda w, i: F.array(*(run(w, i, k) for k in sizes)))


def item_windows(items: DataFrame, length: int = WINDOW) -> DataFrame:
    """Distinct runs of `length` words in `items` (item_id, text), or all words of shorter items, with the ids that have them."""
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.expr(words_of("text")).alias("words")).where(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - (length - 1), F.lit(1)))).alias("first")
    cut = texts.select("item_id", "words", first).select("item_id", F.slice("words", F.col("first"), length).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item_id").alias("items"))


def window_candidates(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Places in `texts` (key, words) where windows (words, items) may start: key and places (start, words, items).

    A text can only hold a window if it holds the window's rarest shingle.
    So the windows' shingles are counted in all texts, windows with a missing
    one are dropped, and the others are sought at the places of their rarest
    shingle, where enough words stand before and after it.
    """
    short = F.least(F.size("words"), F.lit(SHINGLE))
    sizes = sorted(r[0] for r in windows.select(short).distinct().collect()) or [SHINGLE]
    whole = F.slice(_shingles(sizes), F.lit(1), F.size("words") - short + 1)
    parts = windows.withColumn("k", F.array_position(F.lit(sizes), short).cast("int") - 1)
    parts = parts.select("words", "items", "k", F.posexplode(whole).alias("place", "runs"))
    parts = stored(parts.select("words", "items", "place", F.get("runs", F.col("k")).alias("shingle")), "window-shingles")
    known = stored(parts.select("shingle").distinct(), "shingles")

    rolled = texts.select("key", F.size("words").alias("n_words"), F.posexplode(F.flatten(_shingles(sizes))).alias("at", "shingle"))
    found = stored(rolled.join(known, "shingle").withColumn("at", F.floor(F.col("at") / len(sizes)).cast("int")), "shingle-places")
    counts = found.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = parts.join(counts, "shingle", "left").groupBy("words").agg(
        F.first("items").alias("items"),
        F.count("n").alias("n_found"),
        F.count("*").alias("n_shingles"),
        F.min(F.struct("n", "shingle", "place")).alias("rarest"),
    )
    sought = stored(rarest.where("n_found = n_shingles").select("words", "items", "rarest.shingle", "rarest.place"), "rarest-shingles")
    start = F.col("at") - F.col("place")
    placed = found.join(sought, "shingle").where((start >= 0) & (start + F.size("words") <= F.col("n_words")))
    return placed.groupBy("key").agg(F.collect_set(F.struct(start.alias("start"), "words", "items")).alias("places"))


def contaminated_words(docs: DataFrame, items: DataFrame, length: int = WINDOW) -> DataFrame:
    """Words of `docs` (doc_id, text) that belong to passages of `items` (item_id, text).

    A passage is `length` consecutive words of an item, or all words of a
    shorter one. Words are runs of ASCII letters, digits and characters beyond
    ASCII, with A to Z as small letters. Returns each row's doc_id, n_words,
    n_hit (words in passages), items (sorted ids of the items with a passage
    there, as text) and contaminated (n_hit > 0). Null texts have no words.
    Items without id count, but aren't listed.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    rows = texts.where(F.col("text").isNotNull()).select("key", F.expr(words_of("text")).alias("words"))
    places = stored(window_candidates(rows, stored(item_windows(items, length), "item-windows")), "window-places")
    split = texts.join(places, "key", "left").select("doc_id", "places", F.coalesce(F.expr(words_of("text")), F.array()).alias("words"))
    # Shingles are only hashes; here the words decide.
    same = lambda p: F.slice("words", p.start + 1, F.size(p.words)) == p.words
    checked = split.select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(F.filter("places", same), F.array()).alias("hits"))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + F.size(h.words) - 1)))
    found = checked.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"),
    )
    return found.withColumn("contaminated", F.col("n_hit") > 0)
