"""Quality filter with limits that follow each language's and source's own documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import join_groups, stored

LEAST_WORDS = 50
MOST_REPEATED = 0.5
WINDOW = 3
# Measures with limits, and whether low values are suspicious too.
MEASURES = {"symbols": False, "repeated_lines": False, "repeated_words": False, "word_length": True}
# Groups with fewer documents take the limits of their language, and small languages those of all documents.
LEAST_DOCUMENTS = 200
# Share of a group's documents beyond each limit, and a sketch size whose ranks are exact enough for it.
BEYOND = 0.01
SKETCH = 2000


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts for each row of `docs` (doc_id, text, lang, source), without the text.

    n_words: runs of characters other than spaces and ASCII control breaks.
    word_chars: characters in words. n_symbols: characters of `#*$%&|<>`.
    n_lines: lines with a word. n_dup_lines: those that equal an earlier one.
    n_repeat_words: words in three-word windows that the text has twice or
    more. Null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    is_word = lambda w: w != ""
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        F.filter(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), is_word).alias("words"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "").alias("lines"),
    )
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    counted = split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))).alias("windows"),
    )
    numbered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    marked = counted.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), numbered))
    again = lambda x, k: (x.h == F.get("sorted", k - 1).h) | (x.h == F.get("sorted", k + 1).h)
    places = F.filter("sorted", again).i
    covered = F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))
    return marked.withColumn(
        "n_repeat_words", F.coalesce(F.when(F.col("sorted").isNotNull(), F.size(F.array_distinct(covered))), F.lit(0)).cast("long")
    ).drop("windows", "sorted")


def _limits(groups: DataFrame, name: str) -> list[Column]:
    """Lowest and highest accepted value of a measure: quantiles near the ends of the group's own values."""
    at = lambda q: F.kll_sketch_get_quantile_double(F.col(name), F.lit(q))
    low = at(BEYOND) if MEASURES[name] else F.lit(0.0)
    return [low.alias(f"{name}_from"), at(1 - BEYOND).alias(f"{name}_to")]


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of `docs` (doc_id, text, lang, source).

    Documents under 50 words, or with over half of their words in repeated
    windows, fail at once (base_failed). For the others, quantile sketches
    of four measures are built per language and source. A document is kept
    if no measure is among the highest hundredth of its group, and its words
    aren't among the shortest. Sketches merge, so small groups use their language's and
    small languages the sketch of all. Null languages and sources are groups
    of their own. Each row is counted and returned; no rows give no rows.
    """
    n = F.greatest("n_words", F.lit(1))
    counts = stored(
        text_counts(docs).select(
            "*",
            ((F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))).alias("base_failed"),
            (F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbols"),
            (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_lines"),
            (F.col("n_repeat_words") / n).alias("repeated_words"),
            (F.col("word_chars") / n).alias("word_length"),
            F.to_json(F.struct("lang", "source")).alias("group"),
        ),
        "quality-counts",
    )
    judged = counts.where(~F.col("base_failed"))
    sketches = stored(
        judged.groupBy("group", "lang").agg(F.count("*").alias("size"), *(F.kll_sketch_agg_double(m, SKETCH).alias(m) for m in MEASURES)),
        "quality-sketches",
    )
    merged = [F.sum("size").alias("size"), *(F.kll_merge_agg_double(m, SKETCH).alias(m) for m in MEASURES)]
    limits = lambda df, *keys: df.select(*keys, "size", F.struct(*(x for m in MEASURES for x in _limits(df, m))).alias("limits"))
    everywhere = limits(sketches.agg(*merged)).select(F.col("limits").alias("all_limits"))
    languages = limits(sketches.groupBy(F.coalesce("lang", F.lit("")).alias("language")).agg(*merged), "language")
    languages = languages.select("language", F.when(F.col("size") >= LEAST_DOCUMENTS, F.col("limits")).alias("language_limits"))
    groups = (
        limits(sketches.withColumn("language", F.coalesce("lang", F.lit(""))), "group", "language")
        .join(languages, "language")
        .join(F.broadcast(everywhere))
        .select(
            "group",
            "size",
            F.coalesce(F.when(F.col("size") >= LEAST_DOCUMENTS, F.col("limits")), "language_limits", "all_limits").alias("limits"),
        )
    )
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.col(m).between(F.col(f"limits.{m}_from"), F.col(f"limits.{m}_to"))
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passed = join_groups(judged, groups, "group", "size").select(*shown, inside.alias("kept"))
    return passed.unionByName(counts.where("base_failed").select(*shown, F.lit(False).alias("kept")))
