"""Forecast of new links: which open pairs with a common neighbour will connect next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.operators.graph import with_degrees
from polyscan.sources.tables import Scratch

FEATURES = ("common", "rare", "rarest", "overlap", "size")


def open_pairs(simple: DataFrame) -> DataFrame:
    """(src, dst, features...) for each pair outside `simple` whose ends share a neighbour.

    common: log of the number of shared neighbours. rare and rarest: the same
    neighbours, weighted by 1 / log degree and 1 / degree. overlap: their share of
    all neighbours of both. size: log of the product of both degrees. Each
    neighbour brings its degree along, so the pairs need no further join.
    """
    end = lambda a, b: F.struct(*(F.col(x).alias(n) for x, n in ((a, "center"), (f"{a}_deg", "center_deg"), (b, "v"), (f"{b}_deg", "deg"))))
    arcs = with_degrees(simple).select(F.inline(F.array(end("src", "dst"), end("dst", "src"))))
    left = arcs.select("center", "center_deg", F.col("v").alias("src"), F.col("deg").alias("src_deg"))
    right = arcs.select("center", F.col("v").alias("dst"), F.col("deg").alias("dst_deg"))
    n = F.count("*")
    pairs = left.join(right, "center").where("src < dst").groupBy("src", "dst").agg(
        F.log(n).alias("common"),
        F.sum(1 / F.log1p("center_deg")).alias("rare"),
        F.sum(1 / F.col("center_deg")).alias("rarest"),
        (n / (F.first("src_deg") + F.first("dst_deg") - n)).alias("overlap"),
        (F.log(F.first("src_deg")) + F.log(F.first("dst_deg"))).alias("size"),
    )
    return pairs.join(simple, ["src", "dst"], "left_anti")


def link_forecast(pairs: DataFrame, cutoff: dt.datetime, practice: dt.timedelta = dt.timedelta(days=28)) -> DataFrame:
    """(src, dst, score) for each open pair of the graph at `cutoff`; a higher score means likelier to connect.

    `pairs` (src < dst, first_added) are all connections ever made; those from
    `cutoff` on are ignored. The model learns from the open pairs of the graph
    as it was `practice` earlier, and from which of them connected since. If
    none or all did, the share of common neighbours is the score. Ids are
    only names.
    """
    scratch = Scratch(pairs.sparkSession)
    old = scratch.keep(pairs.where(F.col("first_added") < F.lit(cutoff)), "old-pairs")
    past = old.where(F.col("first_added") < F.lit(cutoff - practice)).select("src", "dst")
    found = old.select("src", "dst", F.lit(1.0).alias("hit"))
    example = open_pairs(past).join(found, ["src", "dst"], "left").fillna(0.0, ["hit"])
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = scratch.keep(example.select(*FEATURES, "hit"), "examples")
    asked = open_pairs(old.select("src", "dst"))
    if examples.select("hit").distinct().count() < 2:
        return asked.select("src", "dst", F.col("overlap").alias("score"))
    model = LogisticRegression(labelCol="hit", regParam=1e-4).fit(assembler.transform(examples))
    scored = model.transform(assembler.transform(asked))
    return scored.select("src", "dst", vector_to_array("probability")[1].alias("score"))
