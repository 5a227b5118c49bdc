"""Friend-of-friend recommendations ranked by common neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polyscan.functions.columns import choose2
from polyscan.operators.graph import degrees
from polyscan.operators.wedges import wedges
from polyscan.sources.tables import Scratch

# Candidates are spread over this many buckets per vertex before the final
# top-k, so a vertex with a huge candidate list is ranked by several tasks.
RANK_BUCKETS = 16
# Wedges that one task counts, on average.
TASK_WEDGES = 1_000_000


def friend_recommendations(simple: DataFrame, k: int = 10, min_common: int = 2) -> DataFrame:
    """(vertex, candidate, common, rank): up to k non-neighbours per vertex.

    Candidates are vertices u != v, not adjacent to v, with at least
    `min_common` common neighbours; the k with most common neighbours are
    kept, ties by smaller id. Pair counts come from the wedge list. It is
    dealt by pair to as many tasks as its length asks for, which degrees tell
    beforehand, so a task's memory doesn't grow with the graph. The top-k runs
    in two rounds, first per (vertex, bucket) and then per vertex over at most
    k * RANK_BUCKETS rows, so no window holds an unbounded group.
    """
    simple = Scratch(simple.sparkSession).keep(simple, "simple")
    total = degrees(simple).agg(F.sum(choose2(F.col("degree")))).first()[0] or 0
    dealt = wedges(simple).select("x", "y").repartition(total // TASK_WEDGES + 1, "x", "y")
    counts = dealt.groupBy("x", "y").agg(F.count("*").alias("common"))
    counts = counts.where(F.col("common") >= min_common)
    ends = simple.select(F.col("src").alias("x"), F.col("dst").alias("y"))
    open_pairs = counts.join(ends, ["x", "y"], "left_anti")
    directed = open_pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("x").alias("vertex"), F.col("y").alias("candidate"), F.col("common")),
                F.struct(F.col("y").alias("vertex"), F.col("x").alias("candidate"), F.col("common")),
            )
        )
    )
    order = (F.col("common").desc(), F.col("candidate").asc())
    bucketed = directed.withColumn("_bucket", F.pmod(F.xxhash64("candidate"), F.lit(RANK_BUCKETS)))
    first = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("vertex", "_bucket").orderBy(*order))
    ).where(F.col("_r") <= k)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("vertex").orderBy(*order)))
    return final.where(F.col("rank") <= k).select(
        "vertex", "candidate", F.col("common").cast("bigint").alias("common"), F.col("rank").cast("int").alias("rank")
    )
