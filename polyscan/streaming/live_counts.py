"""Edge and triangle counts of the current graph, kept up to date as events arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyscan.operators.triangles import count_triangles
from polyscan.sources.tables import path_exists, remove_own
from polyscan.streaming.events import pair_columns, read_event_stream, run_to_end, with_validity
from polyscan.streaming.graph_state import touching

COUNTS = "batch_id BIGINT, edges BIGINT, triangles BIGINT, pairs STRING"


def update_counts(batch: DataFrame, batch_id: int, folder: str) -> str:
    """Bring the stored counts up to date with one micro-batch; return the new table of pairs.

    Each batch starts from what the batch before it left, and only adds
    files, so replaying it gives the same counts. A pair's latest event
    decides: by event_time, then event_id, then a remove over an add. Only
    triangles near pairs that came or went are counted, before and after.
    """
    spark = batch.sparkSession
    latest = F.struct("event_time", "event_id", F.col("op_norm").alias("op"))
    pairs = with_validity(batch).where("valid").select(*pair_columns(), latest.alias("last"), F.lit(False).alias("was"))
    pairs = pairs.groupBy("src", "dst").agg(F.max("last").alias("last"), F.max("was").alias("was"))
    before = None
    if path_exists(spark, f"{folder}/counts"):
        before = read_counts(spark, folder).where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
    if before is not None:
        old = spark.read.parquet(before.pairs).select("src", "dst", "last", (F.col("last.op") == "add").alias("was"))
        pairs = old.unionByName(pairs).groupBy("src", "dst").agg(F.max("last").alias("last"), F.max("was").alias("was"))
    path = f"{folder}/pairs-{uuid.uuid4().hex}"
    pairs.write.parquet(path)

    pairs = spark.read.parquet(path).withColumn("held", F.col("last.op") == "add")
    near = touching(pairs, pairs.where("held != was"))
    gained = [count_triangles(near.where(column).select("src", "dst"), clean=False).first().n for column in ("held", "was")]
    edges = pairs.where("held").count()
    triangles = (before.triangles if before else 0) + gained[0] - gained[1]
    spark.createDataFrame([(batch_id, edges, triangles, path)], COUNTS).coalesce(1).write.mode("append").parquet(f"{folder}/counts")
    return path


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(batch_id, edges, triangles, pairs): the counts after each micro-batch, and where its pairs lie."""
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts").dropDuplicates(["batch_id"])


def stream_counts(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Update the counts in `folder` with all new files of `source`; return one row (edges, triangles).

    A later call with the same folder goes on where this one stopped. Pair
    tables of this run are deleted once two newer ones exist.
    """
    made = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        made.append(update_counts(batch, batch_id, folder))
        if len(made) > 2:
            remove_own(spark, made.pop(0))

    run_to_end(read_event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(handle), f"{folder}/checkpoint")
    if not path_exists(spark, f"{folder}/counts"):
        return spark.createDataFrame([(0, 0)], "edges BIGINT, triangles BIGINT")
    return read_counts(spark, folder).orderBy(F.desc("batch_id")).limit(1).select("edges", "triangles")
