"""Jobs over the connection event stream `edge_stream`.

The table is read as a file stream; each job runs its stream to the end
of the available input with a checkpoint of its own, so running it again
on the same checkpoint resumes instead of starting over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyscan.functions.columns import normalised_op
from polyscan.operators import temporal
from polyscan.operators.triangles import triangles
from polyscan.plans import forecast
from polyscan.sources.tables import fresh_path, path_exists, table
from polyscan.streaming import events as ev
from polyscan.streaming import graph_state as gs
from polyscan.streaming import live_counts

# Edges first added on or after this instant are "new" for the triangle delta and the link forecast.
DELTA_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
# Adds count for the daily closure report only if they arrive within this many hours.
CLOSURE_LATENESS_HOURS = 24


def _source(folder: str) -> str:
    # A glob, because a file stream source watches folders or patterns, not single files.
    return f"{folder.rstrip('/')}/edge_stream[.]parquet"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "edge_stream")


def _adds(spark: SparkSession, folder: str) -> DataFrame:
    """One row per connection made between two vertices: src < dst, event_id and event_time."""
    good = F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    adds = _events(spark, folder).where(good & (normalised_op(F.col("op")) == "add"))
    return adds.select(*ev.pair_columns(), "event_id", "event_time").distinct()


def edge_stream_ingest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stream events into an append-only table, invalid ones into another; one row per event when read."""
    target = path or fresh_path(spark, "edge_events")
    return ev.ingest_events(spark, _source(folder), f"{target}/events", f"{target}/quarantine",
                            f"{target}/checkpoint")


def current_edges_upsert(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Merge events into the stored table of current edges and return it."""
    return gs.merge_current_edges(_events(spark, folder), path or fresh_path(spark, "current_edges"))


def current_graph_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of the current edge set after all adds and removes."""
    current = gs.current_edges(gs.latest_pair_events(_events(spark, folder)))
    return triangles(current, clean=False)


def stream_triangle_first_closed(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Each triangle with the moment its last edge was first added, from the stream."""
    target = path or fresh_path(spark, "first_added")
    pairs = gs.stream_first_added(spark, _source(folder), f"{target}/log", f"{target}/checkpoint")
    return gs.triangles_with_closing_time(pairs)


def stream_daily_triangle_closures(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Triangles newly closed per UTC day, counting adds that arrived within 24 hours."""
    target = path or fresh_path(spark, "first_added_in_time")
    pairs = gs.stream_first_added(spark, _source(folder), f"{target}/log", f"{target}/checkpoint",
                                  lateness_hours=CLOSURE_LATENESS_HOURS)
    return gs.daily_closures(pairs)


def incremental_triangle_delta(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Triangles using an edge first added on or after the cutoff, merged into a stored table.

    Where the table doesn't exist yet, it first gets the triangles of older edges.
    """
    target = path or fresh_path(spark, "triangle_table")
    pairs = gs.first_added(_events(spark, folder))
    if not path_exists(spark, target):
        triangles(pairs.where(F.col("first_added") < F.lit(DELTA_CUTOFF)), clean=False).write.parquet(target)
    return gs.merge_new_triangles(gs.triangles_since(pairs, DELTA_CUTOFF), target)


def stream_current_triangles(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Edges and triangles of the current graph after each of two deliveries of events.

    The stream stops after the first and resumes from its checkpoint for the second.
    """
    target = path or fresh_path(spark, "current_counts")
    found = []
    for source in ("edge_stream[.]parquet", "edge_stream{,_later}[.]parquet"):
        counts = live_counts.stream_counts(spark, f"{folder.rstrip('/')}/{source}", target).first()
        found.append((len(found) + 1, counts.edges, counts.triangles))
    return spark.createDataFrame(found, "delivery INT, edges BIGINT, triangles BIGINT")


def stream_event_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, redeliveries, lateness and invalid rows of the event stream."""
    return ev.stream_quality(_events(spark, folder))


def daily_triangle_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Edges and triangles of the current graph at the end of every UTC day."""
    return gs.daily_snapshots(_events(spark, folder))


def temporal_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of three who all connected with one another within a week."""
    return temporal.temporal_triangles(_adds(spark, folder))


def link_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Open pairs with a common neighbour before the cutoff, scored by how likely they connect next."""
    pairs = _adds(spark, folder).groupBy("src", "dst").agg(F.min("event_time").alias("first_added"))
    return forecast.link_forecast(pairs, DELTA_CUTOFF)
