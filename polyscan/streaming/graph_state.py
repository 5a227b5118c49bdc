"""The connection graph as events change it: current edges, first additions, closures.

Per-pair reductions (latest event, earliest add) are aggregates with
partial aggregation, so a pair with a great many events is reduced before
any shuffle. Triangle work reuses the batch triangle plan on the
resulting edge sets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polyscan.functions.columns import utc_day
from polyscan.operators.triangles import triangles
from polyscan.sources.tables import ensure_checkpoint_dir, path_exists, write_replacing
from polyscan.streaming.events import append_stream, pair_columns, read_event_stream, with_validity


def _latest_first():
    """Ordering key of events: event_time, then event_id."""
    return F.struct("event_time", "event_id")


def latest_pair_events(events: DataFrame) -> DataFrame:
    """(src, dst, op, event_time, event_id): each pair's latest valid event.

    Latest by event_time, ties by the larger event_id. Redelivered copies
    are identical, so they cannot change the winner.
    """
    valid = with_validity(events).where("valid").select(*pair_columns(), "op_norm", "event_time", "event_id")
    return valid.groupBy("src", "dst").agg(
        F.max_by(F.struct(F.col("op_norm").alias("op"), "event_time", "event_id"), _latest_first()).alias("_last")
    ).select("src", "dst", "_last.op", "_last.event_time", "_last.event_id")


def current_edges(state: DataFrame) -> DataFrame:
    """(src, dst, since): pairs whose latest event is an add."""
    return state.where(F.col("op") == "add").select("src", "dst", F.col("event_time").alias("since"))


def merge_pair_state(events: DataFrame, state_table: str) -> DataFrame:
    """Merge new events into a stored per-pair state table and return the state.

    The table keeps each pair's latest event, removes included, so later
    merges of older or newer events stay correct: adds and removes upsert
    a pair, and a remove deletes it from the current edges. The merged
    state is written next to the table and replaces it only on success;
    rerunning with the same events gives the same table.
    """
    spark = events.sparkSession
    fresh = latest_pair_events(events)
    if path_exists(spark, state_table):
        old = spark.read.parquet(state_table).select("src", "dst", "op", "event_time", "event_id")
        fresh = (
            old.unionByName(fresh)
            .groupBy("src", "dst")
            .agg(F.max_by(F.struct("op", "event_time", "event_id"), _latest_first()).alias("_last"))
            .select("src", "dst", "_last.op", "_last.event_time", "_last.event_id")
        )
    return write_replacing(fresh, state_table)


def merge_current_edges(events: DataFrame, folder: str) -> DataFrame:
    """Merge new events into the edge table `<folder>/edges` and return it: (src, dst, since).

    Added pairs appear in it and removed ones disappear. `<folder>/pairs`
    keeps each pair's latest event, against which later merges are judged.
    """
    return write_replacing(current_edges(merge_pair_state(events, f"{folder}/pairs")), f"{folder}/edges")


def first_added(events: DataFrame) -> DataFrame:
    """(src, dst, first_added): earliest event_time among each pair's valid adds."""
    adds = with_validity(events).where(F.col("valid") & (F.col("op_norm") == "add"))
    return adds.groupBy(*pair_columns()).agg(F.min("event_time").alias("first_added"))


def triangles_with_closing_time(pairs: DataFrame, time_col: str = "first_added") -> DataFrame:
    """(v1, v2, v3, closed_at): triangles of the pairs, closed at their latest edge time."""
    tri = triangles(pairs.select("src", "dst"), clean=False)
    times = pairs.select("src", "dst", F.col(time_col).alias("_t"))
    out = tri
    for i, (a, b) in enumerate((("v1", "v2"), ("v1", "v3"), ("v2", "v3"))):
        out = out.join(
            times.withColumnRenamed("src", a).withColumnRenamed("dst", b).withColumnRenamed("_t", f"_t{i}"),
            [a, b],
        )
    return out.select("v1", "v2", "v3", F.greatest("_t0", "_t1", "_t2").alias("closed_at"))


def stream_first_added(spark: SparkSession, source: str, log_table: str, checkpoint: str,
                       lateness_hours: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream valid adds into an append-only log; return (src, dst, first_added).

    With `lateness_hours`, only rows that arrived within that many hours of
    their event_time count. The rule looks at each row alone, so neither the
    order of files nor the size of batches matters.
    """
    stream = with_validity(read_event_stream(spark, source, max_files_per_trigger))
    adds = stream.where(F.col("valid") & (F.col("op_norm") == "add"))
    if lateness_hours is not None:
        adds = adds.where(F.col("ingest_time") <= F.col("event_time") + F.expr(f"INTERVAL {int(lateness_hours)} HOURS"))
    log = append_stream(adds.select(*pair_columns(), "event_time"), log_table, checkpoint)
    return log.groupBy("src", "dst").agg(F.min("event_time").alias("first_added"))


def daily_closures(pairs: DataFrame) -> DataFrame:
    """(day, triangles): triangles newly closed on each UTC date."""
    closed = triangles_with_closing_time(pairs)
    return closed.groupBy(utc_day(F.col("closed_at")).alias("day")).agg(
        F.count("*").cast("bigint").alias("triangles")
    )


def touching(pairs: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows of `pairs` that share an end with a pair of `changed`: all triangles through those lie in them."""
    ends = changed.select(F.explode(F.array("src", "dst")).alias("end")).distinct()
    near = pairs
    for side in ("src", "dst"):
        near = near.join(ends.select(F.col("end").alias(side), F.lit(True).alias(f"_{side}")), side, "left")
    return near.where("_src OR _dst").select(pairs.columns)


def triangles_since(pairs: DataFrame, since: dt.datetime) -> DataFrame:
    """(v1, v2, v3): triangles that use at least one pair first added at or after `since`."""
    is_new = F.col("first_added") >= F.lit(since)
    closed = triangles_with_closing_time(touching(pairs, pairs.where(is_new)))
    return closed.where(F.col("closed_at") >= F.lit(since)).select("v1", "v2", "v3")


def merge_new_triangles(delta: DataFrame, table: str) -> DataFrame:
    """Append the triangles of `delta` that the stored table lacks; return all of `delta`."""
    spark = delta.sparkSession
    ensure_checkpoint_dir(spark)
    delta = delta.distinct().checkpoint()
    fresh = delta
    if path_exists(spark, table):
        # Checkpointed, as the table can't be read while it is written.
        fresh = delta.join(spark.read.parquet(table), ["v1", "v2", "v3"], "left_anti").checkpoint()
    fresh.write.mode("append").parquet(table)
    return delta


def daily_snapshots(events: DataFrame) -> DataFrame:
    """(day, edges, triangles): the current graph at the end of every UTC date.

    Each pair is reduced to its last event per day (partial aggregation),
    then to intervals of days during which it is held; the time span bounds
    the rows per pair. A triangle is held on the days where the intervals
    of its three pairs overlap. Per-day totals come from +1/-1 markers and
    a running sum over the dates, so no interval is expanded day by day.
    """
    valid = with_validity(events).where("valid").select(
        *pair_columns(), "op_norm", "event_time", "event_id", utc_day(F.col("event_time")).alias("day")
    )
    per_day = valid.groupBy("src", "dst", "day").agg(
        F.max_by("op_norm", _latest_first()).alias("op")
    )
    span = valid.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    last_day = span.select("last_day").scalar()
    nxt = F.lead("day").over(Window.partitionBy("src", "dst").orderBy("day"))
    held = (
        per_day.withColumn("_next", nxt)
        .where(F.col("op") == "add")
        .select("src", "dst", F.col("day").alias("start"),
                F.coalesce(F.date_sub("_next", 1), last_day).alias("end"))
    )
    tri = triangles(held.select("src", "dst").distinct(), clean=False)
    out = tri
    for i, (a, b) in enumerate((("v1", "v2"), ("v1", "v3"), ("v2", "v3"))):
        out = out.join(
            held.select(F.col("src").alias(a), F.col("dst").alias(b),
                        F.col("start").alias(f"_s{i}"), F.col("end").alias(f"_e{i}")),
            [a, b],
        )
    overlap = out.select(F.greatest("_s0", "_s1", "_s2").alias("start"), F.least("_e0", "_e1", "_e2").alias("end"))
    overlap = overlap.where(F.col("start") <= F.col("end"))

    def markers(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.inline(F.array(
                F.struct(F.col("start").alias("day"), F.lit(1).alias("d")),
                F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("d")),
            ))
        ).groupBy("day").agg(F.sum("d").alias(name))

    days = span.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(markers(held, "_de"), "day", "left").join(markers(overlap, "_dt"), "day", "left")
    return joined.select(
        "day",
        F.sum(F.coalesce("_de", F.lit(0))).over(running).cast("bigint").alias("edges"),
        F.sum(F.coalesce("_dt", F.lit(0))).over(running).cast("bigint").alias("triangles"),
    )
