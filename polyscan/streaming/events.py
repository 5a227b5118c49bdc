"""Connection events: validation, normalisation, deduplication and ingest.

An event row is (event_id, event_time, ingest_time, src, dst, op). A row
is valid when both ends are present and differ and `op`, trimmed and
lower-cased, is 'add' or 'remove'. Redelivered copies share their
event_id and differ only in ingest_time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from polyscan.functions.columns import normalised_op, utc_day

EVENT_SCHEMA = (
    "event_id BIGINT, event_time TIMESTAMP, ingest_time TIMESTAMP, src BIGINT, dst BIGINT, op STRING"
)
OPS = ("add", "remove")


def is_valid(src: Column = None, dst: Column = None, op: Column = None) -> Column:
    src = F.col("src") if src is None else src
    dst = F.col("dst") if dst is None else dst
    op = F.col("op") if op is None else op
    return (
        src.isNotNull() & dst.isNotNull() & (src != dst) & F.coalesce(normalised_op(op).isin(*OPS), F.lit(False))
    )


def with_validity(events: DataFrame) -> DataFrame:
    """Adds `op_norm` (trimmed, lower-cased) and `valid`."""
    return events.withColumn("op_norm", normalised_op(F.col("op"))).withColumn("valid", is_valid())


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per valid event: fields as given, op normalised, first_ingest = earliest copy.

    Copies collapse in a grouped aggregation with partial aggregation, so
    an event delivered many times is pre-reduced before the shuffle.
    """
    valid = with_validity(events).where("valid")
    return valid.groupBy("event_id").agg(
        F.min_by(F.struct("event_time", "src", "dst", "op_norm"), F.col("ingest_time")).alias("_e"),
        F.min("ingest_time").alias("first_ingest"),
    ).select(
        "event_id",
        F.col("_e.event_time").alias("event_time"),
        F.col("_e.src").alias("src"),
        F.col("_e.dst").alias("dst"),
        F.col("_e.op_norm").alias("op"),
        "first_ingest",
    )


def pair_columns() -> list[Column]:
    return [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")]


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files under `source` (a folder or glob) as a stream of events."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop.

    Progress is kept in `checkpoint`, so a stopped or failed run resumes
    where it left off.
    """
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def append_stream(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append a stream to a Parquet table up to its present end, and return the table.

    Spark's file sink lists the files of each finished micro-batch in the
    table itself. Readers follow that list, so a batch that was cut off
    leaves nothing behind and a replayed one isn't held twice.
    """
    run_to_end(stream.writeStream.format("parquet").option("path", table), checkpoint)
    return stream.sparkSession.read.schema(stream.schema).parquet(table)


def ingest_events(spark: SparkSession, source: str, events_table: str, quarantine_table: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream events into append-only tables and return one row per valid event.

    Valid rows go to `events_table` as delivered, invalid ones to
    `quarantine_table`. Copies of an event may arrive in any batch, in any
    order and however late: they meet when the table is read, where the
    earliest ingest_time counts. Nothing is dropped by time.
    """
    stream = read_event_stream(spark, source, max_files_per_trigger)
    valid = is_valid()
    append_stream(stream.where(~valid), quarantine_table, f"{checkpoint}/quarantine")
    return distinct_events(append_stream(stream.where(valid), events_table, f"{checkpoint}/events"))


def stream_quality(events: DataFrame) -> DataFrame:
    """Per UTC day of event_time: rows, events, redelivered, late (> 1 h), invalid."""
    marked = with_validity(events).withColumn("day", utc_day(F.col("event_time")))
    late = F.col("ingest_time") > F.col("event_time") + F.expr("INTERVAL 1 HOUR")
    per_event = marked.groupBy("day", "event_id").agg(
        F.count("*").alias("_rows"),
        F.count(F.when(late, 1)).alias("_late"),
        F.count(F.when(~F.col("valid"), 1)).alias("_invalid"),
    )
    return per_event.groupBy("day").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("events"),
        (F.sum("_rows") - F.count("*")).cast("bigint").alias("redelivered"),
        F.sum("_late").cast("bigint").alias("late"),
        F.sum("_invalid").cast("bigint").alias("invalid"),
    )
