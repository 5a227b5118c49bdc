"""Event stream jobs: restarts from checkpoints, merges and replaces.

All events below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from conftest import rows

from polyscan.streaming import events as ev
from polyscan.streaming import graph_state as gs
from polyscan.streaming import live_counts

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def write_events(spark, folder, name, items):
    """Write made-up connection events (invented for these tests) as one Parquet folder."""
    df = spark.createDataFrame(items, ev.EVENT_SCHEMA)
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_ingest_restarts_without_loss_or_repeats(spark, tmp_path):
    source = tmp_path / "source"
    out = tmp_path / "out"
    write_events(spark, source, "part1", [
        (1, at(0), at(0.01), 1, 2, "add"),
        (1, at(0), at(3), 1, 2, "add"),          # redelivered copy
        (2, at(1), at(1.01), 2, 3, " ADD"),
        (3, at(2), at(2.01), 3, 3, "add"),       # loop: invalid
        (4, at(2), at(2.01), 3, 4, "update"),    # unknown op: invalid
    ])
    args = (str(source) + "/*", str(out / "events"), str(out / "quarantine"), str(out / "checkpoint"))
    first = rows(ev.ingest_events(spark, *args))
    assert [r[0] for r in first] == [1, 2]
    assert first[0][5] == at(0.01).replace(tzinfo=None)
    # A second run on the same checkpoint sees nothing new.
    assert [r[0] for r in rows(ev.ingest_events(spark, *args))] == [1, 2]
    # New input, including a late copy of event 2, adds only event 5.
    write_events(spark, source, "part2", [
        (2, at(1), at(4), 2, 3, "add"),
        (5, at(5), at(5.01), 1, 3, "Remove"),
    ])
    again = rows(ev.ingest_events(spark, *args))
    assert [(r[0], r[4]) for r in again] == [(1, "add"), (2, "add"), (5, "remove")]
    assert spark.read.parquet(str(out / "quarantine")).count() == 2


def test_pair_state_merge_is_idempotent(spark, tmp_path):
    events = spark.createDataFrame([
        (1, at(0), at(0), 1, 2, "add"),
        (2, at(1), at(1), 2, 1, "remove"),
        (3, at(2), at(2), 2, 3, "add"),
        (4, at(3), at(3), 5, 6, "remove"),      # never added: nothing
        (5, at(4), at(4), 1, 3, "add"),
        (6, at(4), at(4), 3, 1, "remove"),      # same time, larger id wins
    ], ev.EVENT_SCHEMA)
    table = str(tmp_path / "state")
    once = rows(gs.current_edges(gs.merge_pair_state(events, table)))
    twice = rows(gs.current_edges(gs.merge_pair_state(events, table)))
    assert once == twice == [(2, 3, at(2).replace(tzinfo=None))]
    later = spark.createDataFrame([(7, at(9), at(9), 1, 2, "add")], ev.EVENT_SCHEMA)
    assert [r[:2] for r in rows(gs.current_edges(gs.merge_pair_state(later, table)))] == [(1, 2), (2, 3)]


def test_first_closed_stream_restart(spark, tmp_path):
    source = tmp_path / "source"
    write_events(spark, source, "part1", [
        (1, at(0), at(0), 1, 2, "add"),
        (2, at(5), at(5), 2, 3, "add"),
    ])
    args = (str(source) + "/*", str(tmp_path / "log"), str(tmp_path / "ck"))
    assert rows(gs.triangles_with_closing_time(gs.stream_first_added(spark, *args))) == []
    write_events(spark, source, "part2", [
        (3, at(7), at(7), 3, 1, "add"),
        (4, at(1), at(30), 2, 3, "add"),         # late, earlier add of 2-3
    ])
    got = rows(gs.triangles_with_closing_time(gs.stream_first_added(spark, *args)))
    assert got == [(1, 2, 3, at(7).replace(tzinfo=None))]


def test_daily_snapshots_follow_removes(spark):
    day = dt.timedelta(days=1)
    events = spark.createDataFrame([
        (1, T0, T0, 1, 2, "add"),
        (2, T0, T0, 2, 3, "add"),
        (3, T0 + day, T0 + day, 1, 3, "add"),
        (4, T0 + 2 * day, T0 + 2 * day, 1, 2, "remove"),
        (5, T0 + 3 * day, T0 + 3 * day, 1, 2, "add"),
    ], ev.EVENT_SCHEMA)
    got = rows(gs.daily_snapshots(events))
    assert [(r[1], r[2]) for r in got] == [(2, 0), (3, 1), (2, 0), (3, 1)]


def test_ingest_of_only_invalid_rows(spark, tmp_path):
    source = tmp_path / "source"
    write_events(spark, source, "part1", [(1, at(0), at(0), 4, 4, "add"), (2, at(0), at(0), 1, None, "add")])
    out = tmp_path / "out"
    got = ev.ingest_events(spark, str(source) + "/*", str(out / "events"), str(out / "quarantine"), str(out / "ck"))
    assert got.count() == 0
    assert spark.read.parquet(str(out / "quarantine")).count() == 2


def test_ingest_is_exact_over_many_batches(spark, tmp_path):
    source, out = tmp_path / "source", tmp_path / "out"
    args = (str(source) + "/*", str(out / "events"), str(out / "quarantine"), str(out / "checkpoint"), 1)
    write_events(spark, source, "part1", [(1, at(0), at(6), 1, 2, "add"), (2, at(0), at(1), 2, 2, "add")])
    write_events(spark, source, "part2", [(3, at(900), at(900), 2, 3, "add")])
    ev.ingest_events(spark, *args)
    write_events(spark, source, "part3", [(1, at(0), at(2), 1, 2, "add")])    # an earlier copy, read later
    write_events(spark, source, "part4", [(1, at(0), at(340), 1, 2, "add")])  # a copy two weeks late
    expected = [(1, at(2).replace(tzinfo=None)), (3, at(900).replace(tzinfo=None))]
    assert [(r[0], r[5]) for r in rows(ev.ingest_events(spark, *args))] == expected
    # The last batch isn't marked as done, as after a crash, and a cut-off attempt left a file.
    for name in ("events", "quarantine"):
        commits = [p for p in (out / "checkpoint" / name / "commits").iterdir() if p.name.isdigit()]
        last = max(commits, key=lambda p: int(p.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink()
        left = next(p for p in (out / name).iterdir() if p.name.startswith("part-"))
        (out / name / "part-99999-left.parquet").write_bytes(left.read_bytes())
    assert [(r[0], r[5]) for r in rows(ev.ingest_events(spark, *args))] == expected
    assert spark.read.parquet(str(out / "quarantine")).count() == 1


def test_adds_within_a_day_count_in_any_file_order(spark, tmp_path):
    source = tmp_path / "source"
    args = (str(source) + "/*", str(tmp_path / "log"), str(tmp_path / "ck"), 24, 1)
    write_events(spark, source, "part1", [(1, at(2000), at(2000), 1, 2, "remove")])
    assert rows(gs.daily_closures(gs.stream_first_added(spark, *args))) == []
    write_events(spark, source, "part2", [(2, at(1000), at(1000), 1, 2, "add"), (3, at(1000), at(1025), 1, 4, "add")])
    gs.stream_first_added(spark, *args)
    write_events(spark, source, "part3", [(4, at(1), at(25), 2, 3, "add"), (5, at(30), at(31), 3, 1, "add"), (6, at(30), at(31), 2, 4, "add")])
    assert rows(gs.daily_closures(gs.stream_first_added(spark, *args))) == [(at(1000).date(), 1)]


def test_removed_pairs_leave_the_edge_table(spark, tmp_path):
    folder = str(tmp_path / "graph")
    gs.merge_current_edges(spark.createDataFrame([(1, at(0), at(0), 1, 2, "add"), (2, at(0), at(0), 3, 2, "add")], ev.EVENT_SCHEMA), folder)
    gs.merge_current_edges(spark.createDataFrame([(3, at(1), at(1), 2, 1, "remove")], ev.EVENT_SCHEMA), folder)
    assert rows(spark.read.parquet(f"{folder}/edges").select("src", "dst")) == [(2, 3)]


def test_new_triangles_merge_into_a_filled_table(spark, tmp_path):
    table = str(tmp_path / "triangles")
    spark.createDataFrame([(1, 2, 3)], "v1 BIGINT, v2 BIGINT, v3 BIGINT").write.parquet(table)
    pairs = [(1, 2, at(0)), (2, 3, at(0)), (1, 3, at(0)), (3, 4, at(0)), (2, 4, at(9)), (7, 8, at(9))]
    pairs = spark.createDataFrame(pairs, "src BIGINT, dst BIGINT, first_added TIMESTAMP")
    for _ in range(2):
        assert rows(gs.merge_new_triangles(gs.triangles_since(pairs, at(5)), table)) == [(2, 3, 4)]
        assert rows(spark.read.parquet(table)) == [(1, 2, 3), (2, 3, 4)]


def test_counts_follow_adds_removes_and_replays(spark, tmp_path):
    source, folder = tmp_path / "source", str(tmp_path / "counts")
    args = (str(source) + "/*", folder, 1)
    write_events(spark, source, "part1", [(i, at(1), at(1), a, b, "add") for i, (a, b) in enumerate([(1, 2), (2, 3), (3, 1), (3, 4)])])
    assert rows(live_counts.stream_counts(spark, *args)) == [(4, 1)]
    write_events(spark, source, "part2", [(9, at(2), at(2), 2, 4, "ADD"), (10, at(0), at(3), 1, 2, "remove")])  # the remove is old
    assert rows(live_counts.stream_counts(spark, *args)) == [(5, 2)]
    last = [(11, at(4), at(4), 3, 2, "remove"), (11, at(4), at(4), 3, 2, "add"), (12, at(4), at(4), 5, None, "add")]
    write_events(spark, source, "part3", last)
    assert rows(live_counts.stream_counts(spark, *args)) == [(4, 0)]
    live_counts.update_counts(spark.createDataFrame(last, ev.EVENT_SCHEMA), 2, folder)  # the batch again
    assert rows(live_counts.stream_counts(spark, *args)) == [(4, 0)]
