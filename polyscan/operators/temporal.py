"""Triangles whose three connections were made within a limited time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polyscan.operators.triangles import triangles


def temporal_triangles(adds: DataFrame, within: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """(v1, v2, v3, bursts, first_closed) for each triangle whose sides were all connected `within` a time.

    `adds` (src, dst, event_time) has a row per connection made, in either
    direction. A burst is one connection per side, the last at most `within`
    after the first; first_closed is when the earliest burst was complete.

    Each burst is counted at its first connection: the numbers of later ones
    on the other two sides are multiplied, so bursts are never listed.
    Connections at the same time are taken in the order of the sides.
    """
    events = adds.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), F.unix_micros("event_time").alias("at"))
    ends = (("v1", "v2"), ("v1", "v3"), ("v2", "v3"))
    sides = F.array(*(F.struct(F.lit(i).alias("side"), F.col(a).alias("src"), F.col(b).alias("dst")) for i, (a, b) in enumerate(ends)))
    shape = ["v1", "v2", "v3"]
    placed = triangles(events.select("src", "dst")).select(*shape, F.inline(sides)).join(events, ["src", "dst"])

    span = within // dt.timedelta(microseconds=1)
    order = Window.partitionBy(*shape).orderBy("at")
    same_time_or_later, later = order.rangeBetween(0, span), order.rangeBetween(1, span)
    on = lambda i: F.when(F.col("side") == i, F.col("at"))
    counted = placed.select(
        *shape,
        "side",
        *(f(on(i)).over(frame).alias(f"{name}{i}_{late}") for i in range(3) for late, frame in enumerate((same_time_or_later, later)) for name, f in (("n", F.count), ("at", F.min))),
    )
    # After side s, sides above it may follow at the same time, and sides below it only later.
    partners = {s: [f"{i}_{int(i < s)}" for i in range(3) if i != s] for s in range(3)}
    pick = lambda value: F.coalesce(*(F.when(F.col("side") == s, value(*p)) for s, p in partners.items()))
    bursts = counted.select(
        *shape,
        pick(lambda a, b: F.col(f"n{a}") * F.col(f"n{b}")).alias("n"),
        pick(lambda a, b: F.greatest(f"at{a}", f"at{b}")).alias("closed"),
    )
    return bursts.where("n > 0").groupBy(*shape).agg(F.sum("n").alias("bursts"), F.timestamp_micros(F.min("closed")).alias("first_closed"))
