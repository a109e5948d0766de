"""Users' events in time order, cut into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groupsort.sources.storage import stored

_PAUSE = "INTERVAL '24' HOUR"  # a longer one ends a visit


def user_visits(events: DataFrame) -> DataFrame:
    """``(user_id, visit, started_at, ended_at, n_events, path)``: each visit with its event types in time order.

    A visit ends where more than 24 hours pass before the user's next event.
    ``path`` orders events by ``ts``, ``event_id``, then type; null types stay
    in it, first among ties.  Rows alike in every column are one event, and rows
    without user or time are none.

    Events of one day never lie more than 24 hours apart, so visits only end
    between days.  They are found from one row for each user and day, and even a
    very busy user's events are gathered day by day, then visit by visit.
    """
    found = events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct().select(
        "user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "event_id", "event_type")
    days = stored(found.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.sort_array(F.collect_list(F.struct("ts", "event_id", "event_type"))).alias("events")), "user-days")

    in_order = Window.partitionBy("user_id").orderBy("day")
    pause_before = F.col("first") > F.lag("last").over(in_order) + F.expr(_PAUSE)
    opens = days.select("user_id", "day", F.coalesce(pause_before, F.lit(True)).cast("long").alias("opens"))
    visits = opens.select("user_id", "day", F.sum("opens").over(in_order).alias("visit"))

    types = F.transform("events", lambda e: e["event_type"])
    parts = F.sort_array(F.collect_list(F.struct("day", types.alias("types"))))
    return days.join(visits, ["user_id", "day"]).groupBy("user_id", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum(F.size("events")).alias("n_events"),
        F.flatten(F.transform(parts, lambda part: part["types"])).alias("path"))
