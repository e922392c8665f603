"""User sessions: runs of activity separated by more than a gap of inactivity.

Events of a user that lie in one stretch of time as long as the gap always share a session. So
events are first summed up per user and stretch, which combines them before they leave a task,
and only these intervals are put in time order: a load-test user weighs no more than anyone who is
always active.

Merging two sets of intervals that overlap or lie within the gap gives the sessions of the union of
their events, which is how a stream folds late events into stored sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 1800


def activity_intervals(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Events (user_id, event_ts; nulls are ignored) summed up as intervals that no session splits:
    user_id, session_start, session_end, events."""
    micros, stretch = F.unix_micros("event_ts"), max(gap_seconds * 1_000_000, 1)
    return (events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
            .select("user_id", "event_ts", F.call_function("div", micros, F.lit(stretch)).alias("stretch"), (micros < 0).alias("before_1970"))
            .groupBy("user_id", "stretch", "before_1970")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("events"))
            .drop("stretch", "before_1970"))


def sessionize(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """events: user_id, event_ts (null users are ignored). One row per session:
    user_id, session_index (from 1), session_start, session_end, events."""
    return merge_intervals(activity_intervals(events, gap_seconds), gap_seconds)


def merge_intervals(sessions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge session intervals (user_id, session_start, session_end, events) that overlap
    or lie within the gap; returns the merged sessions numbered from 1 per user."""
    w = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prior_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = sessions.withColumn(
        "start", (prior_end.isNull() | (F.unix_micros("session_start") - F.unix_micros(prior_end) > gap_seconds * 1_000_000)).cast("int"))
    grouped = flagged.withColumn("group", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.groupBy("user_id", "group")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("events").alias("events"))
            .select("user_id", F.col("group").cast("bigint").alias("session_index"),
                    "session_start", "session_end", "events"))
