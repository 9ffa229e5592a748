"""Sessions: runs of events of one key without a long silence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def sessions(events: DataFrame, key: str, at: str, gap: int, first: Sequence[str] = (), chunk: int = HOUR) -> DataFrame:
    """(key, start, end, events, *first): the sessions of each key, which end after ``gap`` without an event.

    ``at`` holds epoch microseconds, as do ``gap`` and ``chunk``; rows without it are left out.  An event exactly
    ``gap`` after the one before starts a new session.  ``first`` names columns to take from a session's first
    event; of simultaneous events the one with the least values is first.

    The same step runs twice: it joins the events of a key within each ``chunk`` of time to short sessions, then those
    of a key to whole ones.  So the rows of a very busy key are spread over many tasks, and only one row
    for each of its chunks comes together."""
    rows = events.where(F.col(at).isNotNull()).select(
        key, F.floor(F.col(at) / chunk).alias("_chunk"), F.struct(F.col(at).alias("_at"), *first).alias("_first"),
        F.col(at).alias("_last"), F.lit(1).cast("bigint").alias("_n"))
    for group in ([key, "_chunk"], [key]):
        by_time = Window.partitionBy(*group).orderBy("_first", "_last")
        opens = F.coalesce(F.col("_first._at") - F.lag("_last").over(by_time) >= gap, F.lit(True))
        rows = rows.withColumn("_opens", opens.cast("int")) \
            .withColumn("_session", F.sum("_opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0))) \
            .groupBy(*group, "_session").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"))
    return rows.select(key, F.col("_first._at").alias("start"), F.col("_last").alias("end"), F.col("_n").alias("events"),
                       *[F.col(f"_first.{c}").alias(c) for c in first])
