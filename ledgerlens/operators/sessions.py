"""Sessionisation of per-key event times without whole-key windows.

A session is a run of events of one key whose consecutive gaps are at most
``gap`` seconds. The direct plan -- one window per key ordered by time --
sends every event of a key to one task, and an exchange wallet can own a
third of all transactions. Here the per-key order is split into (key, chunk)
windows, where a chunk is a fixed span of time; because events are first
reduced to distinct (key, second) points, a chunk holds at most ``chunk``
rows however hot the key. What crosses chunk borders -- the gap before a
chunk's first event and the session still open when a chunk starts -- is
resolved on a per-chunk summary, one row per (key, chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir


def sessionize(points: DataFrame, key: str, ts: str, gap: int, chunk: int = 86400) -> DataFrame:
    """Group ``points`` (one row per event) into sessions.

    Returns ``key, session_start, session_end, n_events`` with start and end
    as epoch seconds. Events of the same second share a session.
    """
    pts = points.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n")).withColumn("_c", F.floor(F.col(ts) / chunk))

    in_chunk = Window.partitionBy(key, "_c").orderBy(ts)
    # Both the chunk summary and the per-point pass read these points; a
    # reliable checkpoint computes them once instead of once per branch.
    shared_dir(points.sparkSession)
    pts = pts.withColumn("_prev", F.lag(ts).over(in_chunk)).checkpoint()
    inner_start = F.when(F.col("_prev").isNotNull() & (F.col(ts) - F.col("_prev") > gap), F.col(ts))

    # One summary row per (key, chunk): its first and last event and its
    # latest session start found inside the chunk.
    summary = pts.groupBy(key, "_c").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max(inner_start).alias("_inner")
    )
    by_chunk = Window.partitionBy(key).orderBy("_c")
    prev_last = F.lag("_last").over(by_chunk)
    summary = summary.withColumn("_prev_last", prev_last).withColumn(
        "_opens", F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap)
    )
    latest_in_chunk = F.coalesce(F.col("_inner"), F.when(F.col("_opens"), F.col("_first")))
    summary = summary.withColumn("_latest", latest_in_chunk).withColumn(
        "_carried", F.max("_latest").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
    )

    pts = pts.join(summary.select(key, "_c", "_prev_last", "_carried"), [key, "_c"], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    pts = pts.withColumn("_start", F.when(prev.isNull() | (F.col(ts) - prev > gap), F.col(ts)))
    open_here = F.max("_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pts = pts.withColumn("session_start", F.coalesce(open_here, F.col("_carried")))

    return pts.groupBy(key, "session_start").agg(F.max(ts).alias("session_end"), F.sum("_n").alias("n_events"))
