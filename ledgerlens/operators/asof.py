"""As-of lookups: the latest event before each moment.

No range join: moments and events are put in one time order. That order is cut
into periods, so no task sorts the whole time line, and each period starts with
the last event of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seconds of time line in one group.
PERIOD = 86_400


def latest_before(moments: DataFrame, events: DataFrame, time: str, period: int = PERIOD) -> DataFrame:
    """Each distinct value of ``moments[time]`` with the ``latest`` event before it.

    ``time`` is a whole number in both tables. ``latest`` is a struct of the event's
    ``time`` and its other columns, null if no event comes earlier; events of equal
    time are ranked by their other columns in order, the greatest first. Null times
    are left out.
    """
    event = F.struct(time, *[c for c in events.columns if c != time])
    marks = events.where(F.col(time).isNotNull()).groupBy(time).agg(F.max(event).alias("event"))
    asked = moments.select(time).where(F.col(time).isNotNull()).distinct()
    line = marks.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    line = line.withColumn("_period", F.floor(F.col(time) / period))
    # One row a period: a century of days is 36,525 rows.
    days = line.groupBy("_period").agg(F.max("event").alias("event"))
    before = F.max("event").over(Window.orderBy("_period").rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select("_period", before.alias("carried"))
    within = F.max("event").over(Window.partitionBy("_period").orderBy(time).rangeBetween(Window.unboundedPreceding, -1))
    found = line.withColumn("within", within).where("asked").join(F.broadcast(carried), "_period")
    return found.select(time, F.coalesce("within", "carried").alias("latest"))
