"""Active subscribers of any period, from one stored summary per day.

A day's summary is a sketch of the subscribers seen that day. Sketches can be merged, so a
subscriber who is active on several days of a period counts once, and no session is read again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches of 2^16 cells (64 KB) have a standard error of 0.4%.
CELLS_LOG2 = 16
WEEK, MONTH = 7, 30


def daily_summaries(usage: DataFrame) -> DataFrame:
    """``day``, its number of ``sessions`` and the sketch of its ``subscribers``."""
    return (usage.where("usage_date IS NOT NULL").groupBy(F.col("usage_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.hll_sketch_agg("customer_id", CELLS_LOG2).alias("subscribers")))


def _estimate(sketches: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0)).cast("double")


def active_between(summaries: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """One row with the sessions and the estimated ``subscribers`` active from ``first`` to
    ``last``, both included."""
    return summaries.where(F.col("day").between(first, last)).agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"),
        _estimate(F.col("subscribers")).alias("subscribers"))


def rolling_active_subscribers(summaries: DataFrame) -> DataFrame:
    """Sessions of each day, and subscribers active on it and in the 7 and 30 days up to it.

    Every summary is sent to the days whose periods hold it; days without sessions get no row.
    """
    ahead = F.sequence(F.lit(0), F.lit(MONTH - 1))
    sent = (summaries.select("sessions", "subscribers", "day", F.explode(ahead).alias("ahead"))
            .withColumn("day", F.date_add("day", F.col("ahead"))))

    def within(days: int) -> Column:
        return _estimate(F.when(F.col("ahead") < days, F.col("subscribers")))

    return (sent.groupBy("day")
            .agg(F.sum(F.when(F.col("ahead") == 0, F.col("sessions"))).alias("sessions"),
                 within(1).alias("daily"), within(WEEK).alias("weekly"),
                 within(MONTH).alias("monthly"))
            .where("sessions IS NOT NULL"))
