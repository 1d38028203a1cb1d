"""Daily and monthly series: spike detection against a trailing baseline and trend forecasts.

Series are aggregated per group and period first, so every window below runs over one row
per group and day (or month), never over raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spikes_over_baseline(daily: DataFrame, group: Sequence[str], day: str, value: str,
                         baseline_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose value exceeds mean + sigmas * population std of the previous days.

    ``daily`` holds one row per group and day; days without a row count as 0 in the
    baseline, so no calendar needs to be generated: the window sums over the rows present and
    divides by the number of days. A day is judged only when its whole baseline lies on or
    after the group's first day.
    """
    day_no = F.datediff(F.col(day), F.lit("1970-01-01"))
    df = daily.withColumn("__day", day_no)
    trailing = (Window.partitionBy(*group).orderBy("__day")
                .rangeBetween(-baseline_days, -1))
    whole = Window.partitionBy(*group)
    df = df.withColumns({
        "__s": F.coalesce(F.sum(value).over(trailing), F.lit(0.0)),
        "__s2": F.coalesce(F.sum(F.col(value) * F.col(value)).over(trailing), F.lit(0.0)),
        "__first": F.min("__day").over(whole),
    })
    mean = F.col("__s") / F.lit(float(baseline_days))
    var = F.col("__s2") / F.lit(float(baseline_days)) - mean * mean
    df = df.withColumns({"baseline_mean": mean,
                         "baseline_std": F.sqrt(F.greatest(var, F.lit(0.0)))})
    judged = df.where(F.col("__day") - baseline_days >= F.col("__first"))
    spikes = judged.where(F.col(value) > F.col("baseline_mean")
                          + F.lit(sigmas) * F.col("baseline_std"))
    return spikes.drop("__day", "__s", "__s2", "__first")


def linear_trend_forecast(monthly: DataFrame, group: Sequence[str], month: str, value: str,
                          last_month: Column, horizon: int = 3) -> DataFrame:
    """Least-squares line through each group's monthly values, read off for the ``horizon``
    months after ``last_month``, which are the same for every group.

    Fit with the built-in regression aggregates over one row per group and month; returns
    group columns, the forecast month (first day), the forecast value and the months fitted.
    """
    def index(day: Column) -> Column:
        return F.months_between(day, F.lit("1970-01-01")).cast("int")

    fit = (monthly.withColumn("__m", index(F.col(month)))
           .groupBy(*group)
           .agg(F.regr_slope(F.col(value), F.col("__m")).alias("slope"),
                F.regr_intercept(F.col(value), F.col("__m")).alias("intercept"),
                F.avg(value).alias("__mean"),
                F.count(F.lit(1)).alias("months_fitted")))
    ahead = (fit.withColumn("__step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn(month, F.add_months(last_month, F.col("__step"))))
    line = F.col("intercept") + F.col("slope") * index(F.col(month))
    predicted = F.coalesce(line, F.col("__mean"))
    return ahead.select(*group, month, predicted.alias(f"forecast_{value}"), "months_fitted")
