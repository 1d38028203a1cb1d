"""Approximate aggregates that use bounded memory per task at any data size.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), quantiles use its
Greenwald-Khanna summaries (``percentile_approx``), and frequent items its mergeable
frequent-items sketch (``approx_top_k``), so one pass over the data finds every item above a
share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.session import checkpoint_dir


def approx_distinct(c: str | Column, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values (standard error ``relative_error``)."""
    return F.approx_count_distinct(c, rsd=relative_error)


def approx_quantiles(c: str | Column, probabilities: Sequence[float],
                     accuracy: int = 10_000) -> Column:
    """Values present in the data whose rank is within n/accuracy of each probability."""
    return F.percentile_approx(c, list(probabilities), accuracy)


def frequent_items(df: DataFrame, column: str, support: float,
                   relative_error: float = 0.005) -> DataFrame:
    """Items of an integer column holding at least ``support`` of all rows, in one pass.

    Every task keeps a sketch of bounded size, so the result is one row per frequent item
    however many items there are. Counts are never too low, and too high by at most
    ``relative_error * support`` of all rows; NULL is no item but counts as a row.
    Returns (item, approx_count, share, n).
    """
    tracked = math.ceil(3.5 / (support * relative_error))
    most = 2 * math.ceil(1 / support)
    found = (df.select(F.col(column).cast("long").alias("item"))
             .agg(F.expr(f"approx_top_k(item, {most}, {max(tracked, most)})").alias("top"),
                  F.count(F.lit(1)).alias("n")))
    return (found.select("n", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(support) * F.col("n")))
            .select("item", F.col("count").cast("double").alias("approx_count"),
                    (F.col("count") / F.col("n")).alias("share"), "n"))


def hot_keys(df: DataFrame, column: str, share: float = 0.001,
             relative_error: float = 0.1) -> DataFrame:
    """Keys of an integer column holding at least ``share`` of the rows, with their ``share``.

    There are at most about 1/share of them. The result is checkpointed: both sides of a salted
    join must see the same keys and shares.
    """
    checkpoint_dir(df.sparkSession)
    found = frequent_items(df, column, share, relative_error)
    return found.select(F.col("item").alias(column), "share").checkpoint(eager=True)
