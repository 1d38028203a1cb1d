"""Ordering, global top-k and top-k within groups.

A global top-k is ``orderBy().limit(k)``, which Spark runs as TakeOrderedAndProject: each task
keeps its own k best rows and only those reach the final merge, so no full sort happens.
Top-k per group filters ``row_number() <= k``, which Spark turns into a partial group limit
before the shuffle, so a hot group sends at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(measure: str | Column) -> Column:
    c = F.col(measure) if isinstance(measure, str) else measure
    return c.desc_nulls_last()


def sort_desc(df: DataFrame, measure: str, ties: Sequence[str] = ()) -> DataFrame:
    """Largest first, NULL last; ties broken by ``ties`` ascending, NULL last."""
    return df.orderBy(_desc(measure), *[F.col(t).asc_nulls_last() for t in ties])


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest measure (NaN ranks above every number)."""
    return sort_desc(df, measure, ties).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str, k: int,
                    ties: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest measure within each group, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(_desc(measure),
                                           *[F.col(t).asc_nulls_last() for t in ties])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Up to n rows, for a quick look; ``order_by`` makes the choice repeatable."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)
