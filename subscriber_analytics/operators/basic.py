"""Row filters, projections and fills used by the cleaning jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Project in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place or append new ones, in one projection."""
    return df.withColumns(dict(exprs))


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is present."""
    cond = None
    for c in cols:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def require_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows with every listed value >= 0: zero stays, NULL goes, NaN passes."""
    cond = None
    for c in cols:
        test = F.col(c) >= 0
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def require_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows with every listed value > 0: zero and NULL go."""
    cond = None
    for c in cols:
        test = F.col(c) > 0
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL per column (and NaN for floating-point columns)."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.fillna(present) if present else df
