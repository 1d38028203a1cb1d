"""Text cleaning columns. Each maps NULL to NULL and stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.functions._cols import ColumnOrName, col


def clean_title(c: ColumnOrName) -> Column:
    """Strip spaces (tabs stay), then capitalise each space-separated word.

    'SIM issue' becomes 'Sim Issue', '5G max' becomes '5g Max', 'mary-ann' becomes 'Mary-ann'.
    """
    return F.initcap(F.trim(col(c)))


def clean_lower(c: ColumnOrName) -> Column:
    """Strip spaces and lower-case, as e-mail addresses are compared."""
    return F.lower(F.trim(col(c)))


def clean_upper(c: ColumnOrName) -> Column:
    """Strip spaces and upper-case, for codes such as network type, channel and status."""
    return F.upper(F.trim(col(c)))


def words(c: ColumnOrName) -> Column:
    """Maximal runs of non-whitespace characters of the lower-cased text, as an array."""
    return F.filter(F.split(F.lower(col(c)), r"\s+"), lambda w: F.length(w) > 0)


def text_shape(c: ColumnOrName) -> Column:
    """The text with every digit replaced by '9', e.g. '31/01/2024' -> '99/99/9999'."""
    return F.regexp_replace(col(c), "[0-9]", "9")
