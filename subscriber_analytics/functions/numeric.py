"""Numeric columns: unit conversion, revenue and exact percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.functions._cols import ColumnOrName, col

# Megabytes per gigabyte in the usage feed.
MB_PER_GB = 1024


def mb_to_gb(c: ColumnOrName) -> Column:
    """Megabytes to gigabytes, rounded half up to 2 decimals per value (NaN stays NaN)."""
    return F.round(col(c) / F.lit(MB_PER_GB), 2)


def net_revenue(amount: ColumnOrName, cashback: ColumnOrName) -> Column:
    """Amount paid minus cashback; negative when the cashback exceeds the amount."""
    return col(amount) - col(cashback)


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """100 * part / whole in exact decimal arithmetic, rounded half up to 2 places.

    NULL when ``whole`` is zero or NULL; the result type is decimal(27,2).
    """
    scaled = col(part) * F.lit(Decimal("100.0"))
    return F.round(F.try_divide(scaled, col(whole)), 2).cast("decimal(27,2)")


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """part / whole as a double, NULL when whole is zero or NULL."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double"))


def sum_hundredths(c: ColumnOrName) -> Column:
    """Exact sum of values carrying at most two decimals, such as rounded gigabytes.

    Values are added as whole hundredths in 64-bit integers, so the total does not depend on
    the order in which tasks add rows up; a NaN value makes the total NaN.
    """
    c = col(c)
    hundredths = F.sum(F.when(~F.isnan(c), F.round(c * 100).cast("long")))
    return F.when(F.max(F.isnan(c)), F.lit(float("nan"))).otherwise(hundredths / F.lit(100.0))


# Exact sums of money: 18 decimals and up to 20 integer digits, enough for any double that
# carries a currency amount.
EXACT_DECIMAL = "decimal(38,18)"


def decimal_parts(c: ColumnOrName) -> tuple[Column, Column]:
    """Partial aggregates of an exact sum: (decimal sum of the non-NaN values, any NaN).

    Each double enters as the decimal of its shortest text form, so the total does not depend
    on the order in which tasks add rows up. Combine partials with ``sum`` and ``max`` and
    finish with ``decimal_total``.
    """
    c = col(c)
    return (F.sum(F.when(~F.isnan(c), c).cast(EXACT_DECIMAL)), F.max(F.isnan(c)))


def decimal_total(decimal_sum: ColumnOrName, has_nan: ColumnOrName) -> Column:
    """Finish an exact sum as a double (NaN when any value was NaN, NULL over no values)."""
    return F.when(col(has_nan), F.lit(float("nan"))).otherwise(col(decimal_sum).cast("double"))


def exact_sum(c: ColumnOrName) -> Column:
    """Sum of doubles computed exactly in decimal and rounded once to a double."""
    total, has_nan = decimal_parts(c)
    return decimal_total(total, has_nan)


def hundredths_parts(c: ColumnOrName) -> tuple[Column, Column]:
    """Partial aggregates of an exact two-decimal sum: (sum of whole hundredths, any NaN).

    Combine partials with ``sum`` and ``max`` and finish with ``hundredths_total``; this lets
    facts be summed per customer first and per any customer attribute afterwards, exactly.
    """
    c = col(c)
    return (F.sum(F.when(~F.isnan(c), F.round(c * 100).cast("long"))), F.max(F.isnan(c)))


def hundredths_total(hundredths: ColumnOrName, has_nan: ColumnOrName) -> Column:
    """Finish an exact two-decimal sum from combined partials (NaN when any value was NaN)."""
    return F.when(col(has_nan), F.lit(float("nan"))).otherwise(col(hundredths) / F.lit(100.0))
