"""Date parsing for the raw feeds, whose dates arrive as text in several shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.functions._cols import ColumnOrName, col

# A text is a date when it starts with yyyy-MM-dd, optionally followed by a space or 'T' and a time.
ISO_DATE_PREFIX = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?$"
# 'yyyy-MM-dd HH:mm:ss': a date, one space and a time.
DATE_SPACE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
BARE_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(c: ColumnOrName, strict: bool = False) -> Column:
    """The date at the start of the text, or NULL for any other shape (empty text included).

    With ``strict=True`` a non-NULL text that yields no date raises an error instead.
    """
    text = col(c)
    parsed = F.when(text.rlike(ISO_DATE_PREFIX),
                    F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    if strict:
        return F.when(text.isNotNull() & parsed.isNull(),
                      F.raise_error(F.concat(F.lit("unparseable date: "), text))
                      ).otherwise(parsed)
    return parsed


def is_unparseable(c: ColumnOrName) -> Column:
    """True when the text is present but yields no date by the silver rule."""
    return col(c).isNotNull() & parse_date(c).isNull()


def parse_session_time(c: ColumnOrName) -> Column:
    """Wall-clock time (no time zone) of a 'yyyy-MM-dd HH:mm:ss' text or of a bare date
    (midnight); NULL for other shapes and impossible dates.

    Differences between such values are free of daylight-saving jumps, whatever the session
    time zone.
    """
    text = col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    zero = F.lit(0)
    full = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                    part(15, 2), part(18, 2))
    midnight = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), zero, zero, zero)
    return F.when(text.rlike(DATE_SPACE_TIME), full).when(text.rlike(BARE_DATE), midnight)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """(end - start) in hours, as a fraction."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3_600_000_000.0)


def hour_of_day(c: ColumnOrName) -> Column:
    """The HH part of a 'yyyy-MM-dd HH:mm:ss' text (0-23), NULL for other shapes."""
    text = col(c)
    hour = F.substring(text, 12, 2).cast("int")
    return F.when(text.rlike(DATE_SPACE_TIME) & hour.between(0, 23), hour)


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col(c), "month")
