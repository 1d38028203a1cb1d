"""Running sums over groups of any size, without bringing a group into one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 100_000
LEAST_PARTS = 64


def part_bits(rows: int) -> int:
    """Leading bits of a 64-bit hash that cut ``rows`` into parts of about 100,000 rows."""
    return math.ceil(math.log2(max(LEAST_PARTS, rows / ROWS_PER_PART)))


def running_sum(df: DataFrame, within: list[str], key: str, value: str, name: str,
                rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before.

    Rows are ordered by the hash ``key``, then by ``value``. Its leading bits cut each group into
    parts of consecutive rows; the sums of earlier parts are added to those within a part.
    ``within`` columns hold no nulls; ``rows`` is about how many rows there are.
    """
    parted = df.withColumn("_part", F.shiftright(key, 64 - part_bits(rows)))
    keys = [*within, "_part"]
    earlier = (Window.partitionBy(*within).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (parted.groupBy(*keys).agg(F.sum(value).alias("_sum"))
               .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    inside = (Window.partitionBy(*keys).orderBy(key, value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (parted.join(offsets, keys)
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_part", "_offset"))
