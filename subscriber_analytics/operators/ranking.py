"""Ranks and running maxima that stay parallel when one group or the whole table is large.

Both operators range-partition the rows by (group, order), work inside each range partition,
and carry a small per-partition summary (one row per partition and group) across partition
boundaries. A group holding a third of all rows is therefore spread over many tasks instead
of being sorted by one. The partitioned rows are checkpointed so that the summary and the
per-row pass see exactly the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from subscriber_analytics.session import checkpoint_dir

_PART = "__part"


def _range_partitioned(df: DataFrame, order: list, partitions: int | None,
                       checkpoint: bool) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    if checkpoint:
        checkpoint_dir(spark)
        ranged = ranged.checkpoint(eager=True)
    return ranged


def rank_within_groups(df: DataFrame, group: str, measure: str, rank_col: str = "rank",
                       size_col: str | None = None, partitions: int | None = None,
                       checkpoint: bool = True) -> DataFrame:
    """Competition rank by ``measure`` descending within ``group`` (equal values share a rank).

    rank = 1 + rows of the same group with a strictly larger measure; NaN counts as larger
    than every number and equal to NaN. ``size_col`` adds the group's row count.
    """
    order = [F.col(group).asc_nulls_last(), F.col(measure).desc_nulls_last()]
    ranged = _range_partitioned(df, order, partitions, checkpoint)
    sizes = ranged.groupBy(_PART, group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    summary = sizes.select(
        _PART, group,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(group)).alias("__size"))
    local = Window.partitionBy(_PART, group).orderBy(F.col(measure).desc_nulls_last())
    ranked = ranged.withColumn("__local", F.rank().over(local))
    summary = _small(summary.withColumnRenamed(_PART, "__s_part")
                     .withColumnRenamed(group, "__s_group"))
    cond = ((ranked[_PART] == summary["__s_part"])
            & ranked[group].eqNullSafe(summary["__s_group"]))
    joined = ranked.join(summary, cond).drop("__s_part", "__s_group")
    out = joined.withColumn(rank_col, F.col("__offset") + F.col("__local"))
    if size_col:
        out = out.withColumn(size_col, F.col("__size"))
    return out.drop(_PART, "__local", "__offset", "__size")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       partitions: int | None = None, checkpoint: bool = True) -> DataFrame:
    """For each row, the largest ``value_col`` among rows with a strictly smaller ``order_col``.

    An exclusive prefix maximum over the whole table, computed per range partition and
    carried across partitions through a summary of one row per partition.
    """
    ranged = _range_partitioned(df, [F.col(order_col).asc_nulls_last()], partitions, checkpoint)
    per_part = ranged.groupBy(_PART).agg(F.max(value_col).alias("__part_max"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(_PART, F.max("__part_max").over(earlier).alias("__carry"))
    local = (Window.partitionBy(_PART).orderBy(F.col(order_col))
             .rangeBetween(Window.unboundedPreceding, -1))
    with_local = ranged.withColumn("__local", F.max(value_col).over(local))
    joined = with_local.join(_small(carry), _PART)
    return (joined.withColumn(out_col, F.greatest("__local", "__carry"))
            .drop(_PART, "__local", "__carry"))


def _small(summary: DataFrame) -> DataFrame:
    """Per-partition summaries hold one row per partition and group: broadcast when small."""
    return bounded_broadcast(summary, DEFAULT_BROADCAST_ROWS)


def previous_in_group(df: DataFrame, group: str, order: list[str], value: str, out_col: str,
                      partitions: int | None = None, checkpoint: bool = True) -> DataFrame:
    """For each row, ``value`` of the row just before it within ``group`` by ``order``.

    ``order`` must be unique within a group and free of NULL. Rows are range-partitioned by
    (group, order); inside a partition a window looks one row back. A partition boundary cuts
    at most one group, so the only value that must cross it is the last row of the previous
    non-empty partition: a summary of one row per partition carries it.
    """
    keys = [F.col(group).asc_nulls_last(), *[F.col(c).asc() for c in order]]
    ranged = _range_partitioned(df, keys, partitions, checkpoint)
    position = F.struct(*[F.col(c) for c in order])
    per_part = ranged.groupBy(_PART).agg(
        F.max_by(F.col(group), F.struct(F.col(group).isNull(), F.col(group), position))
        .alias("__last_group"),
        F.max_by(F.col(value), F.struct(F.col(group).isNull(), F.col(group), position))
        .alias("__last_value"))
    earlier = Window.orderBy(_PART)
    carry = per_part.select(_PART, F.lag("__last_group").over(earlier).alias("__carry_group"),
                            F.lag("__last_value").over(earlier).alias("__carry_value"))
    local = Window.partitionBy(_PART, group).orderBy(*[F.col(c) for c in order])
    with_local = ranged.withColumns({"__prev": F.lag(value).over(local),
                                     "__rn": F.row_number().over(local)})
    joined = with_local.join(_small(carry), _PART)
    from_earlier = F.when((F.col("__rn") == 1)
                          & F.col(group).eqNullSafe(F.col("__carry_group")),
                          F.col("__carry_value"))
    result = joined.withColumn(out_col, F.when(F.col("__rn") > 1, F.col("__prev"))
                               .otherwise(from_earlier))
    return result.drop(_PART, "__prev", "__rn", "__carry_group", "__carry_value")
