"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.operators.joins import salted_lookup_join
from subscriber_analytics.session import checkpoint_dir

# Groups with more than this share of all rows are spread over several tasks.
LARGE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Add to every row the columns of its group.

    ``groups`` has one row per ``key`` and its number of rows as ``size``. At most ``1 / LARGE``
    groups can be large if ``total`` rows are, so their list is small; their rows are dealt over
    copies of the group's one row.
    """
    share = F.col("size") / F.lit(max(1, total))
    large = groups.where(share > LARGE).select(key, share.alias("share"))
    return salted_lookup_join(rows, groups.drop("size"), key, None, large, how="inner")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes but those.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and loops don't matter.
    Links are rewired in turns, first towards the least neighbour of all, then towards the least
    of the smaller ones, until every node points at its component's smallest. Few turns suffice
    and no large neighbourhood is gathered in one place: only its minimum is.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct().checkpoint())
    before, total = None, 2 * links.count()
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"),
                                      F.count("*").alias("size"))
        large = (join_groups(both.where("b > a"), least, "a", total)
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("size"))
        small = (join_groups(large, least, "a", total).where("b <> m")
                 .select(F.col("b").alias("a"), "m").union(least.select("a", "m")).toDF("a", "b"))
        links = small.where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "component")
        before, total = now, 2 * now[0]
