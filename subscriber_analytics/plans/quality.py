"""Data-quality reports over the raw feeds and the rows the cleaning rules reject.

Each report reads a feed once and computes all of its counts in one aggregation; nothing
stops the load, the reports only count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.dedup import dedup_by_key
from subscriber_analytics.plans.silver import valid_usage
from subscriber_analytics.sources.feeds import FEEDS, USAGE, Feed


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bad_value(feed: Feed) -> F.Column:
    if feed.name == "internet_usage":
        mb, minutes = F.col("data_used_mb"), F.col("session_duration_min")
        return mb.isNull() | (mb < 0) | minutes.isNull() | (minutes < 0)
    if feed.name == "recharge":
        return F.col("amount").isNull() | (F.col("amount") <= 0)
    return F.lit(False)


def raw_feed_validation(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each cleaning rule, per feed: four rules, zero counts included.

    ``raw`` maps feed names to their raw DataFrames. 'repeated_key' is rows minus distinct
    keys, with NULL counting as one key.
    """
    parts = []
    for feed in FEEDS:
        df = raw[feed.name]
        bad_date = (fn.is_unparseable(feed.date_column) if feed.date_column
                    else F.lit(False))
        key = F.col(feed.key)
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(feed.required).isNull()).alias("null_required"),
            F.count_if(_bad_value(feed)).alias("bad_value"),
            F.countDistinct(key).alias("keys"),
            F.max(key.isNull().cast("int")).alias("null_key"),
            F.count_if(bad_date).alias("bad_date"))
        repeated = (F.col("rows") - F.col("keys")
                    - F.coalesce(F.col("null_key"), F.lit(0))).alias("repeated_key")
        wide = counts.select(F.lit(feed.name).alias("feed"), "null_required", "bad_value",
                             repeated, "bad_date")
        parts.append(wide.unpivot("feed", ["null_required", "bad_value", "repeated_key",
                                           "bad_date"], "rule", "violating_rows"))
    out = _union_all(parts)
    return out.select("feed", "rule", F.col("violating_rows").cast("bigint"))


def null_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULL count and NULL share of every raw column (NaN and empty text are values)."""
    parts = []
    for feed in FEEDS:
        df = raw[feed.name]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        wide = df.agg(*aggs).withColumn("table_name", F.lit(feed.name))
        long = wide.unpivot(["table_name", "__rows"], df.columns, "column_name", "null_count")
        parts.append(long)
    out = _union_all(parts)
    return out.select("table_name", "column_name", F.col("__rows").alias("rows"),
                      F.col("null_count").cast("bigint"),
                      fn.ratio("null_count", "__rows").alias("null_fraction"))


def duplicate_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys delivered more than once: copies, and distinct versions among them.

    Rows are first counted per (key, whole row), which collapses exact copies in each task;
    a second aggregation per key then counts copies and versions.
    """
    parts = []
    for feed in FEEDS:
        df = raw[feed.name]
        others = [c for c in df.columns if c != feed.key]
        per_version = df.groupBy(feed.key, *others).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = (per_version.groupBy(feed.key)
                   .agg(F.sum("__copies").alias("copies"),
                        F.count(F.lit(1)).alias("versions"))
                   .where(F.col("copies") >= 2))
        parts.append(per_key.select(F.lit(feed.name).alias("feed"),
                                    F.col(feed.key).cast("bigint").alias("key_value"),
                                    F.col("copies").cast("bigint"),
                                    F.col("versions").cast("bigint")))
    return _union_all(parts)


def unparseable_dates_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Date texts that yield no date, per feed and text shape (digits shown as 9)."""
    parts = []
    for feed in FEEDS:
        if not feed.date_column:
            continue
        df = raw[feed.name]
        parts.append(df.where(fn.is_unparseable(feed.date_column))
                     .groupBy(fn.text_shape(feed.date_column).alias("shape"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(feed.name).alias("feed"), "shape", "rows"))
    return _union_all(parts)


def usage_quarantine(raw_usage: DataFrame) -> DataFrame:
    """Every raw session row the silver usage job drops, with the first rule it breaks.

    Valid rows that lose de-duplication are found without ranking each key's rows: valid
    rows are counted per whole row, the survivor per key is the same minimum the silver job
    keeps, and every copy except one copy of the survivor is quarantined.
    """
    mb, minutes = F.col("data_used_mb"), F.col("session_duration_min")
    reason = (F.when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
              .when(mb.isNull() | (mb < 0), F.lit("bad_data_used_mb"))
              .when(minutes.isNull() | (minutes < 0), F.lit("bad_duration")))
    cols = raw_usage.columns
    invalid = (raw_usage.withColumn("reason", reason).where(F.col("reason").isNotNull()))

    valid = valid_usage(raw_usage)
    order = [c for c in cols if c != USAGE.key]
    versions = valid.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    survivors = dedup_by_key(valid, USAGE.key, order_by=order).withColumn("__kept", F.lit(1))
    survivors = survivors.select(*[F.col(c).alias(f"__s_{c}") for c in cols], "__kept")
    cond = None
    for c in cols:
        test = versions[c].eqNullSafe(survivors[f"__s_{c}"])
        cond = test if cond is None else cond & test
    marked = versions.join(survivors, cond, "left")
    extra = F.col("__copies") - F.coalesce(F.col("__kept"), F.lit(0))
    losers = (marked.where(extra > 0)
              .select(*cols, F.explode(F.array_repeat(F.lit("repeated_key"), extra.cast("int")))
                      .alias("reason")))
    return invalid.select(*cols, "reason").unionByName(losers.select(*cols, "reason"))
