"""Streaming jobs over the session and payment feeds.

Each job reads its feed as a stream and handles every micro-batch in ``foreachBatch``:

1. the batch's valid rows are merged into a keyed silver store with the silver rule (the
   row that sorts first wins, whatever the arrival order), touching only the key ranges
   present in the batch;
2. a derived view (daily totals, alerts) is recomputed for exactly those ranges and the
   matching folders of the view are replaced.

Progress is kept in the stream checkpoint, so a restart resumes with the first batch not yet
committed. Both steps are idempotent (merging the same rows again, or recomputing the same
ranges, changes nothing), so a batch replayed after a failure is neither lost nor counted
twice. Late rows simply land in their own day whenever they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.dedup import dedup_by_key
from subscriber_analytics.plans import silver
from subscriber_analytics.plans.layers import Layers
from subscriber_analytics.plans.refresh import (
    RAW_NETWORK, merge_usage_batch, silver_usage_store_rows,
)
from subscriber_analytics.session import checkpoint_dir, join_path
from subscriber_analytics.sources.bucketed import BUCKET, SPAN, BucketedTable, overwrite_buckets
from subscriber_analytics.sources.feeds import RECHARGE, USAGE
from subscriber_analytics.streaming.feeds import stream_feed, stream_locations

SENTINEL = "is_placeholder"
# Money columns summed per day by the revenue stream, exactly.
MONEY = ("net_revenue", "amount", "cashback")
RAW_ROW = "raw_row"


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None],
               checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Run ``handle`` on each micro-batch.

    Without ``every`` everything available now is processed and the call returns when done;
    with an interval such as ``"1 minute"`` the query keeps running on that trigger and its
    handle is returned for the caller to monitor and stop.
    """
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def _with_placeholders(view: DataFrame, touched: list[int], spark: SparkSession) -> DataFrame:
    """Add one placeholder row per touched range, so a range left empty is still replaced."""
    marks = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} bigint")
    empty = {c: F.lit(None).cast(view.schema[c].dataType) for c in view.columns if c != BUCKET}
    placeholders = marks.select(*[empty[c].alias(c) if c != BUCKET else F.col(BUCKET)
                                  for c in view.columns], F.lit(True).alias(SENTINEL))
    return view.withColumn(SENTINEL, F.lit(False)).unionByName(placeholders)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _read_view(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The stored view without placeholders, or ``empty`` when no batch has written it yet."""
    if not _exists(spark, path):
        return empty
    return spark.read.parquet(path).where(~F.col(SENTINEL)).drop(SENTINEL, BUCKET)


def _no_rows(spark: SparkSession, feed) -> DataFrame:
    return spark.createDataFrame([], feed.schema())


def _empty_usage_store(spark: SparkSession) -> DataFrame:
    return silver_usage_store_rows(_no_rows(spark, USAGE)).withColumn(BUCKET, F.lit(0))


def _store_rows(table: BucketedTable, touched: list[int]) -> DataFrame:
    return (table.spark.read.parquet(table.path).where(F.col(BUCKET).isin(touched)))


# session feed -----------------------------------------------------------------------------
def usage_stream_ingest(spark: SparkSession, source_dir: str, span: int = SPAN,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a silver usage table current from the session feed read as a stream."""
    table_path, state = stream_locations(spark, "usage_stream_ingest", source_dir)
    table = BucketedTable(spark, join_path(table_path, "silver_usage"), USAGE.key, span)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_usage_batch(table, batch)

    run_stream(stream_feed(spark, source_dir, USAGE, max_files_per_trigger), handle,
               join_path(state, "source"))
    if not table.exists():
        return _empty_usage_store(spark).drop(BUCKET, RAW_NETWORK)
    return table.read().drop(RAW_NETWORK)


def start_usage_ingest(spark: SparkSession, source_dir: str, every: str = "1 minute",
                       span: int = SPAN,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep silver usage current continuously: new session files are merged every ``every``.

    Shares its table and progress with ``usage_stream_ingest`` for the same source, so the
    two can take turns; read the table with ``usage_stream_ingest`` or ``BucketedTable``.
    """
    table_path, state = stream_locations(spark, "usage_stream_ingest", source_dir)
    table = BucketedTable(spark, join_path(table_path, "silver_usage"), USAGE.key, span)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_usage_batch(table, batch)

    return run_stream(stream_feed(spark, source_dir, USAGE, max_files_per_trigger), handle,
                      join_path(state, "source"), every)


def daily_usage_partials(rows: DataFrame) -> DataFrame:
    """Per key range, customer and day: sessions, exact gigabytes (hundredths), NaN flag, minutes."""
    gb = F.col("data_used_gb")
    return (rows.where(F.col("usage_date").isNotNull())
            .groupBy(BUCKET, "customer_id", "usage_date")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.when(~F.isnan(gb), F.round(gb * 100).cast("long"))).alias("hundredths"),
                 F.max(F.isnan(gb)).alias("has_nan"),
                 F.sum("session_duration_min").cast("bigint").alias("total_minutes")))


def daily_usage_stream(spark: SparkSession, source_dir: str, span: int = SPAN,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer daily data totals from the session feed read as a stream."""
    table_path, state = stream_locations(spark, "daily_usage_stream", source_dir)
    table = BucketedTable(spark, join_path(table_path, "silver_usage"), USAGE.key, span)
    view_path = join_path(table_path, "daily_partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = merge_usage_batch(table, batch)
        if touched:
            partials = daily_usage_partials(_store_rows(table, touched))
            overwrite_buckets(_with_placeholders(partials, touched, spark), view_path)

    run_stream(stream_feed(spark, source_dir, USAGE, max_files_per_trigger), handle,
               join_path(state, "source"))
    empty = daily_usage_partials(_empty_usage_store(spark)).drop(BUCKET)
    partials = _read_view(spark, view_path, empty)
    total = F.sum("hundredths") / F.lit(100.0)
    return (partials.groupBy("customer_id", "usage_date")
            .agg(F.sum("sessions").cast("bigint").alias("sessions"),
                 F.when(F.max("has_nan"), F.lit(float("nan"))).otherwise(total)
                 .alias("total_data_gb"),
                 F.sum("total_minutes").cast("bigint").alias("total_minutes")))


def heavy_session_alerts(spark: SparkSession, source_dir: str, threshold_gb: float = 5.0,
                         span: int = SPAN, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per silver session of ``threshold_gb`` or more, with the current plan quota.

    Alerts are kept per key range and recomputed when a range changes, so each session
    has at most one alert, also across restarts and late replacements.
    """
    table_path, state = stream_locations(spark, "heavy_session_alerts", source_dir)
    table = BucketedTable(spark, join_path(table_path, "silver_usage"), USAGE.key, span)
    view_path = join_path(table_path, "alerts")
    layers = Layers(spark, source_dir)
    quota = (layers.customers.select("customer_id", F.col("plan_id").alias("current_plan_id"))
             .join(layers.plans.select(F.col("plan_id").alias("current_plan_id"),
                                       "data_quota_gb"), "current_plan_id", "left"))
    checkpoint_dir(spark)
    quota = quota.checkpoint(eager=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = merge_usage_batch(table, batch)
        if not touched:
            return
        heavy = (_store_rows(table, touched)
                 .where(~F.isnan("data_used_gb") & (F.col("data_used_gb") >= threshold_gb))
                 .select(BUCKET, "usage_id", "customer_id", "data_used_gb"))
        alerts = heavy.join(quota, "customer_id", "left").select(
            BUCKET, "usage_id", "customer_id", "data_used_gb", "current_plan_id",
            "data_quota_gb")
        overwrite_buckets(_with_placeholders(alerts, touched, spark), view_path)

    run_stream(stream_feed(spark, source_dir, USAGE, max_files_per_trigger), handle,
               join_path(state, "source"))
    empty = spark.createDataFrame([], "usage_id bigint, customer_id bigint, data_used_gb double, "
                                      "current_plan_id bigint, data_quota_gb double")
    return _read_view(spark, view_path, empty)


def monthly_usage_partials(rows: DataFrame) -> DataFrame:
    """Per key range, customer and month: exact data use in hundredths of a gigabyte."""
    return (_countable(rows).groupBy(BUCKET, "customer_id", "month")
            .agg(F.sum("hundredths").alias("hundredths")))


def _countable(rows: DataFrame) -> DataFrame:
    """Sessions that count toward a month's quota: with an id, a day and a known amount of data."""
    gb = F.col("data_used_gb")
    return (rows.where(F.col("usage_id").isNotNull() & F.col("usage_date").isNotNull()
                       & ~F.isnan(gb))
            .select(BUCKET, "usage_id", "customer_id",
                    F.trunc("usage_date", "month").alias("month"),
                    F.round(gb * 100).cast("long").alias("hundredths")))


def quota_crossings(sessions: DataFrame, partials: DataFrame, quotas: DataFrame) -> DataFrame:
    """The session with which each subscriber's use of a month first passed the quota.

    Running totals go by session id. Totals per key range (``partials``) tell in which range a quota
    was passed; only there are single sessions added up, so the largest account costs no more than
    one range of sessions.
    """
    def above(total: Column) -> Column:
        return total / F.lit(100.0) > F.col("data_quota_gb")

    month = ["customer_id", "month"]
    so_far = F.sum("hundredths").over(Window.partitionBy(*month).orderBy(BUCKET))
    passed = (partials.withColumn("so_far", so_far).join(quotas, "customer_id")
              .where(above(F.col("so_far")))
              .groupBy(*month, "data_quota_gb")
              .agg(F.min(F.struct(BUCKET, (F.col("so_far") - F.col("hundredths")).alias("before")))
                   .alias("first"))
              .select(*month, "data_quota_gb", "first.*"))
    in_order = Window.partitionBy(*month).orderBy("usage_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (_countable(sessions).join(passed, [BUCKET, *month])
            .withColumn("total", F.col("before") + F.sum("hundredths").over(in_order))
            .where(above(F.col("total"))).groupBy(*month, "data_quota_gb")
            .agg(F.min(F.struct("usage_id", "total")).alias("first"))
            .select(*month, "first.usage_id", "data_quota_gb",
                    (F.col("first.total") / F.lit(100.0)).alias("used_gb")))


def quota_alert_stream(spark: SparkSession, source_dir: str, span: int = SPAN,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per subscriber and month whose data use passed the quota of the current plan.

    Sessions and their totals are kept across restarts. Late sessions count toward their own month,
    and a session delivered again in another form corrects its alert.
    """
    table_path, state = stream_locations(spark, "quota_alert_stream", source_dir)
    table = BucketedTable(spark, join_path(table_path, "silver_usage"), USAGE.key, span)
    view_path = join_path(table_path, "monthly_partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = merge_usage_batch(table, batch)
        if touched:
            partials = monthly_usage_partials(_store_rows(table, touched))
            overwrite_buckets(_with_placeholders(partials, touched, spark), view_path)

    run_stream(stream_feed(spark, source_dir, USAGE, max_files_per_trigger), handle,
               join_path(state, "source"))
    layers = Layers(spark, source_dir)
    quotas = (layers.customers.select("customer_id", "plan_id")
              .join(layers.plans.select("plan_id", "data_quota_gb"), "plan_id").drop("plan_id"))
    if not table.exists():
        nothing = _empty_usage_store(spark)
        return quota_crossings(nothing, monthly_usage_partials(nothing), quotas)
    partials = spark.read.parquet(view_path).where(~F.col(SENTINEL))
    return quota_crossings(spark.read.parquet(table.path), partials, quotas)


# payment feed -----------------------------------------------------------------------------
def _recharge_survivors(rows: DataFrame) -> DataFrame:
    raw = rows.select(f"{RAW_ROW}.*")
    best = dedup_by_key(raw, RECHARGE.key,
                        order_by=[c for c in RECHARGE.column_names if c != RECHARGE.key])
    return _recharge_store_rows(best)


def _recharge_store_rows(raw_valid: DataFrame) -> DataFrame:
    """Silver recharge columns plus the raw row the silver rule compares on."""
    kept = raw_valid.withColumn(RAW_ROW, F.struct(*RECHARGE.column_names))
    labelled = silver.recharge_labels(kept)
    cols = [*RECHARGE.column_names, "net_revenue", "recharge_day", "recharge_category", RAW_ROW]
    return labelled.select(*cols)


def daily_revenue_stream(spark: SparkSession, source_dir: str, span: int = SPAN,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily successful-recharge revenue from the payment feed read as a stream."""
    table_path, state = stream_locations(spark, "daily_revenue_stream", source_dir)
    table = BucketedTable(spark, join_path(table_path, "silver_recharge"), RECHARGE.key,
                          span)
    view_path = join_path(table_path, "daily_partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = silver.valid_recharge(batch.select(*RECHARGE.column_names))
        touched = table.upsert(_recharge_store_rows(valid), _recharge_survivors)
        if not touched:
            return
        paid = _store_rows(table, touched).where(
            (F.col("status") == "SUCCESS") & F.col("recharge_day").isNotNull())
        sums = []
        for column in MONEY:
            total, has_nan = fn.decimal_parts(column)
            sums += [total.alias(f"{column}__exact"), has_nan.alias(f"{column}__nan")]
        partials = (paid.groupBy(BUCKET, "recharge_day")
                    .agg(F.count(F.lit(1)).alias("recharges"), *sums))
        overwrite_buckets(_with_placeholders(partials, touched, spark), view_path)

    run_stream(stream_feed(spark, source_dir, RECHARGE, max_files_per_trigger), handle,
               join_path(state, "source"))
    empty = spark.createDataFrame([], "recharge_day date, recharges bigint, " + ", ".join(
        f"{c}__exact decimal(38,18), {c}__nan boolean" for c in MONEY))
    partials = _read_view(spark, view_path, empty)
    names = {"net_revenue": "revenue", "amount": "gross_amount", "cashback": "cashback"}
    return (partials.groupBy("recharge_day")
            .agg(F.sum("recharges").cast("bigint").alias("recharges"),
                 *[fn.decimal_total(F.sum(f"{c}__exact"), F.max(f"{c}__nan")).alias(names[c])
                   for c in MONEY]))

