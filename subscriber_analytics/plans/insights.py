"""Approximate, statistical and model-based views of subscriber activity.

These jobs trade exactness for bounded memory where the purpose allows (distinct counts,
quantiles, heavy hitters), or learn from the data (churn propensity, usage clusters, trend
forecasts). Each runs over the whole silver or gold table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.joins import lookup_join
from subscriber_analytics.operators.ml import holdout_auc, kmeans_clusters, train_and_score
from subscriber_analytics.operators.ranking import running_max_before
from subscriber_analytics.operators.sampling import sample_by_key
from subscriber_analytics.operators.sketches import (
    approx_distinct, approx_quantiles, frequent_items,
)
from subscriber_analytics.operators.timeseries import linear_trend_forecast, spikes_over_baseline
from subscriber_analytics.plans.gold import successful_recharges


def approx_distinct_customers_by_month(usage: DataFrame,
                                       relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct subscribers with a session per month (HyperLogLog++), exact sessions."""
    return (usage.where(F.col("usage_date").isNotNull())
            .groupBy(fn.month_start("usage_date").alias("month"))
            .agg(approx_distinct("customer_id", relative_error).cast("double")
                 .alias("approx_customers"),
                 F.count(F.lit(1)).alias("sessions"))
            .orderBy("month"))


def session_duration_quantiles(usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session minutes per network type."""
    q = approx_quantiles("session_duration_min", [0.5, 0.9, 0.99], accuracy)
    return (usage.where(F.col("session_duration_min").isNotNull())
            .groupBy("network_type")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("__q"))
            .select("network_type", "sessions",
                    F.col("__q")[0].cast("int").alias("p50"),
                    F.col("__q")[1].cast("int").alias("p90"),
                    F.col("__q")[2].cast("int").alias("p99")))


def data_usage_quantiles_by_plan(usage_gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of gigabytes per session, per plan name."""
    q = approx_quantiles("data_used_gb", [0.5, 0.95], accuracy)
    return (usage_gold.where(~F.isnan("data_used_gb"))
            .groupBy("plan_name")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("__q"))
            .select("plan_name", "sessions", F.col("__q")[0].alias("median_gb"),
                    F.col("__q")[1].alias("p95_gb")))


def approx_heavy_hitters(usage: DataFrame, support: float = 0.01,
                         relative_error: float = 0.005) -> DataFrame:
    """Subscribers holding at least ``support`` of all sessions, from one bounded-memory pass."""
    found = frequent_items(usage, "customer_id", support, relative_error)
    return found.select(F.col("item").alias("customer_id"),
                        F.col("approx_count").alias("approx_sessions"), "share")


def usage_spike_days(usage: DataFrame, baseline_days: int = 28,
                     sigmas: float = 3.0) -> DataFrame:
    """Days on which a network type's data volume jumped far above its previous four weeks."""
    daily = (usage.where(F.col("usage_date").isNotNull() & ~F.isnan("data_used_gb"))
             .groupBy("network_type", "usage_date")
             .agg(fn.sum_hundredths("data_used_gb").alias("total_gb")))
    spikes = spikes_over_baseline(daily, ["network_type"], "usage_date", "total_gb",
                                  baseline_days, sigmas)
    return spikes.select("network_type", "usage_date", "total_gb", "baseline_mean",
                         "baseline_std")


def monthly_data_forecast(usage: DataFrame, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of total gigabytes per network type for the next months.

    Only the last month of the whole feed is left out of the fit, and only while it is still
    running (its last session day is not the month's last day). Every network type is forecast
    for the same months, those after the last session.
    """
    clean = usage.where(F.col("usage_date").isNotNull() & ~F.isnan("data_used_gb"))
    monthly = (clean.groupBy("network_type", fn.month_start("usage_date").alias("month"))
               .agg(fn.sum_hundredths("data_used_gb").alias("data_gb"),
                    F.max("usage_date").alias("__last_day")))
    end = monthly.agg(F.max("__last_day")).scalar()
    complete = monthly.where((F.last_day("month") <= end)).drop("__last_day")
    return linear_trend_forecast(complete, ["network_type"], "month", "data_gb",
                                 fn.month_start(end), horizon)


def session_sample_audit(usage: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of clean sessions, decided by a seeded hash of usage_id."""
    drawn = sample_by_key(usage, "usage_id", fraction, seed)
    return drawn.select("usage_id", "customer_id", "network_type", "data_used_gb", "usage_date")


def late_session_report(usage: DataFrame, lag_hours: float = 24.0) -> DataFrame:
    """Sessions that started more than ``lag_hours`` before the latest start already delivered.

    Delivery order is usage_id; the high-water mark is the latest session time among rows
    with a smaller usage_id, computed as a parallel prefix maximum.
    """
    timed = (usage.where(F.col("usage_id").isNotNull())
             .select("usage_id", fn.parse_session_time("session_date").alias("session_time"))
             .where(F.col("session_time").isNotNull()))
    marked = running_max_before(timed, "usage_id", "session_time", "high_mark")
    late = (marked.withColumn("lag_hours", fn.hours_between("session_time", "high_mark"))
            .where(F.col("lag_hours") > lag_hours))
    return late.select("usage_id", F.col("session_time").cast("timestamp"),
                       F.col("high_mark").cast("timestamp"), "lag_hours")


# The quota that the plan catalogue gives for plans without one.
UNLIMITED_QUOTA_GB = 999


def customer_activity(usage: DataFrame, recharge: DataFrame, complaints: DataFrame,
                      *by: str) -> list[DataFrame]:
    """Totals of sessions, successful payments and complaints, per customer and ``by``."""
    sessions = (usage.groupBy("customer_id", *by)
                .agg(F.count(F.lit(1)).alias("sessions"),
                     F.sum(F.when(~F.isnan("data_used_gb"), F.col("data_used_gb")))
                     .alias("total_gb"),
                     F.sum("session_duration_min").alias("minutes"),
                     F.count("session_duration_min").alias("timed"),
                     F.max("usage_date").alias("last_usage")))
    paid = (successful_recharges(recharge).groupBy("customer_id", *by)
            .agg(F.count(F.lit(1)).alias("recharges"),
                 F.sum("net_revenue").alias("revenue"),
                 F.max("recharge_day").alias("last_recharge")))
    tickets = complaints.groupBy("customer_id", *by).agg(F.count(F.lit(1)).alias("complaints"))
    return [sessions, paid, tickets]


def merged_activity(totals: DataFrame, *by: str) -> DataFrame:
    """Totals per customer from totals that are also told apart by ``by``."""
    columns = [c for c in totals.columns if c not in ("customer_id", *by)]
    return totals.groupBy("customer_id").agg(*[
        (F.max if c.startswith("last_") else F.sum)(c).alias(c) for c in columns])


def churn_features(customers: DataFrame, plans: DataFrame, usage: DataFrame,
                   recharge: DataFrame, complaints: DataFrame,
                   plans_broadcast: bool | int = True) -> DataFrame:
    """One row per silver customer with attributes, plan and activity; never the churn label
    or anything derived from it, nor the activity flag."""
    return features_from_activity(customers, plans, *customer_activity(usage, recharge, complaints),
                                  plans_broadcast=plans_broadcast)


def features_from_activity(customers: DataFrame, plans: DataFrame, sessions: DataFrame,
                           paid: DataFrame, tickets: DataFrame,
                           plans_broadcast: bool | int = True) -> DataFrame:
    """``churn_features`` from the totals of ``customer_activity``."""
    base = customers.select("customer_id", "age", "gender", "device_type", "preferred_channel",
                            "plan_id", "join_date", "churn_flag")
    df = lookup_join(base, plans, "plan_id", ["plan_type", "monthly_price", "data_quota_gb"],
                     broadcast_rows=plans_broadcast)
    df = lookup_join(df, sessions, "customer_id")
    df = lookup_join(df, paid, "customer_id")
    df = lookup_join(df, tickets, "customer_id")
    end = F.date_add(sessions.agg(F.max("last_usage")).scalar(), 1)
    unlimited = F.col("data_quota_gb") == UNLIMITED_QUOTA_GB
    return df.select(
        "customer_id", "churn_flag",
        fn.age_group("age").alias("age_band"),
        F.coalesce(F.col("gender"), F.lit("missing")).alias("gender"),
        "device_type", "preferred_channel",
        F.coalesce(F.col("plan_type"), F.lit("missing")).alias("plan_type"),
        F.coalesce(F.col("monthly_price"), F.lit(0.0)).alias("monthly_price"),
        F.when(unlimited, 0.0).otherwise(F.coalesce("data_quota_gb", F.lit(0.0)))
        .alias("quota_gb"),
        F.when(unlimited, 1.0).otherwise(0.0).alias("unlimited_data"),
        F.log1p(F.coalesce(F.col("sessions"), F.lit(0))).alias("log_sessions"),
        F.log1p(F.coalesce(F.col("total_gb"), F.lit(0.0))).alias("log_total_gb"),
        F.coalesce(F.try_divide("minutes", "timed"), F.lit(0.0)).alias("avg_minutes"),
        F.log1p(F.coalesce(F.col("recharges"), F.lit(0))).alias("log_recharges"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("complaints"), F.lit(0)).cast("double").alias("complaints"),
        F.coalesce(F.datediff(end, "last_usage"), F.lit(3650)).cast("double")
        .alias("days_since_usage"),
        F.coalesce(F.datediff(end, "last_recharge"), F.lit(3650)).cast("double")
        .alias("days_since_recharge"),
        F.coalesce(F.datediff(end, "join_date"), F.lit(0)).cast("double").alias("tenure_days"))


CHURN_CATEGORICAL = ("age_band", "gender", "device_type", "preferred_channel", "plan_type")
CHURN_NUMERIC = ("monthly_price", "quota_gb", "unlimited_data", "log_sessions", "log_total_gb",
                 "avg_minutes", "log_recharges", "revenue", "complaints", "days_since_usage",
                 "days_since_recharge", "tenure_days")


def churn_propensity_scores(features: DataFrame) -> tuple[DataFrame, float]:
    """Train on customers with a churn flag, score all; returns scores and the ROC AUC."""
    scores, auc = train_and_score(features, "customer_id", "churn_flag", CHURN_CATEGORICAL,
                                  CHURN_NUMERIC)
    return scores.select("customer_id", F.col("score").alias("churn_score")), auc


def churn_holdout_auc(features: DataFrame) -> float:
    """ROC AUC of the churn model on a fifth of flagged customers kept out of training."""
    return holdout_auc(features, "customer_id", "churn_flag", CHURN_CATEGORICAL, CHURN_NUMERIC)


def customer_usage_clusters(usage: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Five usage clusters of subscribers by sessions, total gigabytes and mean minutes."""
    per_customer = (usage.where(~F.isnan("data_used_gb"))
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("sessions"),
                         fn.sum_hundredths("data_used_gb").alias("total_data_gb"),
                         F.avg("session_duration_min").alias("avg_duration_min")))
    clustered = kmeans_clusters(per_customer, ["sessions", "total_data_gb", "avg_duration_min"],
                                k=k, seed=seed)
    return clustered.select("customer_id", "sessions", "total_data_gb", "avg_duration_min",
                            F.col("cluster").cast("int"))
