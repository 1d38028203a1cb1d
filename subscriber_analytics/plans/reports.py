"""Reports and dashboard measures over the gold tables.

Every report is one aggregation of one gold table: Spark computes partial aggregates in each
task before the shuffle, so a hot group (for example the gateway account or one plan) costs
no more than a cold one. Sorted reports break ties on their group keys so the order is
repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.topk import sort_desc, top_k


def _churn_measures(churn: DataFrame, group_col: str) -> DataFrame:
    return (churn.groupBy(group_col)
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("churn_flag").alias("churned"))
            .withColumn("churn_rate", fn.percentage("churned", "customers")))


def churn_summary(churn: DataFrame) -> DataFrame:
    """One row: customers, churned customers (NULL flags ignored) and churn rate in percent."""
    return (churn.agg(F.count(F.lit(1)).alias("total_customers"),
                      F.sum("churn_flag").alias("churned_customers"))
            .withColumn("churn_rate",
                        fn.percentage("churned_customers", "total_customers")))


def churn_by_plan(churn: DataFrame) -> DataFrame:
    """Customers and churned customers per current plan name, most churned first."""
    grouped = churn.groupBy("plan_name").agg(F.count(F.lit(1)).alias("customers"),
                                             F.sum("churn_flag").alias("churned"))
    return sort_desc(grouped, "churned", ties=["plan_name"])


def total_revenue(revenue: DataFrame) -> DataFrame:
    """One row: the sum of net revenue over successful recharges."""
    return revenue.agg(fn.exact_sum("net_revenue").alias("total_revenue"))


def revenue_by_plan(revenue: DataFrame) -> DataFrame:
    """Net revenue per plan name paid for, largest first."""
    grouped = revenue.groupBy("plan_name").agg(fn.exact_sum("net_revenue").alias("revenue"))
    return sort_desc(grouped, "revenue", ties=["plan_name"])


def top_data_users(usage: DataFrame, k: int = 10) -> DataFrame:
    """The k subscribers with the most data, summing per-session rounded gigabytes."""
    grouped = (usage.groupBy("customer_id", "first_name", "last_name")
               .agg(fn.sum_hundredths("data_used_gb").alias("total_data")))
    return top_k(grouped, "total_data", k, ties=["customer_id"])


def usage_by_network(usage: DataFrame) -> DataFrame:
    """Total gigabytes per cleaned network type."""
    return usage.groupBy("network_type").agg(
        fn.sum_hundredths("data_used_gb").alias("total_usage"))


def complaints_by_performance(complaints: DataFrame) -> DataFrame:
    """Complaints per service-performance label."""
    return (complaints.groupBy("service_performance")
            .agg(F.count(F.lit(1)).alias("complaints")))


def executive_kpis(churn: DataFrame, revenue: DataFrame, usage: DataFrame,
                   complaints: DataFrame) -> DataFrame:
    """One row of headline figures, each from its own table; the tables are never joined.

    Each figure is a one-row aggregate; the four rows are stacked and folded into one.
    """
    null_long = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")
    parts = [
        churn.agg(F.count(F.lit(1)).alias("total_customers"), null_double.alias("total_revenue"),
                  null_double.alias("total_data_gb"), null_long.alias("total_complaints")),
        revenue.agg(null_long.alias("total_customers"),
                    fn.exact_sum("net_revenue").alias("total_revenue"),
                    null_double.alias("total_data_gb"), null_long.alias("total_complaints")),
        usage.agg(null_long.alias("total_customers"), null_double.alias("total_revenue"),
                  fn.sum_hundredths("data_used_gb").alias("total_data_gb"),
                  null_long.alias("total_complaints")),
        complaints.agg(null_long.alias("total_customers"), null_double.alias("total_revenue"),
                       null_double.alias("total_data_gb"),
                       F.count(F.lit(1)).alias("total_complaints")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def revenue_by_channel(revenue: DataFrame) -> DataFrame:
    """Net revenue per payment channel of the recharge."""
    return revenue.groupBy("channel").agg(fn.exact_sum("net_revenue").alias("revenue"))


def monthly_revenue_trend(revenue: DataFrame) -> DataFrame:
    """Net revenue and recharges per calendar month of payment, oldest first."""
    return (revenue.where(F.col("recharge_day").isNotNull())
            .groupBy(fn.month_start("recharge_day").alias("month"))
            .agg(fn.exact_sum("net_revenue").alias("revenue"),
                 F.count(F.lit(1)).alias("recharges"))
            .orderBy("month"))


def churn_by_age_group(churn: DataFrame) -> DataFrame:
    """Customers, churned and churn rate per age band ('Unknown' for a missing age)."""
    return _churn_measures(churn.withColumn("age_group", fn.age_group("age")), "age_group")


def churn_by_gender(churn: DataFrame) -> DataFrame:
    """Customers, churned and churn rate per stored gender value."""
    return _churn_measures(churn, "gender")


def churn_by_plan_type(churn: DataFrame) -> DataFrame:
    """Customers, churned and churn rate per plan type of the current plan."""
    return _churn_measures(churn, "plan_type")


def usage_kpis(usage: DataFrame) -> DataFrame:
    """One row: total gigabytes, mean session minutes and number of sessions."""
    return usage.agg(fn.sum_hundredths("data_used_gb").alias("total_data_gb"),
                     F.avg("session_duration_min").alias("avg_session_min"),
                     F.count(F.lit(1)).alias("total_sessions"))


def usage_by_category(usage: DataFrame) -> DataFrame:
    """Sessions and gigabytes per per-session usage band."""
    return usage.groupBy("usage_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        fn.sum_hundredths("data_used_gb").alias("total_data_gb"))


def usage_by_device(usage: DataFrame) -> DataFrame:
    """Sessions and gigabytes per subscriber device type."""
    return usage.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        fn.sum_hundredths("data_used_gb").alias("total_data_gb"))


def complaint_kpis(complaints: DataFrame, open_status: str = "OPEN",
                   closed_status: str = "CLOSED") -> DataFrame:
    """One row: total, open and closed complaints, mean resolution days (all and closed)."""
    is_closed = F.col("status") == closed_status
    return complaints.agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.count_if(F.col("status") == open_status).alias("open_complaints"),
        F.count_if(is_closed).alias("closed_complaints"),
        F.avg("resolution_days").alias("avg_resolution_days"),
        F.avg(F.when(is_closed, F.col("resolution_days"))).alias("avg_resolution_days_closed"))


def complaints_by_type(complaints: DataFrame) -> DataFrame:
    """Complaints per cleaned complaint type."""
    return complaints.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("complaints"))


def complaints_by_priority(complaints: DataFrame) -> DataFrame:
    """Complaints and mean resolution days per stored priority."""
    return complaints.groupBy("priority").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.avg("resolution_days").alias("avg_resolution_days"))


def resolution_trend(complaints: DataFrame) -> DataFrame:
    """Complaints and mean resolution days per calendar month raised, oldest first."""
    return (complaints.where(F.col("complaint_day").isNotNull())
            .groupBy(fn.month_start("complaint_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("complaints"),
                 F.avg("resolution_days").alias("avg_resolution_days"))
            .orderBy("month"))
