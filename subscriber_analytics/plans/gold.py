"""Gold layer: denormalised business tables, still one row per fact.

Each table is a fact (or the customer master) joined left-outer to dimensions that are
unique on their key, so row counts never change and orphans keep NULL attributes. Only the
dimension columns a table needs are projected before the join, which keeps lineage columns
from clashing and lets Spark prune the scans. The plan catalogue is broadcast once its size
is checked; the customer master grows with the data and is shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.basic import filter_equals
from subscriber_analytics.operators.joins import lookup_join, salted_lookup_join

# The plan catalogue is broadcast only while it holds at most this many rows.
PLAN_BROADCAST_ROWS = 100_000

CHURN_COLUMNS = ["customer_id", "first_name", "last_name", "gender", "age", "plan_name",
                 "plan_type", "monthly_price", "is_active", "churn_flag", "customer_status",
                 "join_date", "device_type", "preferred_channel", "churn_category"]
USAGE_COLUMNS = ["usage_id", "customer_id", "data_used_gb", "session_duration_min",
                 "network_type", "usage_date", "usage_category", "first_name", "last_name",
                 "device_type", "plan_name", "plan_type", "customer_usage_segment"]
COMPLAINT_COLUMNS = ["complaint_id", "customer_id", "complaint_type", "status", "priority",
                     "resolution_days", "resolution_category", "priority_score",
                     "complaint_day", "first_name", "last_name", "device_type",
                     "complaint_severity", "service_performance"]
REVENUE_FACT_COLUMNS = ["customer_id", "recharge_id", "plan_id", "plan_name", "plan_type",
                        "monthly_price", "amount", "cashback", "net_revenue", "channel",
                        "status", "recharge_day"]


def _plan_lookup(fact: DataFrame, plans: DataFrame, cols: list[str],
                 broadcast_rows: int | bool | None = PLAN_BROADCAST_ROWS) -> DataFrame:
    return lookup_join(fact, plans, "plan_id", cols, broadcast_rows=broadcast_rows)


# The six dimension joins of the gold layer ---------------------------------------------------
def join_customer_plan(customers: DataFrame, plans: DataFrame,
                       broadcast_rows: int | bool | None = PLAN_BROADCAST_ROWS) -> DataFrame:
    """Each customer with its current plan's name, type and price."""
    return _plan_lookup(customers, plans, ["plan_name", "plan_type", "monthly_price"],
                        broadcast_rows)


def join_recharge_plan(recharge: DataFrame, plans: DataFrame,
                       broadcast_rows: int | bool | None = PLAN_BROADCAST_ROWS) -> DataFrame:
    """Each recharge with the plan it paid for (not the customer's current plan)."""
    return _plan_lookup(recharge, plans, ["plan_name", "plan_type", "monthly_price"],
                        broadcast_rows)


def _customer_lookup(fact: DataFrame, customers: DataFrame, cols: list[str],
                     hot_customers: DataFrame | None) -> DataFrame:
    if hot_customers is None:
        return lookup_join(fact, customers, "customer_id", cols)
    return salted_lookup_join(fact, customers, "customer_id", cols, hot_customers)


def join_recharge_customer(recharge: DataFrame, customers: DataFrame,
                           hot_customers: DataFrame | None = None) -> DataFrame:
    """Each recharge with every customer column but the customer's key and plan.

    ``hot_customers`` lists accounts with a large share of rows; their rows are salted.
    """
    cols = [c for c in customers.columns if c not in ("customer_id", "plan_id")]
    return _customer_lookup(recharge, customers, cols, hot_customers)


def join_usage_customer(usage: DataFrame, customers: DataFrame,
                        hot_customers: DataFrame | None = None) -> DataFrame:
    """Each session with the subscriber's name and device."""
    return _customer_lookup(usage, customers, ["first_name", "last_name", "device_type"],
                            hot_customers)


def join_usage_plan(usage: DataFrame, plans: DataFrame,
                    broadcast_rows: int | bool | None = PLAN_BROADCAST_ROWS) -> DataFrame:
    """Each session with the plan billed on the session itself."""
    return _plan_lookup(usage, plans, ["plan_name", "plan_type"], broadcast_rows)


def join_complaint_customer(complaints: DataFrame, customers: DataFrame,
                            hot_customers: DataFrame | None = None) -> DataFrame:
    """Each complaint with the subscriber's name and device."""
    return _customer_lookup(complaints, customers, ["first_name", "last_name", "device_type"],
                            hot_customers)


def gold_customer_churn_analysis(
        customers: DataFrame, plans: DataFrame,
        broadcast_rows: int | bool | None = PLAN_BROADCAST_ROWS) -> DataFrame:
    """One row per silver customer with its current plan and a churn label.

    ``churn_category`` labels subscribers who already left; it is not a prediction.
    """
    df = join_customer_plan(customers, plans, broadcast_rows)
    df = df.withColumn("churn_category", fn.churn_category("churn_flag"))
    return df.select(*CHURN_COLUMNS)


def successful_recharges(recharge: DataFrame) -> DataFrame:
    """Silver recharges whose cleaned status is exactly 'SUCCESS'."""
    return filter_equals(recharge, "status", "SUCCESS")


def gold_revenue_analysis(recharge: DataFrame, plans: DataFrame, customers: DataFrame,
                          broadcast_rows: int | bool | None = PLAN_BROADCAST_ROWS,
                          hot_customers: DataFrame | None = None) -> DataFrame:
    """One row per successful silver recharge, with the plan paid for and the payer.

    The plan is the one named on the recharge, not the customer's current plan; every
    customer column but its key and plan follows, lineage included.
    """
    paid = successful_recharges(recharge)
    df = join_recharge_plan(paid, plans, broadcast_rows).select(*REVENUE_FACT_COLUMNS)
    customer_cols = [c for c in customers.columns if c not in ("customer_id", "plan_id")]
    df = join_recharge_customer(df, customers, hot_customers)
    df = df.withColumn("revenue_category", fn.revenue_category("net_revenue"))
    return df.select(*REVENUE_FACT_COLUMNS, *customer_cols, "revenue_category")


def gold_usage_analysis(usage: DataFrame, customers: DataFrame, plans: DataFrame,
                        broadcast_rows: int | bool | None = PLAN_BROADCAST_ROWS,
                        hot_customers: DataFrame | None = None) -> DataFrame:
    """One row per silver session with the subscriber's name and device and the billed plan.

    ``customer_usage_segment`` labels the session's size, not the customer.
    """
    df = join_usage_plan(join_usage_customer(usage, customers, hot_customers), plans,
                         broadcast_rows)
    df = df.withColumn("customer_usage_segment", fn.customer_usage_segment("data_used_gb"))
    return df.select(*USAGE_COLUMNS)


def gold_complaint_analysis(complaints: DataFrame, customers: DataFrame,
                            hot_customers: DataFrame | None = None) -> DataFrame:
    """One row per silver complaint with the subscriber's name and device and two labels."""
    df = join_complaint_customer(complaints, customers, hot_customers)
    df = df.withColumns({
        "complaint_severity": fn.complaint_severity("priority_score"),
        "service_performance": fn.service_performance("resolution_days"),
    })
    return df.select(*COMPLAINT_COLUMNS)
