"""Label columns built from ordered thresholds or value lookups.

The first matching rule wins and a NULL input takes the last label, because a comparison with
NULL is never true. NaN compares above every number in Spark, so it also takes the top band.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.functions._cols import ColumnOrName, col


def band(c: ColumnOrName, limits: Sequence[tuple[float, object]], otherwise: object,
         inclusive: bool = False) -> Column:
    """Label by ordered upper limits: ``value < limit`` (or ``<=`` when inclusive)."""
    value = col(c)
    expr = None
    for limit, label in limits:
        test = value <= limit if inclusive else value < limit
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def lookup(c: ColumnOrName, mapping: Mapping[object, object], otherwise: object) -> Column:
    """Label by exact equality with the mapping's keys, else ``otherwise``."""
    value = col(c)
    expr = None
    for key, label in mapping.items():
        test = value == F.lit(key)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def customer_status(churn_flag: ColumnOrName) -> Column:
    """'Churned' for flag 1, else 'Active' (NULL too)."""
    return lookup(churn_flag, {1: "Churned"}, "Active")


def price_category(monthly_price: ColumnOrName) -> Column:
    """'Low' below 300, 'Medium' below 700, else 'Premium'."""
    return band(monthly_price, [(300, "Low"), (700, "Medium")], "Premium")


def network_category(is_5g_enabled: ColumnOrName) -> Column:
    """'5G' when 5G is enabled, else '4G' (NULL too)."""
    return F.when(col(is_5g_enabled), F.lit("5G")).otherwise(F.lit("4G"))


def usage_category(data_used_gb: ColumnOrName) -> Column:
    """Per-session band: below 1 GB 'Low Usage', below 5 GB 'Medium Usage', else 'High Usage'."""
    return band(data_used_gb, [(1, "Low Usage"), (5, "Medium Usage")], "High Usage")


def recharge_category(amount: ColumnOrName) -> Column:
    """Gross amount band: below 200 'Small', below 700 'Medium', else 'Large'."""
    return band(amount, [(200, "Small"), (700, "Medium")], "Large")


def resolution_category(resolution_days: ColumnOrName) -> Column:
    """At most 2 days 'Fast', at most 7 'Medium', else 'Delayed'."""
    return band(resolution_days, [(2, "Fast"), (7, "Medium")], "Delayed", inclusive=True)


def priority_score(priority: ColumnOrName) -> Column:
    """3 for exactly 'HIGH', 2 for exactly 'MEDIUM', else 1; the text is not normalised."""
    return lookup(priority, {"HIGH": 3, "MEDIUM": 2}, 1).cast("int")


def churn_category(churn_flag: ColumnOrName) -> Column:
    """'High Risk Customer' for subscribers who already left (flag 1), else 'Active Customer'."""
    return lookup(churn_flag, {1: "High Risk Customer"}, "Active Customer")


def revenue_category(net_revenue: ColumnOrName) -> Column:
    """Net revenue band: below 200 'Low Revenue', below 700 'Medium Revenue', else 'High
    Revenue'."""
    return band(net_revenue, [(200, "Low Revenue"), (700, "Medium Revenue")], "High Revenue")


def customer_usage_segment(data_used_gb: ColumnOrName) -> Column:
    """Session-size segment: below 1 GB 'Low User', below 5 GB 'Medium User', else 'Heavy User'."""
    return band(data_used_gb, [(1, "Low User"), (5, "Medium User")], "Heavy User")


def complaint_severity(priority_score_col: ColumnOrName) -> Column:
    """3 'Critical', 2 'Moderate', else 'Low'."""
    return lookup(priority_score_col, {3: "Critical", 2: "Moderate"}, "Low")


def service_performance(resolution_days: ColumnOrName) -> Column:
    """At most 2 days 'Excellent', at most 7 'Average', else 'Poor'."""
    return band(resolution_days, [(2, "Excellent"), (7, "Average")], "Poor", inclusive=True)


def age_group(age: ColumnOrName) -> Column:
    """'<25', '25-34', '35-44', '45-54', '55+' by value; 'Unknown' when the age is NULL."""
    value = col(age)
    return F.when(value.isNull(), F.lit("Unknown")).otherwise(
        band(value, [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54")], "55+"))


def complaint_band(count: ColumnOrName) -> Column:
    """'0', '1', '2' or '3+' complaints."""
    return band(count, [(0, "0"), (1, "1"), (2, "2")], "3+", inclusive=True)


def value_band(monthly_revenue: ColumnOrName) -> Column:
    """Mean monthly net revenue band: below 200 'Low Value', below 700 'Medium Value', else
    'High Value' (the same limits as the revenue bands)."""
    return band(monthly_revenue, [(200, "Low Value"), (700, "Medium Value")], "High Value")
