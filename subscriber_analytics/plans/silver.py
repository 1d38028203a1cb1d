"""Silver layer: one cleaned, labelled row per key for each feed.

Each job filters invalid rows first, then keeps one row per key (the row that sorts first by
the remaining input columns, NULL last), then tidies text, fills defaults and adds labels.
Filtering before de-duplication means an invalid copy can never displace a valid one, and
it shrinks the shuffle. Columns unknown to the rules pass through unchanged. A caller that knows that no
key repeats says so with ``unique``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from subscriber_analytics import functions as fn
from subscriber_analytics.operators.basic import (
    fill_defaults, require_non_negative, require_not_null, require_positive,
)
from subscriber_analytics.operators.dedup import dedup_by_key
from subscriber_analytics.sources.feeds import COMPLAINTS, CUSTOMERS, PLANS, RECHARGE, USAGE

LINEAGE = ("load_date", "source")

# Defaults for missing values, per feed.
CUSTOMER_DEFAULTS = {"gender": "Unknown", "device_type": "Unknown",
                     "preferred_channel": "Unknown"}
PLAN_DEFAULTS = {"monthly_price": 0.0, "data_quota_gb": 0.0, "validity_days": 0,
                 "voice_minutes": "0", "sms_per_day": "0"}
RECHARGE_DEFAULTS = {"cashback": 0.0, "channel": "Unknown", "status": "Pending"}
COMPLAINT_DEFAULTS = {"status": "OPEN", "priority": "MEDIUM", "resolution_days": 0}


def _survivors(df: DataFrame, key: str, unique: bool = False) -> DataFrame:
    """One row per key; ``unique`` says that no key repeats, so that no row has to move."""
    if unique:
        return df
    order = [c for c in df.columns if c != key and c not in LINEAGE]
    return dedup_by_key(df, key, order_by=order)


def silver_customers(bronze: DataFrame, unique: bool = False) -> DataFrame:
    """Subscriber master: tidy names and e-mail, defaults, parsed join date, status label."""
    df = _survivors(require_not_null(bronze, [CUSTOMERS.required]), CUSTOMERS.key, unique)
    df = df.withColumns({
        "first_name": fn.clean_title("first_name"),
        "last_name": fn.clean_title("last_name"),
        "email": fn.clean_lower("email"),
    })
    df = fill_defaults(df, CUSTOMER_DEFAULTS)
    return df.withColumns({
        "join_date": fn.parse_date("join_date"),
        "customer_status": fn.customer_status("churn_flag"),
    })


def silver_plans(bronze: DataFrame, unique: bool = False) -> DataFrame:
    """Tariff catalogue: tidy names, defaults (NaN prices too), price and network labels."""
    df = _survivors(require_not_null(bronze, [PLANS.required]), PLANS.key, unique)
    df = df.withColumns({
        "plan_name": fn.clean_title("plan_name"),
        "plan_type": fn.clean_title("plan_type"),
    })
    df = fill_defaults(df, PLAN_DEFAULTS)
    return df.withColumns({
        "price_category": fn.price_category("monthly_price"),
        "network_category": fn.network_category("is_5g_enabled"),
    })


def valid_usage(bronze: DataFrame) -> DataFrame:
    """Session rows that pass the silver rules: a customer, megabytes and minutes >= 0."""
    df = require_not_null(bronze, [USAGE.required])
    return require_non_negative(df, ["data_used_mb", "session_duration_min"])


def usage_labels(df: DataFrame) -> DataFrame:
    """Per-session derived columns, applied after de-duplication."""
    df = df.withColumns({
        "network_type": fn.clean_upper("network_type"),
        "data_used_gb": fn.mb_to_gb("data_used_mb"),
        "usage_date": fn.parse_date("session_date"),
    })
    return df.withColumn("usage_category", fn.usage_category("data_used_gb"))


def silver_usage(bronze: DataFrame, unique: bool = False) -> DataFrame:
    """Data sessions: valid rows only, one per usage_id, gigabytes, day, network, band."""
    return usage_labels(_survivors(valid_usage(bronze), USAGE.key, unique))


def valid_recharge(bronze: DataFrame) -> DataFrame:
    """Payment rows that pass the silver rules: a customer and a positive amount."""
    return require_positive(require_not_null(bronze, [RECHARGE.required]), ["amount"])


def recharge_labels(df: DataFrame) -> DataFrame:
    df = fill_defaults(df, RECHARGE_DEFAULTS)
    df = df.withColumns({
        "channel": fn.clean_upper("channel"),
        "status": fn.clean_upper("status"),
    })
    return df.withColumns({
        "net_revenue": fn.net_revenue("amount", "cashback"),
        "recharge_day": fn.parse_date("recharge_date"),
        "recharge_category": fn.recharge_category("amount"),
    })


def silver_recharge(bronze: DataFrame, unique: bool = False) -> DataFrame:
    """Payments: valid rows, one per recharge_id, defaults, tidy codes, net revenue, day, band."""
    return recharge_labels(_survivors(valid_recharge(bronze), RECHARGE.key, unique))


def silver_complaints(bronze: DataFrame, normalize_priority: bool = False,
                      unique: bool = False) -> DataFrame:
    """Service tickets: one per complaint_id, tidy type and status, defaults, labels.

    Priority is kept exactly as given, so 'High' scores 1; ``normalize_priority=True``
    trims and upper-cases it first.
    """
    df = _survivors(require_not_null(bronze, [COMPLAINTS.required]), COMPLAINTS.key, unique)
    df = df.withColumns({
        "complaint_type": fn.clean_title("complaint_type"),
        "status": fn.clean_upper("status"),
    })
    if normalize_priority:
        df = df.withColumn("priority", fn.clean_upper("priority"))
    df = fill_defaults(df, COMPLAINT_DEFAULTS)
    return df.withColumns({
        "resolution_category": fn.resolution_category("resolution_days"),
        "complaint_day": fn.parse_date("complaint_date"),
        "priority_score": fn.priority_score("priority"),
    })


SILVER_JOBS = {
    "customers": silver_customers,
    "plans": silver_plans,
    "internet_usage": silver_usage,
    "recharge": silver_recharge,
    "complaints": silver_complaints,
}


def silver_usage_columns() -> list[str]:
    """Silver usage columns without lineage, in table order."""
    return [*USAGE.column_names, "data_used_gb", "usage_date", "usage_category"]
