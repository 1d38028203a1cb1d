"""Column functions: text cleaning, date parsing, numeric helpers and label classifiers."""

from subscriber_analytics.functions.classify import (
    age_group, band, churn_category, complaint_band, complaint_severity, customer_status,
    customer_usage_segment, lookup, network_category, price_category, priority_score,
    recharge_category, resolution_category, revenue_category, service_performance,
    usage_category, value_band,
)
from subscriber_analytics.functions.dates import (
    hour_of_day, hours_between, is_unparseable, month_start, parse_date, parse_session_time,
)
from subscriber_analytics.functions.numeric import (
    decimal_parts, decimal_total, exact_sum, hundredths_parts, hundredths_total, mb_to_gb,
    net_revenue, percentage, ratio, sum_hundredths,
)
from subscriber_analytics.functions.text import (
    clean_lower, clean_title, clean_upper, text_shape, words,
)

__all__ = [
    "age_group", "band", "churn_category", "complaint_band", "complaint_severity",
    "customer_status", "customer_usage_segment", "lookup", "network_category",
    "price_category", "priority_score", "recharge_category", "resolution_category",
    "revenue_category", "service_performance", "usage_category", "hour_of_day",
    "hours_between", "is_unparseable", "month_start", "parse_date", "parse_session_time",
    "decimal_parts", "decimal_total", "exact_sum", "hundredths_parts", "hundredths_total",
    "mb_to_gb", "net_revenue", "percentage", "ratio", "sum_hundredths", "clean_lower",
    "clean_title", "clean_upper", "text_shape", "words", "value_band",
]
