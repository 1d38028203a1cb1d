"""Every runnable job by name; each takes (spark, source_dir) and returns a DataFrame.

Run one from the command line with ``python -m subscriber_analytics NAME SOURCE_DIR``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics import streaming
from subscriber_analytics.plans import jobs as layer_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "silver_customers": layer_jobs.silver_customers_job,
    "silver_plans": layer_jobs.silver_plans_job,
    "silver_usage": layer_jobs.silver_usage_job,
    "silver_recharge": layer_jobs.silver_recharge_job,
    "silver_complaints": layer_jobs.silver_complaints_job,
    "gold_customer_churn_analysis": layer_jobs.gold_customer_churn_analysis_job,
    "gold_revenue_analysis": layer_jobs.gold_revenue_analysis_job,
    "gold_usage_analysis": layer_jobs.gold_usage_analysis_job,
    "gold_complaint_analysis": layer_jobs.gold_complaint_analysis_job,
    "churn_summary": layer_jobs.churn_summary,
    "churn_by_plan": layer_jobs.churn_by_plan,
    "total_revenue": layer_jobs.total_revenue,
    "revenue_by_plan": layer_jobs.revenue_by_plan,
    "top_data_users": layer_jobs.top_data_users,
    "usage_by_network": layer_jobs.usage_by_network,
    "complaints_by_performance": layer_jobs.complaints_by_performance,
    "executive_kpis": layer_jobs.executive_kpis,
    "revenue_by_channel": layer_jobs.revenue_by_channel,
    "monthly_revenue_trend": layer_jobs.monthly_revenue_trend,
    "churn_by_age_group": layer_jobs.churn_by_age_group,
    "churn_by_gender": layer_jobs.churn_by_gender,
    "churn_by_plan_type": layer_jobs.churn_by_plan_type,
    "usage_kpis": layer_jobs.usage_kpis,
    "usage_by_category": layer_jobs.usage_by_category,
    "usage_by_device": layer_jobs.usage_by_device,
    "complaint_kpis": layer_jobs.complaint_kpis,
    "complaints_by_type": layer_jobs.complaints_by_type,
    "complaints_by_priority": layer_jobs.complaints_by_priority,
    "resolution_trend": layer_jobs.resolution_trend,
    "preview_rows": layer_jobs.preview_rows,
    "customer_360": layer_jobs.customer_360,
    "monthly_active_customers": layer_jobs.monthly_active_customers,
    "arpu_by_plan_month": layer_jobs.arpu_by_plan_month,
    "revenue_rollup_plan_type_month": layer_jobs.revenue_rollup_plan_type_month,
    "revenue_cube_channel_plan_type": layer_jobs.revenue_cube_channel_plan_type,
    "recharge_success_rate_by_channel": layer_jobs.recharge_success_rate_by_channel,
    "plan_mismatch_report": layer_jobs.plan_mismatch_report,
    "orphan_fact_report": layer_jobs.orphan_fact_report,
    "top_revenue_customers": layer_jobs.top_revenue_customers,
    "top_data_users_by_network": layer_jobs.top_data_users_by_network,
    "customer_data_rank_in_plan": layer_jobs.customer_data_rank_in_plan,
    "cumulative_monthly_revenue": layer_jobs.cumulative_monthly_revenue,
    "revenue_month_over_month": layer_jobs.revenue_month_over_month,
    "recharge_interval_stats": layer_jobs.recharge_interval_stats,
    "churn_by_complaint_count": layer_jobs.churn_by_complaint_count,
    "churn_by_usage_segment": layer_jobs.churn_by_usage_segment,
    "repeat_complainers": layer_jobs.repeat_complainers,
    "sla_breach_rate_by_type": layer_jobs.sla_breach_rate_by_type,
    "usage_by_hour_of_day": layer_jobs.usage_by_hour_of_day,
    "revenue_by_device_type": layer_jobs.revenue_by_device_type,
    "shared_email_customers": layer_jobs.shared_email_customers,
    "churned_with_recent_usage": layer_jobs.churned_with_recent_usage,
    "quota_overage_by_month": layer_jobs.quota_overage_by_month,
    "join_cohort_recharge_retention": layer_jobs.join_cohort_recharge_retention,
    "complaint_keyword_counts": layer_jobs.complaint_keyword_counts,
    "inactive_paying_customers": layer_jobs.inactive_paying_customers,
    "churn_by_device_type": layer_jobs.churn_by_device_type,
    "revenue_by_recharge_category": layer_jobs.revenue_by_recharge_category,
    "usage_by_plan_network": layer_jobs.usage_by_plan_network,
    "plan_performance": layer_jobs.plan_performance,
    "churn_by_preferred_channel": layer_jobs.churn_by_preferred_channel,
    "complaint_update_report": layer_jobs.complaint_update_report,
    "plan_change_flows": layer_jobs.plan_change_flows,
    "customer_value_segments": layer_jobs.customer_value_segments,
    "monthly_churn_rate": layer_jobs.monthly_churn_rate,
    "complaint_before_churn": layer_jobs.complaint_before_churn,
    "failed_payment_recovery": layer_jobs.failed_payment_recovery,
    "churn_early_warning": layer_jobs.churn_early_warning,
    "customer_history": layer_jobs.customer_history,
    "gold_network_analysis": layer_jobs.gold_network_analysis_job,
    "usage_by_area": layer_jobs.usage_by_area,
    "complaint_hotspots": layer_jobs.complaint_hotspots,
    "lapsed_plan_usage": layer_jobs.lapsed_plan_usage,
    "tower_peak_load": layer_jobs.tower_peak_load,
    "rolling_active_subscribers": layer_jobs.rolling_active_subscribers,
    "raw_feed_validation": layer_jobs.raw_feed_validation,
    "null_profile": layer_jobs.null_profile,
    "duplicate_key_report": layer_jobs.duplicate_key_report,
    "unparseable_dates_report": layer_jobs.unparseable_dates_report,
    "usage_quarantine": layer_jobs.usage_quarantine,
    "bronze_load": layer_jobs.bronze_load,
    "bronze_schema_report": layer_jobs.bronze_schema_report,
    "full_refresh": layer_jobs.full_refresh,
    "usage_incremental_merge": layer_jobs.usage_incremental_merge,
    "gold_incremental_refresh": layer_jobs.gold_incremental_refresh,
    "approx_distinct_customers_by_month": layer_jobs.approx_distinct_customers_by_month,
    "session_duration_quantiles": layer_jobs.session_duration_quantiles,
    "data_usage_quantiles_by_plan": layer_jobs.data_usage_quantiles_by_plan,
    "approx_heavy_hitters": layer_jobs.approx_heavy_hitters,
    "usage_spike_days": layer_jobs.usage_spike_days,
    "monthly_data_forecast": layer_jobs.monthly_data_forecast,
    "session_sample_audit": layer_jobs.session_sample_audit,
    "late_session_report": layer_jobs.late_session_report,
    "churn_propensity_scores": layer_jobs.churn_propensity_scores,
    "customer_usage_clusters": layer_jobs.customer_usage_clusters,
    "usage_stream_ingest": streaming.usage_stream_ingest,
    "daily_usage_stream": streaming.daily_usage_stream,
    "daily_revenue_stream": streaming.daily_revenue_stream,
    "heavy_session_alerts": streaming.heavy_session_alerts,
    "quota_alert_stream": streaming.quota_alert_stream,
}
