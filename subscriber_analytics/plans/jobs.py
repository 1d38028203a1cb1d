"""Runnable jobs: each takes a SparkSession and the folder holding the raw feeds.

Report jobs build the layers they need lazily from the raw feeds and return the report as a
DataFrame; nothing runs until the caller acts on it. Report and analytics jobs also accept a
``TableStore`` in place of the folder: they then read the silver and gold tables a
``full_refresh`` stored, which is how scheduled reports should run on large data. Feeds in another
format than Parquet are passed as ``Layers(spark, folder, "csv")`` in place of the folder. Jobs whose
purpose is to store a table write it into the session catalog and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.plans import (
    activity, analytics, history, incremental, insights, network, quality, refresh, reports,
    retention,
)
from subscriber_analytics.plans.layers import Layers
from subscriber_analytics.sources.catalog import GOLD_DATABASE, TableStore
from subscriber_analytics.sources.feeds import (
    COMPLAINTS, CUSTOMERS, FEEDS, PLANS, RECHARGE, USAGE, read_churn_dates, read_side_table,
)


def _layers(spark: SparkSession, source_dir: str | TableStore | Layers) -> Layers:
    """Layers built from a folder of raw feeds, or read from a store a refresh filled."""
    if isinstance(source_dir, Layers):
        return source_dir
    if isinstance(source_dir, TableStore):
        return Layers.from_tables(spark, source_dir)
    return Layers(spark, source_dir)


# silver and gold tables -----------------------------------------------------------------
def _store_silver(spark: SparkSession, source_dir: str, feed) -> DataFrame:
    layers = _layers(spark, source_dir)
    return TableStore(spark).overwrite(layers.silver(feed), feed.silver_table)


def silver_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the subscriber master and replace table silver_customers."""
    return _store_silver(spark, source_dir, CUSTOMERS)


def silver_plans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the tariff catalogue and replace table silver_plans."""
    return _store_silver(spark, source_dir, PLANS)


def silver_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean data sessions and replace table silver_usage."""
    return _store_silver(spark, source_dir, USAGE)


def silver_recharge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean payments and replace table silver_recharge."""
    return _store_silver(spark, source_dir, RECHARGE)


def silver_complaints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean service tickets and replace table silver_complaints."""
    return _store_silver(spark, source_dir, COMPLAINTS)


def _store_gold(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return TableStore(spark).overwrite(df, name, GOLD_DATABASE)


def _gold_layers(spark: SparkSession, source_dir: str | Layers) -> Layers:
    feeds = _layers(spark, source_dir)
    return Layers(spark, feeds.source_dir, feeds.fmt, split_hot_keys=True)


def gold_customer_churn_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store telecom_gold.gold_customer_churn_analysis."""
    return _store_gold(spark, _layers(spark, source_dir).churn,
                       "gold_customer_churn_analysis")


def gold_revenue_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store telecom_gold.gold_revenue_analysis."""
    return _store_gold(spark, _gold_layers(spark, source_dir).revenue, "gold_revenue_analysis")


def gold_usage_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store telecom_gold.gold_usage_analysis."""
    return _store_gold(spark, _gold_layers(spark, source_dir).usage_gold,
                       "gold_usage_analysis")


def gold_complaint_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store telecom_gold.gold_complaint_analysis."""
    return _store_gold(spark, _gold_layers(spark, source_dir).complaints_gold,
                       "gold_complaint_analysis")


# reports over gold ----------------------------------------------------------------------
def churn_summary(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Headline churn: customers, churned and churn rate."""
    return reports.churn_summary(_layers(spark, source_dir).churn)


def churn_by_plan(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Customers and churned customers per current plan name."""
    return reports.churn_by_plan(_layers(spark, source_dir).churn)


def total_revenue(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Total net revenue from successful recharges."""
    return reports.total_revenue(_layers(spark, source_dir).revenue)


def revenue_by_plan(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Net revenue per plan name paid for, largest first."""
    return reports.revenue_by_plan(_layers(spark, source_dir).revenue)


def top_data_users(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """The ten subscribers with the most data used."""
    layers = _layers(spark, source_dir)
    return analytics.top_data_users(layers.usage, layers.customers)


def usage_by_network(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Total data per network type."""
    return reports.usage_by_network(_layers(spark, source_dir).usage_gold)


def complaints_by_performance(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Complaints per service-performance label."""
    return reports.complaints_by_performance(_layers(spark, source_dir).complaints_gold)


def executive_kpis(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Customers, net revenue, data and complaints in one row."""
    layers = _layers(spark, source_dir)
    return reports.executive_kpis(layers.churn, layers.revenue, layers.usage_gold,
                                  layers.complaints_gold)


def revenue_by_channel(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Net revenue per payment channel."""
    return reports.revenue_by_channel(_layers(spark, source_dir).revenue)


def monthly_revenue_trend(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Net revenue per calendar month of payment."""
    return reports.monthly_revenue_trend(_layers(spark, source_dir).revenue)


def churn_by_age_group(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Churn per age band."""
    return reports.churn_by_age_group(_layers(spark, source_dir).churn)


def churn_by_gender(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Churn per stored gender value."""
    return reports.churn_by_gender(_layers(spark, source_dir).churn)


def churn_by_plan_type(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Churn per plan type of the current plan."""
    return reports.churn_by_plan_type(_layers(spark, source_dir).churn)


def usage_kpis(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Total data, mean session length and number of sessions."""
    return reports.usage_kpis(_layers(spark, source_dir).usage_gold)


def usage_by_category(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Sessions and data per usage band."""
    return reports.usage_by_category(_layers(spark, source_dir).usage_gold)


def usage_by_device(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Sessions and data per device type."""
    layers = _layers(spark, source_dir)
    return analytics.usage_by_device(layers.usage, layers.customers)


def complaint_kpis(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Total, open and closed complaints and mean resolution days."""
    return reports.complaint_kpis(_layers(spark, source_dir).complaints_gold)


def complaints_by_type(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Complaints per complaint type."""
    return reports.complaints_by_type(_layers(spark, source_dir).complaints_gold)


def complaints_by_priority(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Complaints and mean resolution days per stored priority."""
    return reports.complaints_by_priority(_layers(spark, source_dir).complaints_gold)


def resolution_trend(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Complaints and mean resolution days per month."""
    return reports.resolution_trend(_layers(spark, source_dir).complaints_gold)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Up to n rows of the gold revenue table, for a quick look."""
    revenue = _layers(spark, source_dir).revenue
    return revenue.select("customer_id", "recharge_id", "plan_id", "plan_name", "net_revenue",
                          "channel", "status", "recharge_day", "revenue_category").limit(n)


# analytics ------------------------------------------------------------------------------
def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per subscriber; replaces table customer_360."""
    layers = _layers(spark, source_dir)
    profile = analytics.customer_360(layers.customers, layers.plans, layers.usage,
                                     layers.recharge, layers.complaints,
                                     layers.plans_fit_broadcast)
    return TableStore(spark).overwrite(profile, "customer_360")


def monthly_active_customers(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Distinct subscribers with sessions per month."""
    return analytics.monthly_active_customers(_layers(spark, source_dir).usage)


def arpu_by_plan_month(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Net revenue per paying subscriber per plan name and month."""
    return analytics.arpu_by_plan_month(_layers(spark, source_dir).revenue)


def revenue_rollup_plan_type_month(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Revenue by plan type and month with subtotals and a grand total."""
    return analytics.revenue_rollup_plan_type_month(_layers(spark, source_dir).revenue)


def revenue_cube_channel_plan_type(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Revenue for every combination of channel and plan type with subtotals."""
    return analytics.revenue_cube_channel_plan_type(_layers(spark, source_dir).revenue)


def recharge_success_rate_by_channel(spark: SparkSession,
                                     source_dir: str | TableStore) -> DataFrame:
    """Share of valid recharge attempts that succeed, per channel."""
    return analytics.recharge_success_rate_by_channel(_layers(spark, source_dir).recharge)


def plan_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts billed on a plan other than the subscriber's current plan."""
    layers = _gold_layers(spark, source_dir)
    return analytics.plan_mismatch_report(layers.usage, layers.recharge, layers.customers,
                                          layers.hot_customers(USAGE),
                                          layers.hot_customers(RECHARGE))


def orphan_fact_report(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Clean facts pointing to unknown customers or plans."""
    layers = _layers(spark, source_dir)
    return analytics.orphan_fact_report(layers.usage, layers.recharge, layers.complaints,
                                        layers.customers, layers.plans,
                                        layers.plans_fit_broadcast)


def top_revenue_customers(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """The ten subscribers with the most net revenue."""
    layers = _layers(spark, source_dir)
    return analytics.top_revenue_customers(layers.recharge, layers.customers)


def top_data_users_by_network(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """The three heaviest data users per network type."""
    return analytics.top_data_users_by_network(_layers(spark, source_dir).usage)


def customer_data_rank_in_plan(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Rank of every subscriber's data use within their current plan."""
    layers = _layers(spark, source_dir)
    return analytics.customer_data_rank_in_plan(layers.usage, layers.customers)


def cumulative_monthly_revenue(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Monthly revenue with its running total."""
    return analytics.cumulative_monthly_revenue(_layers(spark, source_dir).revenue)


def revenue_month_over_month(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Monthly revenue against the previous calendar month."""
    return analytics.revenue_month_over_month(_layers(spark, source_dir).revenue)


def recharge_interval_stats(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Payment count, first and last day and mean gap per subscriber."""
    return analytics.recharge_interval_stats(_layers(spark, source_dir).recharge)


def churn_by_complaint_count(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Churn rate by number of complaints raised."""
    layers = _layers(spark, source_dir)
    return analytics.churn_by_complaint_count(layers.churn, layers.complaints)


def churn_by_usage_segment(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Churn rate by mean session size."""
    layers = _layers(spark, source_dir)
    return analytics.churn_by_usage_segment(layers.churn, layers.usage)


def repeat_complainers(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Subscribers with three or more complaints."""
    return analytics.repeat_complainers(_layers(spark, source_dir).complaints)


def sla_breach_rate_by_type(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Share of complaints resolved late, per type."""
    return analytics.sla_breach_rate_by_type(_layers(spark, source_dir).complaints_gold)


def usage_by_hour_of_day(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Sessions and data by starting hour."""
    return analytics.usage_by_hour_of_day(_layers(spark, source_dir).usage)


def revenue_by_device_type(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Revenue and paying subscribers per device type."""
    layers = _layers(spark, source_dir)
    return analytics.revenue_by_device_type_from_facts(layers.recharge, layers.customers)


def shared_email_customers(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """E-mail addresses shared by several subscribers."""
    return analytics.shared_email_customers(_layers(spark, source_dir).customers)


def churned_with_recent_usage(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Churned subscribers with sessions in the last 30 days of the data."""
    layers = _layers(spark, source_dir)
    return analytics.churned_with_recent_usage(layers.customers, layers.usage)


def quota_overage_by_month(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Subscriber-months above the current plan's data quota."""
    layers = _layers(spark, source_dir)
    return analytics.quota_overage_by_month(layers.usage, layers.customers, layers.plans,
                                            layers.plans_fit_broadcast)


def join_cohort_recharge_retention(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Paying subscribers per join-month cohort and month."""
    layers = _layers(spark, source_dir)
    return analytics.join_cohort_recharge_retention(layers.customers, layers.recharge)


def complaint_keyword_counts(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Complaints and mentions per complaint type and remark word."""
    return analytics.complaint_keyword_counts(_layers(spark, source_dir).complaints)


def inactive_paying_customers(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Inactive or churned subscribers who still paid."""
    layers = _layers(spark, source_dir)
    return analytics.inactive_paying_customers(layers.customers, layers.recharge)


def churn_by_device_type(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Churn per device type."""
    return analytics.churn_by_device_type(_layers(spark, source_dir).churn)


def revenue_by_recharge_category(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Successful recharges and revenue per gross-amount band."""
    return analytics.revenue_by_recharge_category(_layers(spark, source_dir).recharge)


def usage_by_plan_network(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Sessions and data per network generation of the billed plan."""
    layers = _layers(spark, source_dir)
    return analytics.usage_by_plan_network(layers.usage, layers.plans, layers.plans_fit_broadcast)


def plan_performance(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Subscribers, churn, paid revenue and billed usage per tariff plan."""
    layers = _layers(spark, source_dir)
    return analytics.plan_performance(layers.plans, layers.customers, layers.recharge,
                                      layers.usage)


def churn_by_preferred_channel(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Churn per preferred contact channel."""
    return analytics.churn_by_preferred_channel(_layers(spark, source_dir).churn)


def complaint_update_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets updated after their first delivery, per complaint type."""
    layers = _layers(spark, source_dir)
    return analytics.complaint_update_report(layers.raw(COMPLAINTS), layers.complaints)


def plan_change_flows(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Moves between tariff plans per pair of plans and month."""
    return analytics.plan_change_flows(_layers(spark, source_dir).recharge)


def customer_value_segments(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Net revenue, paying months and value band per paying subscriber."""
    layers = _layers(spark, source_dir)
    return analytics.customer_value_segments(layers.customers, layers.recharge)


# retention --------------------------------------------------------------------------------
def monthly_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber base month by month, with who joined, who left and the churn rate."""
    layers = _layers(spark, source_dir)
    return retention.monthly_churn_rate(layers.customers,
                                        read_churn_dates(spark, layers.source_dir))


def complaint_before_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaints of churned subscribers per type and months before they left."""
    layers = _layers(spark, source_dir)
    return retention.complaint_before_churn(
        layers.customers, read_churn_dates(spark, layers.source_dir), layers.complaints)


def failed_payment_recovery(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Failed payments made good within a week, and money that stays lost, per channel."""
    return retention.failed_payment_recovery(_layers(spark, source_dir).recharge)


# data quality -----------------------------------------------------------------------------
def _raw_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    layers = _layers(spark, source_dir)
    return {feed.name: layers.raw(feed) for feed in FEEDS}


def raw_feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each cleaning rule, per raw feed."""
    return quality.raw_feed_validation(_raw_feeds(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every raw column."""
    return quality.null_profile(_raw_feeds(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw keys delivered more than once, with copies and versions."""
    return quality.duplicate_key_report(_raw_feeds(spark, source_dir))


def unparseable_dates_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unparseable date texts per feed and shape."""
    return quality.unparseable_dates_report(_raw_feeds(spark, source_dir))


def usage_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw session rows the silver job drops, with the reason; replaces usage_quarantine."""
    rejected = quality.usage_quarantine(_layers(spark, source_dir).raw(USAGE))
    return TableStore(spark).overwrite(rejected, "usage_quarantine")


# loads and refreshes ----------------------------------------------------------------------
def bronze_load(spark: SparkSession, source_dir: str | Layers) -> DataFrame:
    """Load the five raw feeds into bronze tables."""
    feeds = _layers(spark, source_dir)
    return refresh.bronze_load(spark, feeds.source_dir, fmt=feeds.fmt)


def bronze_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns, positions and types of the bronze tables."""
    return refresh.bronze_schema_report(spark, source_dir)


def full_refresh(spark: SparkSession, source_dir: str | Layers) -> DataFrame:
    """Rebuild all 14 tables in layer order."""
    feeds = _layers(spark, source_dir)
    return refresh.full_refresh(spark, feeds.source_dir, fmt=feeds.fmt)


def usage_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load sessions in two batches and merge the second into silver usage."""
    return refresh.usage_incremental_merge(spark, source_dir)


def gold_incremental_refresh(spark: SparkSession, source_dir: str | Layers,
                             since: str = "2024-12-01") -> DataFrame:
    """Load the facts dated before ``since``, merge all others and the subscriber extracts as one
    batch, and list every gold row that changed.

    ``incremental.merge_batch`` does the same for batches as they arrive.
    """
    layers = _layers(spark, source_dir)
    store = incremental.KeyedStore(spark)
    early, late = {}, {}
    for feed in FEEDS:
        rows = layers.raw(feed)
        early[feed.name] = rows
        if feed in (USAGE, RECHARGE, COMPLAINTS):
            is_early = F.coalesce(F.col(feed.date_column) < since, F.lit(False))
            early[feed.name], late[feed.name] = rows.where(is_early), rows.where(~is_early)
    incremental.load(store, early)
    return incremental.merge_batch(
        store, late, read_side_table(spark, layers.source_dir, "customer_extracts"))


def churn_early_warning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk of leaving within 90 days as of a past day, per subscriber; replaces tables
    churn_early_warning and churn_early_warning_quality (area under the ROC curve)."""
    layers = _layers(spark, source_dir)
    store = TableStore(spark)
    scores = store.overwrite(retention.churn_early_warning(
        layers.customers, read_churn_dates(spark, layers.source_dir), layers.plans, layers.usage,
        layers.recharge, layers.complaints), "churn_early_warning")
    store.overwrite(retention.area_under_roc(scores, "churn_risk", "left_within_90_days"),
                    "churn_early_warning_quality")
    return scores


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each subscriber with the days it was valid; replaces table
    customer_history."""
    layers = _layers(spark, source_dir)
    extracts = read_side_table(spark, layers.source_dir, "customer_extracts")
    return TableStore(spark).overwrite(history.customer_history(layers.customers, extracts),
                                       "customer_history")


# network ----------------------------------------------------------------------------------
def _network(spark: SparkSession, layers: Layers) -> DataFrame:
    return network.gold_network_analysis(layers.usage, *[
        read_side_table(spark, layers.source_dir, name)
        for name in ("session_towers", "towers", "locations")])


def gold_network_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions with the tower that served them and its location; replaces the gold table."""
    return TableStore(spark).overwrite(_network(spark, _layers(spark, source_dir)),
                                       "gold_network_analysis", GOLD_DATABASE)


def usage_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, subscribers and data per state, city, zone and tower status."""
    return network.usage_by_area(_network(spark, _layers(spark, source_dir)))


def complaint_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaints per type and tower that last served the subscriber."""
    layers = _layers(spark, source_dir)
    return network.complaint_hotspots(
        layers.complaints, layers.usage,
        read_side_table(spark, layers.source_dir, "session_towers"),
        read_side_table(spark, layers.source_dir, "towers"))


def tower_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tower's busiest hour and the share of its capacity used then."""
    layers = _layers(spark, source_dir)
    return network.tower_peak_load(layers.usage, *[
        read_side_table(spark, layers.source_dir, name) for name in ("session_towers", "towers")])


def lapsed_plan_usage(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Prepaid data use on days that no payment covered, per subscriber."""
    layers = _layers(spark, source_dir)
    return network.lapsed_plan_usage(layers.usage, layers.recharge, layers.plans)


def rolling_active_subscribers(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Daily, weekly and monthly active subscribers; replaces table active_subscribers_daily, from
    which ``activity.active_between`` answers any other period."""
    summaries = TableStore(spark).overwrite(
        activity.daily_summaries(_layers(spark, source_dir).usage), "active_subscribers_daily")
    return activity.rolling_active_subscribers(summaries)


# approximate, statistical and model-based ---------------------------------------------------
def approx_distinct_customers_by_month(spark: SparkSession,
                                       source_dir: str | TableStore) -> DataFrame:
    """Estimated distinct active subscribers per month."""
    return insights.approx_distinct_customers_by_month(_layers(spark, source_dir).usage)


def session_duration_quantiles(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Approximate session-length percentiles per network type."""
    return insights.session_duration_quantiles(_layers(spark, source_dir).usage)


def data_usage_quantiles_by_plan(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Approximate median and 95th percentile of data per session, per plan name."""
    return insights.data_usage_quantiles_by_plan(_layers(spark, source_dir).usage_gold)


def approx_heavy_hitters(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Subscribers holding at least 1% of all sessions."""
    return insights.approx_heavy_hitters(_layers(spark, source_dir).usage)


def usage_spike_days(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Days with data volume far above the previous four weeks, per network type."""
    return insights.usage_spike_days(_layers(spark, source_dir).usage)


def monthly_data_forecast(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Three-month data-volume forecast per network type."""
    return insights.monthly_data_forecast(_layers(spark, source_dir).usage)


def session_sample_audit(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """A reproducible one-percent sample of clean sessions."""
    return insights.session_sample_audit(_layers(spark, source_dir).usage)


def late_session_report(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Sessions delivered more than a day behind the latest session time seen."""
    return insights.late_session_report(_layers(spark, source_dir).usage)


def churn_propensity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn likelihood per subscriber; stores tables churn_features (read by every training
    step), churn_scores and churn_model_metrics (ROC AUC over all flagged customers, and on a
    held-out fifth)."""
    layers = _layers(spark, source_dir)
    features = insights.churn_features(layers.customers, layers.plans, layers.usage,
                                       layers.recharge, layers.complaints,
                                       layers.plans_fit_broadcast)
    store = TableStore(spark)
    features = store.overwrite(features, "churn_features")
    scores, auc = insights.churn_propensity_scores(features)
    held_out = insights.churn_holdout_auc(features)
    counted = scores.agg(F.count(F.lit(1)).alias("scored_customers"))
    metrics = counted.select(
        F.explode(F.array(
            F.struct(F.lit("area_under_roc").alias("metric"), F.lit(auc).alias("value")),
            F.struct(F.lit("area_under_roc_held_out").alias("metric"),
                     F.lit(held_out).alias("value")))).alias("m"),
        "scored_customers").select("m.metric", "m.value", "scored_customers")
    store.overwrite(metrics, "churn_model_metrics")
    return store.overwrite(scores, "churn_scores")


def customer_usage_clusters(spark: SparkSession, source_dir: str | TableStore) -> DataFrame:
    """Five usage clusters of subscribers with sessions."""
    return insights.customer_usage_clusters(_layers(spark, source_dir).usage)
