"""Invariants over the test tables: keys, row counts, totals that reconcile, stable results."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from subscriber_analytics.plans import analytics, reports
from subscriber_analytics.plans.layers import Layers
from subscriber_analytics.sources.feeds import FEEDS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layers(request, spark, data_root):
    return Layers(spark, os.path.join(data_root, request.param))


def test_silver_keys_are_unique(layers):
    for feed in FEEDS:
        df = layers.silver(feed)
        assert df.count() == df.select(feed.key).distinct().count(), feed.name


def test_gold_tables_keep_their_row_counts(layers):
    assert layers.churn.count() == layers.customers.count()
    assert layers.usage_gold.count() == layers.usage.count()
    assert layers.complaints_gold.count() == layers.complaints.count()
    paid = layers.recharge.where(F.col("status") == "SUCCESS").count()
    assert layers.revenue.count() == paid


def test_grouped_totals_add_up(layers):
    kpis = reports.usage_kpis(layers.usage_gold).collect()[0]
    by_cat = reports.usage_by_category(layers.usage_gold).collect()
    assert sum(r.sessions for r in by_cat) == kpis.total_sessions
    total = reports.total_revenue(layers.revenue).collect()[0].total_revenue
    by_plan = reports.revenue_by_plan(layers.revenue).collect()
    assert sum(r.revenue for r in by_plan) == pytest.approx(total, rel=1e-9)
    rollup = analytics.revenue_rollup_plan_type_month(layers.revenue).collect()
    grand = [r for r in rollup if r.level == 2]
    assert len(grand) == 1 and grand[0].revenue == pytest.approx(total, rel=1e-9)
    per_type = {}
    for r in rollup:
        if r.level == 0:
            per_type[r.plan_type] = per_type.get(r.plan_type, 0) + r.recharges
    assert per_type == {r.plan_type: r.recharges for r in rollup if r.level == 1}
    churn = reports.churn_summary(layers.churn).collect()[0]
    by_age = reports.churn_by_age_group(layers.churn).collect()
    assert sum(r.customers for r in by_age) == churn.total_customers


def test_customer_first_reports_equal_their_gold_definitions(layers):
    assert_same_rows(analytics.usage_by_device(layers.usage, layers.customers).collect(),
                     reports.usage_by_device(layers.usage_gold).collect())
    assert_same_rows(analytics.top_data_users(layers.usage, layers.customers).collect(),
                     reports.top_data_users(layers.usage_gold).collect(), ordered=True)
    assert_same_rows(
        analytics.revenue_by_device_type_from_facts(layers.recharge, layers.customers).collect(),
        analytics.revenue_by_device_type(layers.revenue).collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        layers = Layers(spark, source)
        results.append((reports.churn_by_plan(layers.churn).collect(),
                        analytics.customer_360(layers.customers, layers.plans, layers.usage,
                                               layers.recharge, layers.complaints).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0][0], results[1][0], ordered=True)
    assert_same_rows(results[0][1], results[1][1])


def test_reports_over_stored_tables_equal_reports_over_raw_feeds(spark, data_root):
    import tempfile

    from subscriber_analytics.plans import jobs, refresh
    from subscriber_analytics.sources.catalog import TableStore

    source = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="stored-"), database="default")
    refresh.full_refresh(spark, source, store).collect()
    for job in (jobs.churn_summary, jobs.revenue_by_plan, jobs.usage_by_device,
                jobs.customer_360, jobs.top_data_users, jobs.complaint_kpis,
                jobs.monthly_active_customers, jobs.plan_performance):
        stored = job(spark, store).drop("load_date").collect()
        raw = job(spark, source).drop("load_date").collect()
        assert_same_rows(stored, raw)


def test_salted_gold_joins_equal_plain_gold_joins(layers):
    from subscriber_analytics.operators.sketches import hot_keys
    from subscriber_analytics.plans import gold

    hot = hot_keys(layers.usage, "customer_id", share=0.001)
    assert hot.count() >= 1
    salted = gold.gold_usage_analysis(layers.usage, layers.customers, layers.plans,
                                      hot_customers=hot)
    assert salted.columns == layers.usage_gold.columns
    assert_same_rows(salted.collect(), layers.usage_gold.collect())
    hot_r = hot_keys(layers.recharge, "customer_id", share=0.001)
    salted_r = gold.gold_revenue_analysis(layers.recharge, layers.plans, layers.customers,
                                          hot_customers=hot_r).drop("load_date")
    assert_same_rows(salted_r.collect(), layers.revenue.drop("load_date").collect())
