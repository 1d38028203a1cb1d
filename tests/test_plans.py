"""Physical plans: pushed filters, broadcast of the plan catalogue, no Python in hot paths."""

import contextlib
import io
import os

from subscriber_analytics.plans import jobs
from subscriber_analytics.plans.layers import Layers
from subscriber_analytics.plans.retention import failed_payment_recovery


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_session_filters_reach_the_scan(spark, data_root):
    text = plan_text(Layers(spark, os.path.join(data_root, "sf0.01")).usage)
    assert "PushedFilters: [IsNotNull(data_used_mb), IsNotNull(session_duration_min)" in text
    assert "GreaterThanOrEqual(data_used_mb,0.0)" in text


def test_plan_catalogue_is_broadcast(spark, data_root):
    text = plan_text(Layers(spark, os.path.join(data_root, "sf0.01")).churn)
    assert "BroadcastHashJoin" in text


def test_reports_need_no_dimension_join_when_they_use_none(spark, data_root):
    text = plan_text(jobs.usage_by_network(spark, os.path.join(data_root, "sf0.01")))
    assert "Join" not in text
    scan_lines = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert all("first_name" not in line for line in scan_lines)


def test_top_k_avoids_a_full_sort(spark, data_root):
    text = plan_text(jobs.top_data_users(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in text


def test_reports_run_without_python_workers(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    for job in (jobs.revenue_by_plan, jobs.executive_kpis, jobs.customer_360,
                jobs.monthly_active_customers, jobs.complaint_keyword_counts):
        text = plan_text(job(spark, source))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_dedup_combines_before_the_shuffle(spark, data_root):
    text = plan_text(Layers(spark, os.path.join(data_root, "sf0.01")).usage)
    assert "partial_min" in text


def test_reports_without_customer_columns_never_scan_customers(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    for job in (jobs.revenue_by_channel, jobs.sla_breach_rate_by_type, jobs.monthly_revenue_trend,
                jobs.revenue_by_plan, jobs.arpu_by_plan_month, jobs.usage_kpis,
                jobs.complaints_by_type, jobs.preview_rows):
        assert "customers.parquet" not in plan_text(job(spark, source)), job.__name__


def test_payment_recovery_copies_no_payments(spark):
    # Payments made up for the test: two failures made good by one success, one too early, one lost.
    rows = [(1, "App", "FAILED", 1, 5.0), (1, "Web", "FAILED", 3, 7.0), (1, "Web", "SUCCESS", 8, 9.0),
            (1, "App", "FAILED", 9, 2.5), (2, "App", "FAILED", 1, 1.5), (2, "App", "SUCCESS", 9, 1.5)]
    payments = spark.createDataFrame(rows, "customer_id long, channel string, status string, "
                                           "day int, amount double").selectExpr(
        "*", "make_date(2024, 5, day) AS recharge_day")
    found = failed_payment_recovery(payments)
    assert {tuple(r) for r in found.collect()} == {
        ("App", 3, 1, 1 / 3, 7.0, 4.0), ("Web", 1, 1, 1.0, 5.0, 0.0)}
    text = plan_text(found)
    assert "Join" not in text and "Generate" not in text
