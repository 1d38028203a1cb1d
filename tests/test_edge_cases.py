"""Hand-derived answers for the cleaning, labelling and joining rules on small built rows.

All rows here are made up for the tests.
"""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import functions as fn
from subscriber_analytics.plans import gold, reports, silver
from subscriber_analytics.sources.catalog import add_lineage
from subscriber_analytics.sources.feeds import COMPLAINTS, CUSTOMERS, PLANS, RECHARGE, USAGE

NOW = datetime.datetime(2024, 6, 1, 12, 0, 0)


def feed_df(spark, feed, rows):
    """Rows given as dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in feed.column_names) for r in rows]
    return add_lineage(spark.createDataFrame(full, feed.schema()), feed.source, NOW)


def test_status_and_churn_labels(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "f int")
    out = df.select(fn.customer_status("f").alias("s"), fn.churn_category("f").alias("c")).collect()
    assert [r.s for r in out] == ["Churned", "Active", "Active", "Active"]
    assert [r.c for r in out] == ["High Risk Customer", "Active Customer", "Active Customer",
                                  "Active Customer"]


def test_price_and_network_labels_after_fills(spark):
    rows = [{"plan_id": i + 1, "monthly_price": p, "is_5g_enabled": g}
            for i, (p, g) in enumerate([(299.99, True), (300.0, False), (699.99, None),
                                        (700.0, True), (None, False), (float("nan"), False)])]
    plans = silver.silver_plans(feed_df(spark, PLANS, rows)).orderBy("plan_id").collect()
    assert [r.price_category for r in plans] == ["Low", "Medium", "Medium", "Premium", "Low",
                                                 "Low"]
    assert [r.monthly_price for r in plans][4:] == [0.0, 0.0]
    assert [r.network_category for r in plans][:3] == ["5G", "4G", "4G"]
    assert plans[0].voice_minutes == "0" and plans[0].validity_days == 0


def test_usage_validity_gigabytes_and_bands(spark):
    mbs = [5, 128, 1018, 1019, 1029.12, 5114, 5115, -1, None, 0, float("nan")]
    rows = [{"usage_id": i, "customer_id": 1, "data_used_mb": float(m) if m is not None else None,
             "session_duration_min": 1, "session_date": "2024-01-31 23:59:59",
             "network_type": " 4g"} for i, m in enumerate(mbs)]
    rows.append({"usage_id": 99, "customer_id": 1, "data_used_mb": 1.0,
                 "session_duration_min": -1})
    rows.append({"usage_id": 98, "customer_id": 1, "data_used_mb": 1.0})
    out = {r.usage_id: r for r in silver.silver_usage(feed_df(spark, USAGE, rows)).collect()}
    assert sorted(out) == [0, 1, 2, 3, 4, 5, 6, 9, 10]
    gb = [out[i].data_used_gb for i in range(7)]
    assert gb == [0.0, 0.13, 0.99, 1.0, 1.01, 4.99, 5.0]
    cats = [out[i].usage_category for i in range(7)]
    assert cats == ["Low Usage"] * 3 + ["Medium Usage"] * 3 + ["High Usage"]
    assert out[10].usage_category == "High Usage"
    assert out[0].network_type == "4G"
    assert out[0].usage_date == datetime.date(2024, 1, 31)


def test_recharge_amount_rules_fills_and_bands(spark):
    amounts = [0.0, None, 199.99, 200.0, 699.99, 700.0]
    rows = [{"recharge_id": i, "customer_id": 1, "amount": a, "cashback": 0.0,
             "status": "SUCCESS", "channel": "App"} for i, a in enumerate(amounts)]
    rows.append({"recharge_id": 10, "customer_id": 1, "amount": 50.0, "cashback": float("nan")})
    cleaned = silver.silver_recharge(feed_df(spark, RECHARGE, rows))
    out = {r.recharge_id: r for r in cleaned.collect()}
    assert sorted(out) == [2, 3, 4, 5, 10]
    assert [out[i].recharge_category for i in (2, 3, 4, 5)] == ["Small", "Medium", "Medium",
                                                                "Large"]
    assert out[10].channel == "UNKNOWN" and out[10].status == "PENDING"
    assert out[10].cashback == 0.0


def test_recharge_valid_duplicate_wins_in_either_order(spark):
    for order in ([-5.0, 50.0], [50.0, -5.0]):
        rows = [{"recharge_id": 7, "customer_id": 1, "amount": a, "status": "SUCCESS"}
                for a in order]
        out = silver.silver_recharge(feed_df(spark, RECHARGE, rows)).collect()
        assert [r.amount for r in out] == [50.0]


def test_null_usage_ids_collapse_to_one_row(spark):
    rows = [{"usage_id": None, "customer_id": 1, "data_used_mb": m, "session_duration_min": 1}
            for m in (10.0, 20.0)]
    out = silver.silver_usage(feed_df(spark, USAGE, rows)).collect()
    assert len(out) == 1 and out[0].data_used_mb == 10.0


def test_complaint_status_priority_and_resolution(spark):
    rows = [
        {"complaint_id": 1, "customer_id": 1, "status": " ", "priority": "HIGH",
         "resolution_days": None, "complaint_type": "SIM issue"},
        {"complaint_id": 2, "customer_id": 1, "status": None, "priority": "High",
         "resolution_days": 2},
        {"complaint_id": 3, "customer_id": 1, "status": "closed ", "priority": "MEDIUM",
         "resolution_days": 3},
        {"complaint_id": 4, "customer_id": 1, "priority": None, "resolution_days": 7},
        {"complaint_id": 5, "customer_id": 1, "resolution_days": 8},
    ]
    sc = silver.silver_complaints(feed_df(spark, COMPLAINTS, rows))
    out = {r.complaint_id: r for r in sc.collect()}
    assert out[1].status == "" and out[2].status == "OPEN" and out[3].status == "CLOSED"
    assert out[1].complaint_type == "Sim Issue"
    assert [out[i].priority_score for i in (1, 2, 3, 4)] == [3, 1, 2, 2]
    assert [out[i].resolution_category for i in (1, 2, 3, 4, 5)] == [
        "Fast", "Fast", "Medium", "Medium", "Delayed"]
    customers = silver.silver_customers(feed_df(spark, CUSTOMERS, [{"customer_id": 1}]))
    g = {r.complaint_id: r for r in gold.gold_complaint_analysis(sc, customers).collect()}
    assert [g[i].complaint_severity for i in (1, 2, 3, 4)] == ["Critical", "Low", "Moderate",
                                                               "Moderate"]
    assert [g[i].service_performance for i in (1, 2, 3, 5)] == ["Excellent", "Excellent",
                                                                "Average", "Poor"]


def test_title_case_and_dates(spark):
    df = spark.createDataFrame([("SIM issue", "2024-01-31 23:59:59"), ("5G max", "31/01/2024"),
                                ("mary-ann", ""), ("\tROJOVI", "2024-01-31T10:00")],
                               "t string, d string")
    out = df.select(fn.clean_title("t").alias("t"), fn.parse_date("d").alias("d")).collect()
    assert [r.t for r in out] == ["Sim Issue", "5g Max", "Mary-ann", "\trojovi"]
    assert [r.d for r in out] == [datetime.date(2024, 1, 31), None, None,
                                  datetime.date(2024, 1, 31)]
    with pytest.raises(Exception):
        df.select(fn.parse_date("d", strict=True)).collect()


def test_plans_come_from_the_fact_not_the_customer(spark):
    customers = silver.silver_customers(feed_df(spark, CUSTOMERS, [
        {"customer_id": 1, "plan_id": 1, "first_name": " asha "}]))
    plans = silver.silver_plans(feed_df(spark, PLANS, [
        {"plan_id": 1, "plan_name": "one"}, {"plan_id": 2, "plan_name": "two"}]))
    usage = silver.silver_usage(feed_df(spark, USAGE, [
        {"usage_id": 1, "customer_id": 1, "plan_id": 2, "data_used_mb": 100.0,
         "session_duration_min": 1},
        {"usage_id": 2, "customer_id": 1, "plan_id": 2, "data_used_mb": 6000.0,
         "session_duration_min": 1}]))
    recharge = silver.silver_recharge(feed_df(spark, RECHARGE, [
        {"recharge_id": 1, "customer_id": 1, "plan_id": 2, "amount": 700.0, "cashback": 1.0,
         "status": " success "},
        {"recharge_id": 2, "customer_id": 1, "plan_id": 2, "amount": 10.0, "cashback": 25.0,
         "status": "SUCCESS"},
        {"recharge_id": 3, "customer_id": 1, "plan_id": 2, "amount": 200.0, "status": "SUCCESS"},
        {"recharge_id": 4, "customer_id": 99, "plan_id": 99, "amount": 20.0, "status": "SUCCESS"},
        {"recharge_id": 5, "customer_id": 1, "plan_id": 2, "amount": 20.0}]))
    churn = gold.gold_customer_churn_analysis(customers, plans).collect()
    assert churn[0].plan_name == "One" and churn[0].first_name == "Asha"
    g_usage = gold.gold_usage_analysis(usage, customers, plans).orderBy("usage_id").collect()
    assert [r.plan_name for r in g_usage] == ["Two", "Two"]
    assert [r.customer_usage_segment for r in g_usage] == ["Low User", "Heavy User"]
    revenue = gold.gold_revenue_analysis(recharge, plans, customers)
    rows = {r.recharge_id: r for r in revenue.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].plan_name == "Two" and rows[1].source == "customers.csv"
    assert [(rows[i].net_revenue, rows[i].revenue_category) for i in (1, 2, 3)] == [
        (699.0, "Medium Revenue"), (-15.0, "Low Revenue"), (200.0, "Medium Revenue")]
    assert rows[4].plan_name is None and rows[4].first_name is None
    by_plan = {r.plan_name: r.revenue for r in reports.revenue_by_plan(revenue).collect()}
    assert by_plan[None] == 20.0


def test_churn_summary_rates_and_empty_input(spark):
    churn = spark.createDataFrame([(1,), (0,), (None,)], "churn_flag int")
    row = reports.churn_summary(churn).collect()[0]
    assert (row.total_customers, row.churned_customers, row.churn_rate) == (3, 1, Decimal("33.33"))
    empty = reports.churn_summary(churn.limit(0)).collect()[0]
    assert (empty.total_customers, empty.churned_customers, empty.churn_rate) == (0, None, None)
    assert dict(reports.churn_summary(churn).dtypes)["churn_rate"] == "decimal(27,2)"


def test_top_users_ties_go_to_smaller_ids(spark):
    usage = spark.createDataFrame([(i, "a", "b", 1.0) for i in range(20, 9, -1)],
                                  "customer_id long, first_name string, last_name string, "
                                  "data_used_gb double")
    top = reports.top_data_users(usage).collect()
    assert [r.customer_id for r in top] == list(range(10, 20))


def test_lineage_is_one_time_and_the_feed_name(spark):
    rows = [{"usage_id": i, "customer_id": 1} for i in range(5)]
    bronze = feed_df(spark, USAGE, rows).repartition(3)
    out = bronze.select("load_date", "source").distinct().collect()
    assert len(out) == 1 and out[0].source == "internet_usage.csv"


def test_executive_kpis_of_empty_tables(spark):
    empty = spark.createDataFrame([], "churn_flag int, net_revenue double, data_used_gb double")
    row = reports.executive_kpis(empty, empty, empty, empty).collect()[0]
    assert (row.total_customers, row.total_revenue, row.total_data_gb,
            row.total_complaints) == (0, None, None, 0)


def test_sum_hundredths_is_exact_and_propagates_nan(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,)], "x double")
    assert df.agg(fn.sum_hundredths("x")).collect()[0][0] == 0.6
    nan = spark.createDataFrame([(0.1,), (float("nan"),)], "x double")
    value = nan.agg(fn.sum_hundredths("x")).collect()[0][0]
    assert value != value
    assert df.where(F.lit(False)).agg(fn.sum_hundredths("x")).collect()[0][0] is None


def test_sql_over_layer_views_matches_the_dataframe_report(spark, data_root):
    import os

    from compare import assert_same_rows

    from subscriber_analytics.plans.layers import Layers

    layers = Layers(spark, os.path.join(data_root, "sf0.001"))
    by_sql = layers.sql("SELECT plan_name, SUM(net_revenue) AS revenue "
                        "FROM gold_revenue_analysis GROUP BY plan_name").collect()
    by_df = reports.revenue_by_plan(layers.revenue).collect()
    assert_same_rows(by_sql, by_df)


def test_a_feed_without_a_declared_column_is_rejected_clearly(spark):
    import os
    import tempfile

    from subscriber_analytics.sources.feeds import read_feed

    folder = tempfile.mkdtemp(prefix="feed-")
    spark.createDataFrame([(1, 2)], "usage_id long, customer_id long").write.parquet(
        os.path.join(folder, "internet_usage.parquet"))
    with pytest.raises(ValueError, match="plan_id"):
        read_feed(spark, folder, USAGE)
