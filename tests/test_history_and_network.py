"""Subscriber versions, and what follows from the towers that served sessions."""

import datetime

from pyspark.sql import functions as F

from subscriber_analytics.plans import history, network, retention
from subscriber_analytics.plans.layers import Layers
from subscriber_analytics.sources.feeds import read_side_table


def day(text):
    return datetime.date.fromisoformat(text)


def test_history_ignores_order_and_repeats_of_extracts(spark, data_root):
    source = f"{data_root}/odd"
    customers = Layers(spark, source).customers
    extracts = read_side_table(spark, source, "customer_extracts")
    found = history.customer_history(customers, extracts)
    shuffled = extracts.union(extracts.where("customer_id % 3 = 0")).orderBy(F.rand(3))
    again = history.customer_history(customers, shuffled)
    assert found.exceptAll(again).isEmpty() and again.exceptAll(found).isEmpty()


def test_periods_leave_no_gap(spark, data_root):
    source = f"{data_root}/sf0.01"
    rows = history.customer_history(Layers(spark, source).customers,
                                    read_side_table(spark, source, "customer_extracts"))
    versions = {}
    for row in rows.collect():
        versions.setdefault(row.customer_id, []).append(row)
    for own in versions.values():
        own.sort(key=lambda row: row.valid_from or datetime.date.min)
        assert [row.valid_to for row in own] == [row.valid_from for row in own[1:]] + [None]
        assert [row.is_current for row in own] == [False] * (len(own) - 1) + [True]
        assert all(a[4:] != b[4:] for a, b in zip(own, own[1:]))
    known = history.customers_on(rows, "2024-06-30")
    assert known.count() == known.select("customer_id").distinct().count()


def test_complaints_of_a_subscriber_with_a_third_of_all_sessions(spark):
    usage = spark.range(3_000).select(
        F.col("id").alias("usage_id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
        .alias("customer_id"), F.date_add(F.lit("2024-01-01"), (F.col("id") % 50).cast("int"))
        .alias("usage_date"))
    links = usage.select("usage_id", (F.col("usage_id") % 10).alias("tower_id"))
    towers = spark.createDataFrame([(i, None) for i in range(9)], "tower_id long, status string")
    complaints = spark.createDataFrame(
        [(7, "Billing", day("2024-01-20")), (7, "Billing", day("2024-01-20")),
         (7, None, day("2023-12-31")), (5_000, "Billing", day("2024-02-01")), (7, "Late", None)],
        "customer_id long, complaint_type string, complaint_day date")
    got = network.complaint_hotspots(complaints, usage, links, towers)
    # The last session up to 20 January on a known tower is one of 19 January, whose ids end in 8.
    sessions = sum(i % 10 == 8 for i in range(3_000))
    assert sorted(got.collect(), key=str) == sorted([
        (8, "Billing", 2, 1, sessions, 2_000 / sessions), (None, None, 1, 1, None, None),
        (None, "Billing", 1, 1, None, None)], key=str)


def test_overlapping_payments_cover_their_union(spark):
    plans = spark.createDataFrame([(1, "Prepaid", 10), (2, "Prepaid", 3), (3, "Postpaid", 1)],
                                  "plan_id long, plan_type string, validity_days int")
    paid = [(1, 1, "2024-01-01"), (1, 2, "2024-01-02"), (1, 2, "2024-01-20"), (1, 9, "2024-01-25")]
    recharge = spark.createDataFrame([(c, p, "SUCCESS", day(d)) for c, p, d in paid]
                                     + [(1, 1, "FAILED", day("2023-12-01"))],
                                     "customer_id long, plan_id long, status string, "
                                     "recharge_day date")
    usage = spark.createDataFrame(
        [(1, 1, day("2023-12-20") + datetime.timedelta(i), 1.25 if i else float("nan"))
         for i in range(60)] + [(2, 1, day("2024-01-01"), 1.0), (1, 3, day("2024-01-15"), 1.0)],
        "customer_id long, plan_id long, usage_date date, data_used_gb double")
    # Covered: 1 to 10 and 20 to 22 January. Sessions end on 17 February.
    days = 9 + 26
    assert network.lapsed_plan_usage(usage, recharge, plans).collect() == [
        (1, days, days * 1.25, day("2024-01-11"), day("2024-02-17"))]


def test_later_rows_change_no_early_warning(spark, data_root):
    layers = Layers(spark, f"{data_root}/sf0.001")
    dates = read_side_table(spark, layers.source_dir, "churn_dates")

    def scores(keep):
        rows = retention.churn_early_warning(
            layers.customers.withColumn("is_active", F.lit(None).cast("boolean")), dates,
            layers.plans, layers.usage.where(keep("usage_date")),
            layers.recharge.where(keep("recharge_day")),
            layers.complaints.where(keep("complaint_day"))).collect()
        return {row.customer_id: row for row in rows}

    every = scores(lambda c: F.lit(True))
    cut_off = next(iter(every.values())).cut_off
    early = scores(lambda c: F.col(c) <= cut_off)
    assert every and set(every) == set(early)
    assert all(0 <= row.churn_risk <= 1 and abs(row.churn_risk - early[key].churn_risk) < 1e-6
               and row.left_within_90_days == early[key].left_within_90_days
               for key, row in every.items())
    assert retention.churn_early_warning(
        layers.customers, dates.limit(0), layers.plans, layers.usage, layers.recharge,
        layers.complaints).count() == 0


def test_area_under_roc_counts_pairs(spark):
    rows = [(0.1, False), (0.4, True), (0.4, False), (0.9, True), (0.2, True)]
    scores = spark.createDataFrame(rows, "score double, outcome boolean")
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x for b, y in rows if not y]
    found = retention.area_under_roc(scores, "score", "outcome").first()[0]
    assert abs(found - sum(pairs) / len(pairs)) < 1e-12
