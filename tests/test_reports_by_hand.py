"""Reports over small tables whose results can be told by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators.ml import kmeans_clusters
from subscriber_analytics.plans import analytics, insights, refresh

DAY = dt.date(2024, 3, 5)


def test_updated_tickets_are_told_from_exact_copies(spark):
    raw = spark.createDataFrame([
        (1, 10, "OPEN", None), (1, 10, "CLOSED", 4),      # closed later, no days at first
        (2, 10, "OPEN", 2), (2, 10, "OPEN", 2),           # an exact copy
        (3, 11, "CLOSED", 1),
        (4, None, "OPEN", 1),                             # no customer, not a valid ticket
    ], "complaint_id long, customer_id long, status string, resolution_days int")
    silver = spark.createDataFrame([(1, "Billing"), (2, "Billing"), (3, None)],
                                   "complaint_id long, complaint_type string")
    rows = {tuple(r) for r in analytics.complaint_update_report(raw, silver).collect()}
    assert rows == {("Billing", 2, 1, 0.5, 4.0), (None, 1, 0, 0.0, None)}


def test_payments_without_a_date_count_in_the_revenue(spark):
    payments = spark.createDataFrame([
        (1, DAY, 100.0, "SUCCESS"), (1, None, 60.0, "SUCCESS"), (1, DAY, 5.0, "FAILED"),
        (2, None, 900.0, "SUCCESS"), (3, DAY, 1.0, "SUCCESS"),
    ], "customer_id long, recharge_day date, net_revenue double, status string")
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    rows = {tuple(r) for r in analytics.customer_value_segments(customers, payments).collect()}
    assert rows == {(1, 160.0, 1, 160.0, "Low Value"), (2, 900.0, 0, 900.0, "High Value")}


def test_forecast_uses_months_without_a_session_on_the_last_day(spark):
    # 4G sessions never fall on a month's last day; the feed ends within April.
    days = [("4G", dt.date(2024, m, 10), float(m)) for m in (1, 2, 3)]
    days += [("5G", dt.date(2024, m, 28), 2.0) for m in (1, 2, 3)]
    days.append(("5G", dt.date(2024, 4, 3), 9.0))
    usage = spark.createDataFrame(days, "network_type string, usage_date date, data_used_gb double")
    rows = insights.monthly_data_forecast(usage).orderBy("network_type", "month").collect()
    assert [(r.network_type, r.month.month, r.months_fitted) for r in rows] == [
        (net, month, 3) for net in ("4G", "5G") for month in (5, 6, 7)]
    assert [r.forecast_data_gb for r in rows] == pytest.approx([5, 6, 7, 2, 2, 2])


def test_clusters_that_do_not_settle_raise_an_error(spark):
    points = spark.range(50).select((F.col("id") * F.col("id")).cast("double").alias("x"))
    with pytest.raises(RuntimeError, match="still change"):
        kmeans_clusters(points, ["x"], k=3, max_rounds=0)


def test_describing_bronze_writes_no_table(spark, data_root):
    before = {t.name for t in spark.catalog.listTables() if not t.isTemporary}
    files = spark.sparkContext._jvm.java.io.File(
        spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"))
    written = sorted(files.list() or [])
    rows = refresh.bronze_schema_report(spark, f"{data_root}/sf0.001").collect()
    assert [r.column_name for r in rows if r.table_name == "bronze_plans"][-2:] == [
        "load_date", "source"]
    assert {t.name for t in spark.catalog.listTables() if not t.isTemporary} == before
    assert sorted(files.list() or []) == written
