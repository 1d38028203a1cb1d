"""Streams that stop and restart, merges replayed twice, CSV input and repeated refreshes.

The split feeds below are cut from the test tables by the tests themselves.
"""

import datetime
import functools
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import assert_same_rows
from subscriber_analytics import streaming
from subscriber_analytics.plans import refresh, silver
from subscriber_analytics.plans.layers import Layers
from subscriber_analytics.sources.catalog import TableStore
from subscriber_analytics.sources.feeds import FEEDS, RECHARGE, USAGE, read_feed

USAGE_COLS = [*USAGE.column_names, "data_used_gb", "usage_date", "usage_category"]


def _split_feed(spark, source, feed, target, parts):
    """Write the feed as several files, in delivery order of its key, into ``target``."""
    raw = read_feed(spark, source, feed).withColumn(
        "__part", F.pmod(F.coalesce(F.col(feed.key), F.lit(0)), F.lit(parts)))
    paths = []
    for p in range(parts):
        out = os.path.join(target, f"_staging_{p}")
        raw.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(out)
        file = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        paths.append((os.path.join(out, file), f"{feed.name}-{p:03d}.parquet"))
    return paths


def _expected_usage(spark, source):
    return Layers(spark, source).usage.select(*USAGE_COLS).collect()


def test_stream_ingest_survives_restarts(spark, data_root):
    source = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    files = _split_feed(spark, source, USAGE, tempfile.mkdtemp(prefix="split-"), 4)
    for i, (path, name) in enumerate(files):
        shutil.copy(path, os.path.join(landing, name))
        if i in (1, 3):
            result = streaming.usage_stream_ingest(spark, landing, span=1_000,
                                                   max_files_per_trigger=1)
    got = result.select(*USAGE_COLS).collect()
    assert_same_rows(got, _expected_usage(spark, source))
    again = streaming.usage_stream_ingest(spark, landing, span=1_000).select(*USAGE_COLS)
    assert_same_rows(again.collect(), got)


def test_quota_alerts_survive_restarts_and_late_sessions(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    for name in ("customers", "plans"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), landing)
    files = _split_feed(spark, source, USAGE, tempfile.mkdtemp(prefix="split-"), 3)
    for i in (2, 0, 1):
        shutil.copy(files[i][0], os.path.join(landing, files[i][1]))
        got = streaming.quota_alert_stream(spark, landing, span=2_000).collect()

    quotas = {c.customer_id: p.data_quota_gb
              for p in Layers(spark, source).plans.collect()
              for c in Layers(spark, source).customers.where(F.col("plan_id") == p.plan_id)
              .select("customer_id").collect()}
    totals, expected = {}, {}
    sessions = (Layers(spark, source).usage.orderBy("usage_id")
                .where("usage_id IS NOT NULL AND usage_date IS NOT NULL AND NOT isnan(data_used_gb)"))
    for row in sessions.collect():
        month = (row.customer_id, row.usage_date.replace(day=1))
        totals[month] = round(totals.get(month, 0.0) + row.data_used_gb, 2)
        if row.customer_id in quotas and totals[month] > quotas[row.customer_id]:
            expected.setdefault(month, (*month, row.usage_id, quotas[row.customer_id],
                                        totals[month]))
    assert expected and sorted(map(tuple, got)) == sorted(expected.values())


def test_daily_revenue_stream_matches_batch(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    for path, name in _split_feed(spark, source, RECHARGE, tempfile.mkdtemp(prefix="split-"), 3):
        shutil.copy(path, os.path.join(landing, name))
    got = streaming.daily_revenue_stream(spark, landing, span=1_000, max_files_per_trigger=1)
    layers = Layers(spark, source)
    paid = layers.recharge.where((F.col("status") == "SUCCESS") & F.col("recharge_day").isNotNull())
    expected = paid.groupBy("recharge_day").agg(
        F.count("*").alias("recharges"), F.sum("net_revenue").alias("revenue"),
        F.sum("amount").alias("gross_amount"), F.sum("cashback").alias("cashback"))
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())


def test_incremental_merge_equals_full_load_for_any_split(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for split in ("2023-06-01", "2024-01-01"):
        root = os.path.join(tempfile.mkdtemp(prefix="incr-"), "t")
        got = refresh.usage_incremental_merge(spark, source, split, root=root, span=1_000)
        assert_same_rows(got.select(*USAGE_COLS).collect(), _expected_usage(spark, source))


def test_customer_upsert_updates_and_adds(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    raw = read_feed(spark, source, "customers")
    table = refresh.customers_table(spark, os.path.join(tempfile.mkdtemp(prefix="ups-"), "t"), 1_000)
    refresh.upsert_customers(table, raw.where(F.col("join_date") < "2021-01-01"))
    refresh.upsert_customers(table, raw)
    cols = [c for c in Layers(spark, source).customers.columns if c != "load_date"]
    got = refresh.stored_customers(table).select(*cols).collect()
    assert_same_rows(got, Layers(spark, source).customers.select(*cols).collect())


def test_csv_feeds_load_like_parquet_and_refresh_is_repeatable(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    csv_dir = tempfile.mkdtemp(prefix="csv-")
    for feed in FEEDS:
        out = os.path.join(csv_dir, f"{feed.name}.csv")
        (read_feed(spark, source, feed).coalesce(1).write.option("header", True)
         .option("lineSep", "\r\n").csv(out))
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="wh-"))
    counts = {r.table_name: r.row_count for r in
              refresh.bronze_load(spark, csv_dir, store, fmt="csv").collect()}
    for feed in FEEDS:
        assert counts[feed.bronze_table] == read_feed(spark, source, feed).count()
    assert dict(store.read("bronze_usage").dtypes)["data_used_mb"] == "double"
    first = {r.table_name: r.row_count
             for r in refresh.full_refresh(spark, source, store).collect()}
    second = {r.table_name: r.row_count
              for r in refresh.full_refresh(spark, source, store).collect()}
    assert first == second and len(first) == 14
    silver_rows = store.read("silver_usage").drop("load_date").collect()
    assert_same_rows(silver_rows, silver.silver_usage(
        Layers(spark, source).bronze(USAGE)).drop("load_date").collect())


def test_catalog_operations(spark):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="cat-"))
    store.create_database("scratch_db")
    store.create_database("scratch_db")
    assert "scratch_db" in [r[0] for r in store.list_databases().collect()]
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    stored = store.overwrite(df, "demo", "scratch_db")
    assert sorted(map(tuple, stored.collect())) == [(1, "a"), (2, "b")]
    stored = store.overwrite(df.limit(1), "demo", "scratch_db")
    assert stored.count() == 1
    assert "demo" in [r.tableName for r in store.list_tables("scratch_db").collect()]
    store.drop("demo", "scratch_db")
    assert "demo" not in [r.tableName for r in store.list_tables("scratch_db").collect()]


def test_second_refresh_changes_only_load_date(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="twice-"))
    refresh.full_refresh(spark, source, store).collect()
    first = {n: store.read(n).drop("load_date").collect()
             for n in ("silver_customers", "silver_usage", "silver_complaints")}
    first_gold = store.read("gold_revenue_analysis", "telecom_gold").drop("load_date").collect()
    refresh.full_refresh(spark, source, store).collect()
    for name, rows in first.items():
        assert_same_rows(store.read(name).drop("load_date").collect(), rows)
    assert_same_rows(store.read("gold_revenue_analysis", "telecom_gold").drop("load_date")
                     .collect(), first_gold)


def test_streams_over_feeds_without_valid_rows_return_empty_results(spark, data_root):
    landing = tempfile.mkdtemp(prefix="empty-landing-")
    raw = read_feed(spark, os.path.join(data_root, "sf0.001"), USAGE)
    raw.where(F.col("customer_id").isNull()).coalesce(1).write.parquet(
        os.path.join(landing, "_rows"))
    part = [f for f in os.listdir(os.path.join(landing, "_rows")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(landing, "_rows", part),
                os.path.join(landing, "internet_usage.parquet"))
    for feed in ("customers", "plans"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{feed}.parquet"), landing)
    assert streaming.usage_stream_ingest(spark, landing).count() == 0
    assert streaming.daily_usage_stream(spark, landing).count() == 0
    assert streaming.heavy_session_alerts(spark, landing).count() == 0


def test_continuous_ingest_picks_up_new_files(spark, data_root):
    import time

    source = os.path.join(data_root, "sf0.001")
    landing = tempfile.mkdtemp(prefix="continuous-")
    files = _split_feed(spark, source, USAGE, tempfile.mkdtemp(prefix="split-"), 2)
    shutil.copy(files[0][0], os.path.join(landing, files[0][1]))
    query = streaming.start_usage_ingest(spark, landing, every="1 second", span=1_000)
    try:
        query.processAllAvailable()
        shutil.copy(files[1][0], os.path.join(landing, files[1][1]))
        time.sleep(2)
        query.processAllAvailable()
    finally:
        query.stop()
    got = streaming.usage_stream_ingest(spark, landing, span=1_000).select(*USAGE_COLS)
    assert_same_rows(got.collect(), _expected_usage(spark, source))


def test_results_survive_replaced_tables(spark, data_root):
    source = f"{data_root}/sf0.001"
    loaded = refresh.bronze_load(spark, source)
    schema = refresh.bronze_schema_report(spark, source)
    refreshed = refresh.full_refresh(spark, source)
    refresh.bronze_load(spark, source)
    assert loaded.count() == 5 and schema.count() > 50
    assert len(refreshed.where("row_count > 0").collect()) == 14


def test_dropped_table_cannot_be_read(spark):
    store = TableStore(spark)
    kept = store.overwrite(spark.range(3), "dropped_for_test")
    store.drop("dropped_for_test")
    assert kept.count() == 3
    with pytest.raises(AnalysisException):
        store.read("dropped_for_test")
    assert store.overwrite(spark.range(4), "dropped_for_test").count() == 4


def test_stream_reads_a_feed_of_part_files(spark, data_root):
    source = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="parts-")
    folder = os.path.join(landing, "internet_usage.parquet")
    raw = read_feed(spark, source, USAGE)
    late = F.coalesce(F.col("usage_id"), F.lit(0)) % 2 == 1
    raw.where(~late).repartition(3).write.parquet(folder)
    streaming.usage_stream_ingest(spark, landing, span=1_000)
    raw.where(late).repartition(2).write.mode("append").parquet(folder)
    got = streaming.usage_stream_ingest(spark, landing, span=1_000).select(*USAGE_COLS)
    assert_same_rows(got.collect(), _expected_usage(spark, source))


def test_replaced_folders_are_listed_and_the_current_one_is_not(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    now, day = datetime.timedelta(0), datetime.timedelta(days=1)
    assert store.superseded("versions_listed", now) == []
    for n in (1, 2, 3):
        store.overwrite(spark.range(n), "versions_listed")
    listed = store.superseded("versions_listed", now)
    assert [spark.read.parquet(folder).count() for folder in listed] == [2, 1]
    assert store.superseded("versions_listed", day) == []
    assert store.read("versions_listed").count() == 3
    store.drop("versions_listed")
    assert len(store.superseded("versions_listed", now)) == 3


def test_stored_tables_are_packed_tightly(spark, tmp_path):
    stored = TableStore(spark, str(tmp_path)).overwrite(spark.range(9), "packed_numbers")
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())
    assert stored.count() == 9
