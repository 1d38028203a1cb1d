"""Loading and refreshing the stored layers: bronze load, full refresh, merges and upserts.

Every stored table is replaced as a whole on each run (never appended), so rerunning a job,
also after a failed run, leaves the same tables. Each layer reads the tables the previous
layer stored, as a scheduled pipeline would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.operators.dedup import dedup_by_key
from subscriber_analytics.operators.sketches import hot_keys
from subscriber_analytics.plans import gold, silver
from subscriber_analytics.sources.bucketed import BUCKET, SPAN, BucketedTable
from subscriber_analytics.sources.catalog import (
    GOLD_DATABASE, TableStore, add_lineage, describe_schema,
)
from subscriber_analytics.sources.feeds import CUSTOMERS, FEEDS, USAGE, read_feed
from subscriber_analytics.session import join_path

GOLD_TABLES = ("gold_customer_churn_analysis", "gold_revenue_analysis",
               "gold_usage_analysis", "gold_complaint_analysis")


def _count_rows(store: TableStore, tables: list[tuple[str, str | None]],
                labels: list[dict]) -> DataFrame:
    parts = []
    for (name, database), label in zip(tables, labels):
        counted = store.read(name, database).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(*[F.lit(v).alias(k) for k, v in label.items()],
                                    "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_bronze(spark: SparkSession, source_dir: str, store: TableStore,
                 fmt: str = "parquet", load_time=None) -> None:
    """Replace the five bronze tables with the raw feeds plus lineage columns."""
    store.drop(USAGE.bronze_table)
    for feed in FEEDS:
        raw = read_feed(spark, source_dir, feed, fmt)
        store.overwrite(add_lineage(raw, feed.source, load_time), feed.bronze_table)


def bronze_load(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                fmt: str = "parquet", load_time=None) -> DataFrame:
    """Load the raw feeds into bronze tables; one row per table with its source and rows."""
    store = store or TableStore(spark)
    write_bronze(spark, source_dir, store, fmt, load_time)
    tables = [(feed.bronze_table, None) for feed in FEEDS]
    labels = [{"table_name": feed.bronze_table, "source": feed.source} for feed in FEEDS]
    return _count_rows(store, tables, labels)


def bronze_schema_report(spark: SparkSession, source_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Each bronze table's columns with position and type, without writing any table.

    With a ``store`` its bronze tables are described, else those a load of the feeds in
    ``source_dir`` would write.
    """
    parts = [describe_schema(
        store.read(feed.bronze_table) if store
        else add_lineage(read_feed(spark, source_dir, feed), feed.source), feed.bronze_table)
        for feed in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                 fmt: str = "parquet", load_time=None, split_hot_keys: bool = True) -> DataFrame:
    """Rebuild bronze, silver and gold in layer order; one row per table written (14 rows).

    With ``split_hot_keys`` the row-level joins of large facts to the customer master salt
    the accounts that hold a large share of a fact (found in one bounded pass over the stored
    silver fact), so no single task receives a hot account's rows.
    """
    store = store or TableStore(spark)
    write_bronze(spark, source_dir, store, fmt, load_time)
    for feed in FEEDS:
        cleaned = silver.SILVER_JOBS[feed.name](store.read(feed.bronze_table))
        store.overwrite(cleaned, feed.silver_table)
    customers = store.read("silver_customers")
    plans = store.read("silver_plans")
    facts = {name: store.read(name) for name in
             ("silver_recharge", "silver_usage", "silver_complaints")}
    hot = {name: (hot_keys(df, "customer_id") if split_hot_keys else None)
           for name, df in facts.items()}
    store.create_database(GOLD_DATABASE)
    built = {
        "gold_customer_churn_analysis": gold.gold_customer_churn_analysis(customers, plans),
        "gold_revenue_analysis": gold.gold_revenue_analysis(
            facts["silver_recharge"], plans, customers, hot_customers=hot["silver_recharge"]),
        "gold_usage_analysis": gold.gold_usage_analysis(
            facts["silver_usage"], customers, plans, hot_customers=hot["silver_usage"]),
        "gold_complaint_analysis": gold.gold_complaint_analysis(
            facts["silver_complaints"], customers, hot["silver_complaints"]),
    }
    for name, df in built.items():
        store.overwrite(df, name, GOLD_DATABASE)
    tables = ([(f.bronze_table, None) for f in FEEDS] + [(f.silver_table, None) for f in FEEDS]
              + [(name, GOLD_DATABASE) for name in GOLD_TABLES])
    labels = ([{"layer": "bronze", "table_name": f.bronze_table} for f in FEEDS]
              + [{"layer": "silver", "table_name": f.silver_table} for f in FEEDS]
              + [{"layer": "gold", "table_name": name} for name in GOLD_TABLES])
    return _count_rows(store, tables, labels)


def stored_column_profile(store: TableStore) -> DataFrame:
    """What each column of the 14 stored tables holds: type, rows, NULLs and characters of text.

    One row per table and column, ``load_date`` left out; ``text_length`` is NULL for columns that
    are not text. Every table is read once.
    """
    tables = ([(f.bronze_table, None) for f in FEEDS] + [(f.silver_table, None) for f in FEEDS]
              + [(name, GOLD_DATABASE) for name in GOLD_TABLES])
    parts = []
    for name, database in tables:
        table = store.read(name, database).drop("load_date")
        columns = []
        for field in table.schema.fields:
            kind, c = field.dataType.simpleString(), F.col(field.name)
            length = F.coalesce(F.sum(F.char_length(c)), F.lit(0)) if kind == "string" \
                else F.lit(None)
            columns.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                F.lit(kind).alias("data_type"), F.count(F.lit(1)).alias("row_count"),
                F.count_if(c.isNull()).alias("null_count"),
                length.cast("long").alias("text_length")))
        parts.append(table.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# keyed merges -------------------------------------------------------------------------
RAW_NETWORK = "network_type_raw"


def usage_survivors(rows: DataFrame) -> DataFrame:
    """The silver survivor per usage_id among stored survivors and new valid rows.

    Stored rows keep the raw network text next to the cleaned one, so the choice is made
    on the raw columns exactly as a full load would make it.
    """
    raw_cols = USAGE.column_names
    as_raw = rows.select(*[F.col(RAW_NETWORK).alias(c) if c == "network_type" else F.col(c)
                           for c in raw_cols])
    best = dedup_by_key(as_raw, USAGE.key, order_by=[c for c in raw_cols if c != USAGE.key])
    return silver_usage_store_rows(best)


def silver_usage_store_rows(raw_valid: DataFrame) -> DataFrame:
    """Silver usage columns (no lineage) plus the raw network text, from raw survivor rows."""
    labelled = silver.usage_labels(raw_valid.withColumn(RAW_NETWORK, F.col("network_type")))
    return labelled.select(*silver.silver_usage_columns(), RAW_NETWORK)


def merge_usage_batch(table: BucketedTable, raw_batch: DataFrame) -> list[int]:
    """Upsert one batch of raw sessions into a keyed silver usage table.

    Invalid rows are dropped, the batch's survivors are merged with the stored rows of the
    same keys, and the silver rule picks one row per usage_id. Merging a batch twice
    changes nothing.
    """
    valid = silver.valid_usage(raw_batch.select(*USAGE.column_names))
    new_rows = silver_usage_store_rows(valid)
    return table.upsert(new_rows, usage_survivors)


def usage_incremental_merge(spark: SparkSession, source_dir: str, split_before: str = "2024-01-01",
                            root: str | None = None, span: int = SPAN) -> DataFrame:
    """Load sessions in two batches by session date text and merge the second into the first.

    Batch one holds rows whose session_date sorts before ``split_before``; batch two holds
    the rest, NULL dates included. The merged table equals a full silver load.
    """
    raw = read_feed(spark, source_dir, USAGE)
    first = raw.where(F.col("session_date") < split_before)
    second = raw.where(~(F.col("session_date") < split_before)
                       | F.col("session_date").isNull())
    root = root or TableStore(spark).path("silver_usage_incremental")
    table = BucketedTable(spark, root, USAGE.key, span)
    valid_first = silver.valid_usage(first)
    first_rows = usage_survivors(silver_usage_store_rows(valid_first))
    table.replace(first_rows)
    merge_usage_batch(table, second)
    return table.read().drop(RAW_NETWORK)


def upsert_customers(table: BucketedTable, extract: DataFrame, load_time=None) -> list[int]:
    """Merge a raw customer extract into stored silver customers.

    The extract is cleaned by the silver rules; a subscriber present in the extract takes the
    extract's version (an update), a new subscriber is added, others stay as stored.
    """
    fresh = silver.silver_customers(add_lineage(extract, CUSTOMERS.source, load_time))

    def newest_wins(rows: DataFrame) -> DataFrame:
        ranked = rows.withColumn("__stale", F.col("__origin"))
        order = ["__stale"] + [c for c in fresh.columns if c != CUSTOMERS.key]
        return dedup_by_key(ranked, CUSTOMERS.key, order_by=order).drop("__stale")

    if table.exists():
        return table.upsert(fresh.withColumn("__origin", F.lit(0)),
                            lambda rows: newest_wins(rows).withColumn("__origin", F.lit(1)))
    table.replace(fresh.withColumn("__origin", F.lit(1)))
    return sorted(r[0] for r in table.bucket_of(fresh).select(BUCKET).distinct().collect())


def stored_customers(table: BucketedTable) -> DataFrame:
    return table.read().drop("__origin")


def customers_table(spark: SparkSession, root: str | None = None,
                    span: int = SPAN) -> BucketedTable:
    path = root or join_path(TableStore(spark).path("silver_customers_merged"))
    return BucketedTable(spark, path, CUSTOMERS.key, span)
