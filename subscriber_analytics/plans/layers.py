"""Lazy access to every layer of the lakehouse, computed from a folder of raw feeds.

``Layers`` builds bronze, silver and gold DataFrames on demand and memoises them, so one job
that needs several tables shares a single plan per table. Nothing is executed until a job
acts on a result; Catalyst then prunes each raw scan to the columns the job needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics.operators.joins import fits_broadcast
from subscriber_analytics.operators.sketches import hot_keys
from subscriber_analytics.plans import gold, silver
from subscriber_analytics.sources.catalog import GOLD_DATABASE, TableStore, add_lineage
from subscriber_analytics.sources.feeds import (
    COMPLAINTS, CUSTOMERS, FEEDS_BY_NAME, PLANS, RECHARGE, USAGE, Feed, read_feed,
)


class Layers:
    """Bronze, silver and gold views of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 load_time=None, split_hot_keys: bool = False):
        """``split_hot_keys`` salts the rows of accounts holding a large share of a fact
        when gold joins facts to the customer master row by row (use it when gold tables are
        materialised; reports that aggregate first do not need it)."""
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.load_time = load_time
        self.split_hot_keys = split_hot_keys
        self._raw: dict[str, DataFrame] = {}
        self._silver: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, store: TableStore) -> Layers:
        """Layers read from the tables a refresh stored, instead of from raw feeds.

        Reports over these layers scan the stored silver and gold tables: no cleaning,
        de-duplication or joins are repeated, and Catalyst prunes the scans to the columns a
        report reads.
        """
        return StoredLayers(spark, store)

    # raw and bronze -------------------------------------------------------------------
    def raw(self, feed: Feed | str) -> DataFrame:
        feed = FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed
        if feed.name not in self._raw:
            self._raw[feed.name] = read_feed(self.spark, self.source_dir, feed, self.fmt)
        return self._raw[feed.name]

    def bronze(self, feed: Feed | str) -> DataFrame:
        feed = FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed
        return add_lineage(self.raw(feed), feed.source, self.load_time)

    # silver ---------------------------------------------------------------------------
    def silver(self, feed: Feed | str) -> DataFrame:
        feed = FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed
        if feed.name not in self._silver:
            self._silver[feed.name] = silver.SILVER_JOBS[feed.name](self.bronze(feed))
        return self._silver[feed.name]

    @property
    def customers(self) -> DataFrame:
        return self.silver(CUSTOMERS)

    @property
    def plans(self) -> DataFrame:
        return self.silver(PLANS)

    @property
    def usage(self) -> DataFrame:
        return self.silver(USAGE)

    @property
    def recharge(self) -> DataFrame:
        return self.silver(RECHARGE)

    @property
    def complaints(self) -> DataFrame:
        return self.silver(COMPLAINTS)

    @cached_property
    def plans_fit_broadcast(self) -> bool:
        """Whether the plan catalogue is small enough to copy to every executor.

        The raw feed is counted: cleaning only drops or merges rows, so the silver catalogue is
        never larger.
        """
        return fits_broadcast(self.bronze(PLANS), gold.PLAN_BROADCAST_ROWS)

    def hot_customers(self, feed: Feed) -> DataFrame | None:
        """Customers holding at least 0.1% of a fact feed's raw rows, None when splitting is
        off."""
        if not self.split_hot_keys:
            return None
        return hot_keys(self.raw(feed), "customer_id")

    # gold -----------------------------------------------------------------------------
    @cached_property
    def churn(self) -> DataFrame:
        return gold.gold_customer_churn_analysis(self.customers, self.plans,
                                                  self.plans_fit_broadcast)

    @cached_property
    def revenue(self) -> DataFrame:
        return gold.gold_revenue_analysis(self.recharge, self.plans, self.customers,
                                          self.plans_fit_broadcast,
                                          self.hot_customers(RECHARGE))

    @cached_property
    def usage_gold(self) -> DataFrame:
        return gold.gold_usage_analysis(self.usage, self.customers, self.plans,
                                        self.plans_fit_broadcast, self.hot_customers(USAGE))

    @cached_property
    def complaints_gold(self) -> DataFrame:
        return gold.gold_complaint_analysis(self.complaints, self.customers,
                                            self.hot_customers(COMPLAINTS))

    # ad-hoc SQL -----------------------------------------------------------------------
    def register_views(self) -> list[str]:
        """Register every layer as a temporary view under its table name, for ``spark.sql``.

        Views stay lazy: a query over them reads only the raw columns it needs.
        """
        views = {}
        for feed in FEEDS_BY_NAME.values():
            views[feed.bronze_table] = self.bronze(feed)
            views[feed.silver_table] = self.silver(feed)
        views.update({"gold_customer_churn_analysis": self.churn,
                      "gold_revenue_analysis": self.revenue,
                      "gold_usage_analysis": self.usage_gold,
                      "gold_complaint_analysis": self.complaints_gold})
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return sorted(views)

    def sql(self, text: str) -> DataFrame:
        """Run ad-hoc SQL over the layer views."""
        self.register_views()
        return self.spark.sql(text)


class StoredLayers(Layers):
    """The layers as stored by ``full_refresh`` in a ``TableStore``."""

    def __init__(self, spark: SparkSession, store: TableStore):
        super().__init__(spark, source_dir=store.root)
        self.store = store

    def raw(self, feed: Feed | str) -> DataFrame:
        raise ValueError("stored layers hold no raw feeds; read the bronze tables instead")

    def bronze(self, feed: Feed | str) -> DataFrame:
        feed = FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed
        return self.store.read(feed.bronze_table)

    def silver(self, feed: Feed | str) -> DataFrame:
        feed = FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed
        return self.store.read(feed.silver_table)

    @cached_property
    def plans_fit_broadcast(self) -> bool:
        """The stored silver catalogue is counted directly."""
        return fits_broadcast(self.plans, gold.PLAN_BROADCAST_ROWS)

    @cached_property
    def churn(self) -> DataFrame:
        return self.store.read("gold_customer_churn_analysis", GOLD_DATABASE)

    @cached_property
    def revenue(self) -> DataFrame:
        return self.store.read("gold_revenue_analysis", GOLD_DATABASE)

    @cached_property
    def usage_gold(self) -> DataFrame:
        return self.store.read("gold_usage_analysis", GOLD_DATABASE)

    @cached_property
    def complaints_gold(self) -> DataFrame:
        return self.store.read("gold_complaint_analysis", GOLD_DATABASE)
