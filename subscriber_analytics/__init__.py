"""Batch and streaming analytics for mobile-network subscriber data on Apache Spark.

The library loads five raw subscriber feeds (customers, plans, data sessions, recharges and
complaints), keeps them as bronze tables with lineage, cleans them into one row per key
(silver), joins them into four business tables (gold) and computes reports, dashboard
measures, data-quality checks, approximate sketches, models and streaming views over them.

Everything is expressed with Spark's DataFrame API so that Catalyst prunes columns, pushes
filters into the Parquet scans and plans the shuffles; Python code runs inside tasks only
where Spark has no built-in operator (frequent-item summaries, ordered scans).
"""

__version__ = "0.1.0"
