"""Jobs by layer: bronze loads, silver cleaning, gold joins, reports, analytics, data quality,
refreshes and merges, with the DuckDB reference SQL that checks them in ``sql/``."""
