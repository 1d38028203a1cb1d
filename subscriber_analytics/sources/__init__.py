"""Raw feed readers and catalog table storage."""

from subscriber_analytics.sources.catalog import (
    GOLD_DATABASE, TableStore, add_lineage, describe_schema,
)
from subscriber_analytics.sources.feeds import (
    COMPLAINTS, CUSTOMERS, FEEDS, FEEDS_BY_NAME, PLANS, RECHARGE, USAGE, Feed, csv_scan,
    read_feed,
)

__all__ = [
    "GOLD_DATABASE", "TableStore", "add_lineage", "describe_schema", "COMPLAINTS",
    "CUSTOMERS", "FEEDS", "FEEDS_BY_NAME", "PLANS", "RECHARGE", "USAGE", "Feed", "csv_scan",
    "read_feed",
]
