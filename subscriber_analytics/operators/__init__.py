"""DataFrame operators: filters and fills, keyed de-duplication, lookups, top-k, sketches,
ordered scans and models."""

from subscriber_analytics.operators.basic import (
    derive_columns, drop_columns, fill_defaults, filter_equals, require_non_negative,
    require_not_null, require_positive, select_columns,
)
from subscriber_analytics.operators.dedup import dedup_by_key
from subscriber_analytics.operators.joins import bounded_broadcast, fits_broadcast, lookup_join
from subscriber_analytics.operators.topk import preview, sort_desc, top_k, top_k_per_group

__all__ = [
    "derive_columns", "drop_columns", "fill_defaults", "filter_equals",
    "require_non_negative", "require_not_null", "require_positive", "select_columns",
    "dedup_by_key", "bounded_broadcast", "fits_broadcast", "lookup_join", "preview",
    "sort_desc", "top_k", "top_k_per_group",
]
