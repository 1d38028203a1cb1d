"""Each job with reference SQL returns the same rows as DuckDB over the same raw tables.

Values must agree bit for bit: sums are exact (decimal or whole hundredths), so neither
engine's order of addition shows in the results.
"""

import os

import pytest

from compare import assert_same_rows, duckdb_rows
from subscriber_analytics.jobs import JOBS
from subscriber_analytics.plans.sql import available, reference_sql

ORDERED = {"monthly_revenue_trend", "resolution_trend", "cumulative_monthly_revenue",
           "monthly_active_customers", "revenue_month_over_month", "top_revenue_customers"}
# Jobs whose order only matters on the sorted measure; ties among equal values are open.
SORTED_BY_MEASURE = {"churn_by_plan": 2, "revenue_by_plan": 1, "top_data_users": 3}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, scale, name):
    source = os.path.join(data_root, scale)
    result = JOBS[name](spark, source)
    got = result.collect()
    cols, expected = duckdb_rows(source, reference_sql(name))
    assert result.columns == cols
    assert_same_rows(got, expected, ordered=name in ORDERED, exact=True)
    if name in SORTED_BY_MEASURE:
        i = SORTED_BY_MEASURE[name]
        measures = [r[i] for r in got]
        keyed = [(1 if m is None else 0, 0 if m is None else -m) for m in measures
                 if not (isinstance(m, float) and m != m)]
        assert keyed == sorted(keyed)
