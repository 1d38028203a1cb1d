"""Queries without a fixed answer checked by brute force or by the laws their purpose states."""

import calendar
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from subscriber_analytics.plans import insights
from subscriber_analytics.plans.jobs import preview_rows
from subscriber_analytics.plans.layers import Layers
from subscriber_analytics.plans.sql import reference_sql


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return Layers(spark, os.path.join(data_root, "sf0.01"))


def test_spike_days_match_a_brute_force_baseline(layers):
    spikes = insights.usage_spike_days(layers.usage).collect()
    got = {(r.network_type, r.usage_date): r for r in spikes}
    daily = defaultdict(dict)
    for r in (layers.usage.where(F.col("usage_date").isNotNull() & ~F.isnan("data_used_gb"))
              .select("network_type", "usage_date", "data_used_gb").collect()):
        day = daily[r.network_type]
        day[r.usage_date] = day.get(r.usage_date, 0) + round(r.data_used_gb * 100)
    expected = {}
    for net, days in daily.items():
        first = min(days)
        for d, total in days.items():
            if (d - first).days < 28:
                continue
            window = [days.get(d.fromordinal(d.toordinal() - i), 0) / 100 for i in range(1, 29)]
            mean = sum(window) / 28
            std = math.sqrt(sum((x - mean) ** 2 for x in window) / 28)
            if total / 100 > mean + 3 * std + 1e-9:
                expected[(net, d)] = (total / 100, mean, std)
    assert set(got) == set(expected)
    for k, (total, mean, std) in expected.items():
        assert got[k].total_gb == pytest.approx(total)
        assert got[k].baseline_mean == pytest.approx(mean)
        assert got[k].baseline_std == pytest.approx(std, abs=1e-9)


def test_forecast_extends_a_least_squares_line(layers):
    rows = insights.monthly_data_forecast(layers.usage).collect()
    clean = layers.usage.where(F.col("usage_date").isNotNull() & ~F.isnan("data_used_gb"))
    monthly = defaultdict(dict)
    end = clean.agg(F.max("usage_date")).first()[0]
    for r in clean.select("network_type", "usage_date", "data_used_gb").collect():
        m = r.usage_date.replace(day=1)
        monthly[r.network_type][m] = monthly[r.network_type].get(m, 0) + r.data_used_gb
    by_net = defaultdict(list)
    for r in rows:
        by_net[r.network_type].append(r)
    assert set(by_net) == set(monthly)
    for net, months in monthly.items():
        running = end.day < calendar.monthrange(end.year, end.month)[1]
        complete = sorted(m for m in months if not running or m < end.replace(day=1))
        x = np.array([(m.year - 1970) * 12 + m.month - 1 for m in complete], dtype=float)
        y = np.array([months[m] for m in complete])
        slope, intercept = np.polyfit(x, y, 1)
        forecasts = sorted(by_net[net], key=lambda r: r.month)
        assert {r.months_fitted for r in forecasts} == {len(complete)}
        last = (end.year - 1970) * 12 + end.month - 1
        assert [(r.month.year - 1970) * 12 + r.month.month - 1 for r in forecasts] == \
            [last + 1, last + 2, last + 3]
        for step, r in enumerate(forecasts, start=1):
            line = intercept + slope * (last + step)
            assert r.forecast_data_gb == pytest.approx(line, rel=1e-6)


def test_sample_audit_rows_are_silver_rows_within_bounds(layers):
    sample = insights.session_sample_audit(layers.usage)
    rows = sample.collect()
    silver = {r.usage_id: r for r in layers.usage.select(*sample.columns).collect()}
    assert all(r.usage_id is not None and tuple(r) == tuple(silver[r.usage_id]) for r in rows)
    per_net = defaultdict(int)
    for r in silver.values():
        per_net[r.network_type] += 1
    drawn = defaultdict(int)
    for r in rows:
        drawn[r.network_type] += 1
    for net, n in per_net.items():
        assert abs(drawn[net] - n / 100) <= 3 * math.sqrt(n / 100) + 1
    again = insights.session_sample_audit(layers.usage).collect()
    assert sorted(r.usage_id for r in again) == sorted(r.usage_id for r in rows)


def test_preview_rows_are_gold_rows(spark, data_root, layers):
    got = preview_rows(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(got) == 10 and len({r.recharge_id for r in got}) == 10
    gold = {r.recharge_id: r for r in layers.revenue.select(*got[0].__fields__).collect()}
    assert all(tuple(r) == tuple(gold[r.recharge_id]) for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silver_tables_match_reference_sql_apart_from_run_time(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    layers = Layers(spark, source)
    prelude = reference_sql("gold_customer_churn_analysis").rsplit("SELECT", 1)[0]
    for feed in ("customers", "plans", "recharge", "complaints"):
        df = layers.silver(feed).drop("load_date", "source")
        cols, expected = duckdb_rows(source, prelude + f"SELECT * FROM silver_{feed}")
        assert df.columns == cols
        assert_same_rows(df.collect(), expected)
    revenue = layers.revenue.drop("load_date", "source")
    cols, expected = duckdb_rows(source, prelude + "SELECT * FROM gold_revenue")
    assert revenue.columns == cols
    assert_same_rows(revenue.collect(), expected)
