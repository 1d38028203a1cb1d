"""Tower load by the hour and active subscribers of any period, against brute force."""

import datetime
from collections import defaultdict

import pytest

from subscriber_analytics.plans import activity, network
from subscriber_analytics.plans.layers import Layers

SESSIONS = "usage_id long, session_date string, session_duration_min int, data_used_mb double"


def test_peak_load_spreads_sessions_over_hours(spark):
    start = datetime.datetime(2024, 1, 1)
    rows = [(i, str(start + datetime.timedelta(minutes=37 * i % 9000, seconds=i % 60)),
             [0, 1, 45, 60, 200, 3000][i % 6], float(i % 90)) for i in range(600)]
    rows += [(600, "2024-01-03 10:00:00", 120, 5000.0), (601, "2024-01-03", 5, 1e6),
             (602, "2024-01-03 10:00:00", 5, float("nan")), (603, "2024-02-30 10:00:00", 5, 1e6)]
    towers = {i: i % 3 for i, *_ in rows}
    load, sessions = defaultdict(float), defaultdict(int)
    for i, text, minutes, mb in rows:
        if i in (601, 602, 603):
            continue
        at = (datetime.datetime.fromisoformat(text) - start).total_seconds()
        end, sessions[towers[i]] = at + minutes * 60, sessions[towers[i]] + 1
        hour = at // 3600
        if not minutes:
            load[towers[i], hour] += mb
        while minutes and hour * 3600 < end:
            share = min(end, hour * 3600 + 3600) - max(at, hour * 3600)
            load[towers[i], hour] += mb * share / (minutes * 60)
            hour += 1
    got = {r.tower_id: r for r in network.tower_peak_load(
        spark.createDataFrame(rows, SESSIONS),
        spark.createDataFrame([*towers.items(), (5, 2), (None, 1)], "usage_id long, tower_id long"),
        spark.createDataFrame([(0, 100), (1, 0), (2, None), (3, 5)],
                              "tower_id long, capacity_mbps int")).collect()}
    assert set(got) == {0, 1, 2}
    for tower, row in got.items():
        mb, before = max((round(mb, 3), -hour) for (t, hour), mb in load.items() if t == tower)
        assert row.sessions == sessions[tower]
        assert row.peak_hour == start - datetime.timedelta(hours=before)
        assert row.peak_mb == pytest.approx(mb, abs=0.001)
    assert got[0].utilisation == pytest.approx(got[0].peak_mb * 8 / 3600 / 100)
    assert got[1].utilisation is None and got[2].utilisation is None


def test_a_very_long_session_peaks_in_its_first_full_hour(spark):
    got = network.tower_peak_load(
        spark.createDataFrame([(1, "2024-01-01 00:30:00", 1_000_000, 1e6)], SESSIONS),
        spark.createDataFrame([(1, 7)], "usage_id long, tower_id long"),
        spark.createDataFrame([(7, 10)], "tower_id long, capacity_mbps int")).collect()
    assert [(r.peak_hour, r.peak_mb) for r in got] == [
        (datetime.datetime(2024, 1, 1, 1), pytest.approx(60.0))]


def test_active_subscribers_of_any_period(spark, data_root):
    usage = Layers(spark, f"{data_root}/sf0.01").usage.select("usage_date", "customer_id").cache()
    seen = defaultdict(set)
    counts = defaultdict(int)
    for day, customer in usage.where("usage_date IS NOT NULL").collect():
        counts[day] += 1
        seen[day].add(customer)

    def exact(day, days):
        found = set().union(*[seen.get(day - datetime.timedelta(i), set()) for i in range(days)])
        return pytest.approx(len(found - {None}), rel=0.02)

    summaries = activity.daily_summaries(usage).cache()
    rows = activity.rolling_active_subscribers(summaries).collect()
    assert {r.day: r.sessions for r in rows} == counts
    for row in rows:
        assert (row.daily, row.weekly, row.monthly) == tuple(exact(row.day, n) for n in (1, 7, 30))
    last = max(seen)
    quarter = activity.active_between(summaries, last - datetime.timedelta(89), last).first()
    assert quarter.subscribers == exact(last, 90)
    never = activity.active_between(summaries, datetime.date(1990, 1, 1), datetime.date(1990, 1, 2))
    assert tuple(never.first()) == (0, 0.0)
