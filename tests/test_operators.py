"""Custom operators against brute-force answers, and the laws of the approximate jobs.

Small inputs are made up for the tests and include a hot group, NULL groups, ties and NaN.
"""

import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from subscriber_analytics.operators.dedup import dedup_by_key
from subscriber_analytics.operators.ml import train_and_score
from subscriber_analytics.operators.ranking import rank_within_groups, running_max_before
from subscriber_analytics.operators.sampling import sample_by_key
from subscriber_analytics.operators.sketches import frequent_items
from subscriber_analytics.plans import insights
from subscriber_analytics.plans.layers import Layers


def test_dedup_keeps_first_by_order_with_nulls_last(spark):
    rows = [(1, None, "b"), (1, 2.0, "a"), (1, 2.0, None), (2, float("nan"), "x"),
            (2, 5.0, "y"), (None, 1.0, "z"), (None, 0.5, "w")]
    df = spark.createDataFrame(rows, "k long, v double, s string")
    out = {r.k: (r.v, r.s) for r in dedup_by_key(df, "k").collect()}
    assert out[1] == (2.0, "a")
    assert out[2] == (5.0, "y")
    assert out[None] == (0.5, "w")
    assert dedup_by_key(df, "k").columns == ["k", "v", "s"]


def test_rank_within_groups_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        group = 1 if i % 3 else rnd.choice([2, 3, None])
        value = float(rnd.randint(0, 40)) if i % 17 else float("nan")
        rows.append((i, group, value))
    df = spark.createDataFrame(rows, "id long, g long, v double")
    ranked = {r.id: (r.rank, r.size) for r in
              rank_within_groups(df, "g", "v", "rank", "size", partitions=7).collect()}

    by_group = {}
    for i, g, v in rows:
        by_group.setdefault(g, []).append(v)
    for i, g, v in rows:
        others = by_group[g]
        expected = 1 + sum(1 for o in others if (math.isnan(o) and not math.isnan(v))
                           or (not math.isnan(o) and not math.isnan(v) and o > v))
        assert ranked[i] == (expected, len(others)), (i, g, v)


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 10_000)) for i in range(0, 4000, 2)]
    df = spark.createDataFrame(rows, "k long, t long")
    got = {r.k: r.m for r in running_max_before(df, "k", "t", "m", partitions=5).collect()}
    best = None
    for k, t in rows:
        assert got[k] == best
        best = t if best is None else max(best, t)


def test_frequent_items_finds_every_heavy_item(spark):
    rnd = random.Random(11)
    values = [1] * 3000 + [2] * 400 + [3] * 95 + [rnd.randint(10, 5000) for _ in range(6505)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "c long").repartition(6)
    found = {r.item: r for r in frequent_items(df, "c", 0.01, 0.005).collect()}
    exact = Counter(values)
    n = len(values)
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in found
        if count < 0.009 * n:
            assert item not in found
    for item, row in found.items():
        assert abs(row.approx_count - exact[item]) <= 0.01 * exact[item]
        assert row.share == row.approx_count / n


def test_sample_by_key_is_reproducible_and_skips_null_keys(spark):
    df = spark.createDataFrame([(i if i % 50 else None,) for i in range(20_000)], "k long")
    a = sorted(r.k for r in sample_by_key(df, "k", 0.01, seed=9).collect())
    b = sorted(r.k for r in sample_by_key(df.repartition(4), "k", 0.01, seed=9).collect())
    assert a == b and None not in a
    n = df.where(F.col("k").isNotNull()).count()
    assert abs(len(a) - n / 100) <= 3 * math.sqrt(n / 100) + 1


def _layers(spark, data_root):
    return Layers(spark, os.path.join(data_root, "sf0.01"))


def test_approx_distinct_within_five_percent(spark, data_root):
    usage = _layers(spark, data_root).usage
    approx = {r.month: r for r in insights.approx_distinct_customers_by_month(usage).collect()}
    exact = (usage.where(F.col("usage_date").isNotNull())
             .groupBy(F.trunc("usage_date", "month").alias("month"))
             .agg(F.countDistinct("customer_id").alias("n"), F.count("*").alias("s")).collect())
    for r in exact:
        assert abs(approx[r.month].approx_customers - r.n) <= 0.05 * r.n
        assert approx[r.month].sessions == r.s


def test_quantiles_are_present_values_within_rank_error(spark, data_root):
    usage = _layers(spark, data_root).usage
    got = {r.network_type: r for r in insights.session_duration_quantiles(usage).collect()}
    values = {}
    for r in usage.select("network_type", "session_duration_min").collect():
        if r.session_duration_min is not None:
            values.setdefault(r.network_type, []).append(r.session_duration_min)
    for net, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[net]
        assert row.sessions == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_heavy_hitters_include_the_gateway_account(spark, data_root):
    usage = _layers(spark, data_root).usage
    found = {r.customer_id: r for r in insights.approx_heavy_hitters(usage).collect()}
    counts = {r.customer_id: r["count"] for r in usage.groupBy("customer_id").count().collect()}
    n = sum(counts.values())
    assert 1000000001 in found
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in found and abs(found[cid].approx_sessions - c) <= 0.01 * c
        if c < 0.009 * n:
            assert cid not in found


def test_usage_clusters_obey_the_k_means_law(spark, data_root):
    usage = _layers(spark, data_root).usage
    rows = insights.customer_usage_clusters(usage).collect()
    feats = ["sessions", "total_data_gb", "avg_duration_min"]
    n = len(rows)
    stats = {}
    for f in feats:
        vals = [float(r[f]) for r in rows]
        mean = sum(vals) / n
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / n)
        stats[f] = (mean, std)
    z = [[(float(r[f]) - stats[f][0]) / stats[f][1] for f in feats] for r in rows]
    clusters = sorted({r.cluster for r in rows})
    assert clusters == [0, 1, 2, 3, 4]
    centers = {}
    for c in clusters:
        members = [z[i] for i, r in enumerate(rows) if r.cluster == c]
        centers[c] = [sum(m[j] for m in members) / len(members) for j in range(3)]
    for i, r in enumerate(rows):
        d = {c: sum((z[i][j] - centers[c][j]) ** 2 for j in range(3)) for c in clusters}
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_churn_scores_rank_churners_higher(spark, data_root):
    layers = _layers(spark, data_root)
    features = insights.churn_features(layers.customers, layers.plans, layers.usage,
                                       layers.recharge, layers.complaints)
    scores, auc = insights.churn_propensity_scores(features)
    rows = scores.join(layers.customers.select("customer_id", "churn_flag"), "customer_id")
    collected = rows.collect()
    assert len(collected) == layers.customers.count()
    assert all(0.0 <= r.churn_score <= 1.0 for r in collected)
    pos = [r.churn_score for r in collected if r.churn_flag == 1]
    neg = [r.churn_score for r in collected if r.churn_flag == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos[:400] for q in neg[:1200])
    assert wins / (min(len(pos), 400) * min(len(neg), 1200)) >= 0.6
    assert auc >= 0.6
    assert insights.churn_holdout_auc(features) >= 0.55


def test_salted_lookup_join_equals_the_plain_join(spark):
    from subscriber_analytics.operators.joins import lookup_join, salted_lookup_join
    from subscriber_analytics.operators.sketches import hot_keys

    rnd = random.Random(13)
    fact_rows = [(i, 7 if i % 3 == 0 else rnd.choice([1, 2, 3, 99, None]), float(i))
                 for i in range(6000)]
    fact = spark.createDataFrame(fact_rows, "fid long, k long, v double")
    dim = spark.createDataFrame([(k, f"name{k}") for k in (1, 2, 3, 7)], "k long, name string")
    hot = hot_keys(fact, "k", share=0.05)
    assert 7 in [r.k for r in hot.collect()]
    salted = salted_lookup_join(fact, dim, "k", ["name"], hot, tasks=40)
    plain = lookup_join(fact, dim, "k", ["name"])
    assert salted.columns == plain.columns
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()),
                                                                   key=str)


def test_previous_in_group_matches_brute_force(spark):
    from subscriber_analytics.operators.ranking import previous_in_group

    rnd = random.Random(21)
    rows = []
    for i in range(5000):
        g = 1 if i % 2 else rnd.choice([2, 3, 4, None])
        rows.append((g, i, rnd.randint(1, 5)))
    df = spark.createDataFrame(rows, "g long, t long, v long")
    got = {(r.g, r.t): r.p for r in previous_in_group(df, "g", ["t"], "v", "p",
                                                      partitions=9).collect()}
    last = {}
    for g, t, v in sorted(rows, key=lambda r: ((r[0] is None, r[0] or 0), r[1])):
        assert got[(g, t)] == last.get(g), (g, t)
        last[g] = v


def test_hot_keys_survive_dedup_and_salted_join(spark):
    from subscriber_analytics.operators.joins import lookup_join, salted_lookup_join
    from subscriber_analytics.operators.sketches import hot_keys

    rnd = random.Random(31)
    rows = []
    for i in range(9000):
        if i % 3 == 0:
            key = 42
        elif i % 3 == 1 and i % 2 == 0:
            key = None
        else:
            key = rnd.randint(1, 2000)
        rows.append((key, i % 7, float(rnd.randint(0, 50)), f"r{i % 11}"))
    df = spark.createDataFrame(rows, "k long, a long, v double, s string").repartition(7)
    kept = {r.k: (r.a, r.v, r.s) for r in dedup_by_key(df, "k").collect()}
    best = {}
    for k, a, v, s in rows:
        cand = (a, v, s)
        if k not in best or cand < best[k]:
            best[k] = cand
    assert kept == best
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 2001)] + [(42, "hot")],
                                "k long, name string")
    hot = hot_keys(df, "k", share=0.01)
    assert [r.k for r in hot.collect()] == [42]
    salted = salted_lookup_join(df, dim, "k", ["name"], hot, tasks=50)
    plain = lookup_join(df, dim, "k", ["name"])
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()),
                                                                   key=str)


def test_model_reads_what_features_come_from_once(spark):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        derived.add(1)
        return float(value)

    rows = (spark.range(60).withColumn("value", counted("id"))
            .selectExpr("id", "value", "if(id % 2 = 0, 'a', 'b') AS kind", "int(id > 30) AS label"))
    scores, _ = train_and_score(rows, "id", "label", ["kind"], ["value"])
    assert scores.count() == 60 and scores.agg(F.max("score")).first()[0] > 0.5
    assert derived.value == 60
