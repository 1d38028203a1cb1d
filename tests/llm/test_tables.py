"""Sharding, source mixing, near-duplicates and exact search."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.llm import mixing, search, sharding, simhash
from subscriber_analytics.llm.components import connected_components, join_groups
from subscriber_analytics.llm.components import connected_components


def test_hypergeometric_counts_follow_their_distribution(spark):
    n, marked, others, drawn = 20_000, 30, 50, 25
    counts = dict(spark.range(n).select(sharding.hypergeometric(
        F.lit(marked), F.lit(others), F.lit(drawn), F.col("id")).alias("k"))
        .groupBy("k").count().collect())
    for k in range(drawn + 1):
        p = math.comb(marked, k) * math.comb(others, drawn - k) / math.comb(marked + others, drawn)
        assert abs(counts.get(k, 0) - n * p) < 5 * math.sqrt(n * p) + 1


def test_shards_are_equal_and_slots_gapless(odd_docs, no_docs, spark):
    for docs, shards in ((odd_docs, 5), (odd_docs, 40),
                         (spark.range(5_003).withColumnRenamed("id", "doc_id"), 7)):
        rows = sharding.shuffle_into_shards(docs, shards).collect()
        slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(shards)]
        assert sum(map(len, slots)) == docs.count()
        assert max(map(len, slots)) - min(map(len, slots)) <= 1
        assert all(found == list(range(len(found))) for found in slots)
    assert sharding.shuffle_into_shards(no_docs, 5).count() == 0


def test_mix_meets_targets(spark, no_docs):
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "a", "a", "b", None, ""]), "w " * draw.randrange(9))
            for i in range(3_000)] + [(3_000, "tiny", "w w"), (3_001, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    names = sorted({r[1] for r in rows}, key=lambda s: (s is None, s))
    size = {s: sum(len((t or "").split()) for _, x, t in rows if x == s) for s in names}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(size.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if 3 * size[s] < level * weight[s]} or free
        for s in full:
            target[s] = min(3 * size[s], level * weight[s])
        free, left = free - full, left - sum(target[s] for s in full)
    for s in names:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and own[0].source_size == size[s]
        assert abs(sum(r.size * r.copies for r in own) - target[s]) <= 9
        assert all(0 <= r.copies <= 3 for r in own)
    assert mixing.mix_sources(no_docs).count() == 0


def test_components(spark):
    draw = random.Random(2)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] \
        + [(1_000 + i, 1_001 + i) for i in range(60)] + [(2_000, 2_000 + i) for i in range(60)]
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: root(x) for x in parent if root(x) != x}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_groups(prints, distance):
    groups = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and groups[i] != groups[j]:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    return groups


@pytest.mark.parametrize("block", [simhash.BLOCK, 7])
def test_near_fingerprints_link_like_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(7)
    centres = [draw.getrandbits(64) for _ in range(40)]
    prints = list({c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(6)))
                   for c in centres for _ in range(12)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_duplicate_links(
        spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4)
    found = {r.node: r.component for r in connected_components(links).collect()}
    got = [found.get(p, p) for p in signed]
    want = brute_groups(prints, 4)
    assert len(set(got)) == len(set(want)) == len(set(zip(got, want, strict=True)))


def test_thresholds_cover_the_distance():
    bits = np.random.default_rng(1).random((1000, 64)) < 0.5
    for rows in (100, 10 ** 6, 10 ** 10):
        plan = simhash.search_plan(rows, bits.T.astype(float) @ bits * rows / 1000, 4)
        assert sum(threshold + 1 for _, threshold in plan) == 5


def test_near_duplicates_of_odd_texts(odd_docs, no_docs):
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert len(rows) == 12 and rows[11].component_id == 4
    assert {rows[i].component_id for i in (0, 1, 2)} == {0} and rows[0].fingerprint == 0
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_large_groups_are_spread(spark):
    # A star, a chain and pairs: one node has most of the links.
    links = ([(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(5000, 5040)]
             + [(i, i + 1) for i in range(6000, 8000, 2)])
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(row) for row in found.collect()} == (
        {(i, 0) for i in range(1, 3000)} | {(i, 5000) for i in range(5001, 5041)}
        | {(i + 1, i) for i in range(6000, 8000, 2)})
    rows = spark.range(4000).select((F.col("id") % 2 * F.col("id")).alias("g"), "id")
    groups = rows.groupBy("g").agg(F.min("id").alias("least"), F.count("*").alias("size"))
    joined = join_groups(rows, groups, "g", 4000)
    assert joined.count() == 4000 and joined.where("g = 0 AND least = 0").count() == 2000
    spread = joined.where("g = 0").select(F.spark_partition_id()).distinct().count()
    assert spread > 1


def test_search_finds_the_exact_best(spark, monkeypatch):
    monkeypatch.setattr(search, "RANGE", 50)
    monkeypatch.setattr(search, "BLOCK", 8)
    draw = random.Random(4)
    vectors = [(i, [draw.choice([-1.5, -0.3, 0.0, 0.7, 2.0]) for _ in range(3)])
               for i in range(230)] + [(300, None), (301, [1.0, None, 2.0]),
                                       (302, [float("nan")] * 3), (303, [float("inf"), 0.0, 0.0]),
                                       (310, []), (311, [5.0])]
    table = spark.createDataFrame(vectors, "id long, v array<float>").select(
        "id", search.whole_terms("v").alias("terms"))
    got = search.top_scores(table, table.where("id % 10 = 0"), 4).collect()
    whole = {i: [math.floor(np.float32(x).item() * 256) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i)
                        for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:4], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    few = table.where("id < 3")
    assert search.top_scores(few, few).count() == 6
    assert search.top_scores(table.limit(0), table).count() == 0


def test_search_sends_queries_only_where_they_may_win(spark, monkeypatch):
    monkeypatch.setattr(search, "RANGE", 50)
    monkeypatch.setattr(search, "BLOCK", 10)
    monkeypatch.setattr(search, "VISITORS", 7)
    sent = []
    visits = search.further_visits
    monkeypatch.setattr(search, "further_visits",
                        lambda *given: sent.append(visits(*given)) or sent[-1])
    # Twenty clusters of a hundred vectors, each cluster along an axis of its own.
    vectors = {i: [100.0 + i % 7 if i // 100 == axis else i % 3 for axis in range(20)]
               for i in range(2000)}
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()],
                                  "id long, terms array<double>")
    got = search.top_scores(table.union(table.where("id = 7")), table.where("id % 40 = 0"), 3)
    want = []
    for q in range(0, 2000, 40):
        scores = sorted([(-sum(map(math.prod, zip(vectors[q], v, strict=True))), i)
                         for i, v in [*vectors.items(), (7, vectors[7])] if i != q])
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:3], 1)]
    assert sorted(map(tuple, got.collect())) == [(q, r, i, int(s)) for q, r, i, s in want]
    # Fifty queries and forty ranges: most of the 2,000 meetings are ruled out beforehand.
    assert sent[0].count() <= 400


def test_search_keeps_vectors_spread(spark):
    table = spark.range(20_000).select("id", F.array(F.col("id") % 7.0).alias("terms"))
    found = search.top_scores(table, table.where("id % 5000 = 0"), 2)
    assert "SinglePartition" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.query_id, r.rank, r.id) for r in found.collect()} == {
        (q, rank, [6, 13][rank - 1]) for q in range(5000, 20_000, 5000) for rank in (1, 2)} | {
        (0, rank, [1, 2][rank - 1]) for rank in (1, 2)}


def test_shards_keep_columns_of_any_name(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit(1).alias("bounds"))
    assert sharding.shuffle_into_shards(docs, 3).where("bounds = 1").count() == 50
