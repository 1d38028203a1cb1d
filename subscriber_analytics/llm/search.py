"""Exact search for the highest inner products, skipping blocks of candidates that cannot win.

Candidates lie in ranges of consecutive ids, made of blocks. The largest and smallest value of each
term (vector component) in a block give a bound on any query's score there. Each query first meets
the range with its highest bound. The lowest of the scores it finds there is a limit: it goes on
only to ranges with a block whose bound reaches that limit, and there takes blocks in order of
their bounds. Candidates are moved twice, however many queries there are; a query is copied only to
ranges that may hold a better score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.session import checkpoint_dir, join_path

SCALE = 256
BLOCK = 256
# Candidates that a task holds at once.
RANGE = 8_192
# Blocks whose bounds a task holds at once.
OUTLINES = 16_384
# Queries that meet a range in one task; more are dealt over copies of the range.
VISITORS = 1_000_000
# Bounds computed at once.
CELLS = 1 << 20
# Up to this size products and their sums are exact in doubles.
EXACT = 2.0 ** 53
LOWEST = -2 ** 63


def whole_terms(vector: str) -> Column:
    """Each component x as ``floor(256 * x)``; null if the vector or a component is null or not
    finite."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    return F.when(sound, values)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["terms"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with those of ``b``, exact; beyond 64 bits they stop at
    the largest or smallest long."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
             for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, LOWEST, 2 ** 63 - 1).astype(np.int64)


def _bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """No vector between ``low`` and ``high`` scores more; rounding may not hide a candidate."""
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    return bounds + np.abs(bounds) * 1e-9


def best_in_range(query_ids: np.ndarray, queries: np.ndarray, limits: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates of a range: query, id and score, equal scores by id.

    Candidates that score less than the query's limit may be missing.
    """
    starts = np.arange(0, len(ids), BLOCK)
    bounds = _bounds(queries, np.maximum.reduceat(vectors, starts),
                     np.minimum.reduceat(vectors, starts))
    order = np.argsort(-bounds, axis=1)
    top = np.full((len(queries), k), LOWEST)
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    filled = np.zeros(len(queries), np.int64)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[active, turn]
        bound = bounds[active, block]
        more = (bound >= limits[active]) & ((filled[active] < k) | (bound >= top[active, -1]))
        active, block = active[more], block[more]
        for b in np.unique(block):
            rows = active[block == b]
            own = slice(starts[b], starts[b] + BLOCK)
            score = _scores(queries[rows], vectors[own])
            other = ids[own] != query_ids[rows, None]
            score[~other] = LOWEST
            named = np.where(other, ids[own], np.iinfo(np.int64).max)
            score = np.concatenate([top[rows], score], axis=1)
            named = np.concatenate([top_ids[rows], named], axis=1)
            best = np.lexsort((named, ~score), axis=1)[:, :k]
            top[rows] = np.take_along_axis(score, best, 1)
            top_ids[rows] = np.take_along_axis(named, best, 1)
            filled[rows] = np.minimum(k, filled[rows] + other.sum(axis=1))
    found = np.arange(k) < filled[:, None]
    return np.repeat(query_ids, filled), top_ids[found], top[found]


def _meet(hosts: DataFrame, visitors: DataFrame, copies: int, work: Callable,
          schema: str) -> DataFrame:
    """Bring visitors to the hosts of their ``place``; only the hosts are held in memory.

    ``work`` takes the ids and the matrix of all hosts of a place and a batch of its visitors.
    """
    key = ["place", "copy", "visits"]
    rows = (hosts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
            .withColumn("visits", F.lit(0))
            .unionByName(visitors.withColumn("copy", F.pmod(F.hash("id"), F.lit(copies)))
                         .withColumn("visits", F.lit(1)), allowMissingColumns=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, host = None, [], None
        for batch in batches:
            keys = np.array([batch[name].to_numpy() for name in key])
            cuts = np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                part = batch.slice(start, stop - start)
                if not part.num_rows:
                    continue
                place = tuple(keys[:2, start])
                if place != at:
                    at, held, host = place, [], None
                if not keys[2, start]:
                    held.append((part["id"].to_numpy(), _matrix(part)))
                elif held:
                    host = host or tuple(map(np.concatenate, zip(*held, strict=True)))
                    yield from work(*host, part)

    return (rows.repartition("place", "copy").sortWithinPartitions(*key, "id")
            .mapInArrow(run, schema))


def _outlines(vectors: DataFrame, parts: int) -> DataFrame:
    """For each block of a range, as ``id``: its largest terms, then its smallest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                place, terms = batch["place"].to_numpy(), _matrix(batch)
                starts = np.union1d(np.arange(0, len(place), BLOCK),
                                    np.flatnonzero(np.diff(place)) + 1)
                ends = np.hstack([np.maximum.reduceat(terms, starts),
                                  np.minimum.reduceat(terms, starts)])
                offsets = np.arange(len(ends) + 1, dtype=np.int32) * ends.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "id": place[starts], "terms": pa.ListArray.from_arrays(offsets, ends.ravel())})

    return (vectors.mapInArrow(run, "id long, terms array<double>")
            .withColumn("place", F.pmod(F.xxhash64("id"), F.lit(parts))))


def _range_bounds(ranges: np.ndarray, ends: np.ndarray, queries: pa.RecordBatch
                  ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some queries at a time, with the ranges and the highest bound of each query in each."""
    starts = np.flatnonzero(np.diff(ranges, prepend=ranges[0] - 1))
    high, low = np.hsplit(ends, 2)
    step = max(1, CELLS // len(ranges))
    for first in range(0, queries.num_rows, step):
        some = queries.slice(first, step)
        yield some, ranges[starts], np.maximum.reduceat(
            _bounds(_matrix(some), high, low), starts, axis=1)


def _best_range(ranges: np.ndarray, ends: np.ndarray, queries: pa.RecordBatch
                ) -> Iterator[pa.RecordBatch]:
    for some, places, bounds in _range_bounds(ranges, ends, queries):
        yield pa.RecordBatch.from_pydict({
            "id": some["id"], "home": places[bounds.argmax(axis=1)], "bound": bounds.max(axis=1)})


def _other_ranges(ranges: np.ndarray, ends: np.ndarray, queries: pa.RecordBatch
                  ) -> Iterator[pa.RecordBatch]:
    for some, places, bounds in _range_bounds(ranges, ends, queries):
        query, place = np.nonzero((bounds >= some["limit"].to_numpy()[:, None])
                                  & (places != some["home"].to_numpy()[:, None]))
        sent = some.select(["id", "terms", "limit"]).take(pa.array(query))
        yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(places[place])],
                                         ["id", "terms", "limit", "place"])


def further_visits(queries: DataFrame, outlines: DataFrame, parts: int, copies: int) -> DataFrame:
    """The queries, once for each range besides their ``home`` with a bound that reaches their
    ``limit``, as ``place``."""
    return _meet(outlines, _everywhere(queries, parts), copies, _other_ranges,
                 "id long, terms array<double>, limit long, place long")


def _everywhere(queries: DataFrame, parts: int) -> DataFrame:
    return queries.withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"),
                                                            F.lit(parts - 1).cast("long"))))


def top_scores(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` best candidates.

    Both tables have ``id`` and ``terms``, whole numbers as doubles; rows with null in either take
    no part. Candidates with the query's own id are left out, equal scores go by id, and a query
    with fewer than ``k`` candidates gets them all. Missing terms of shorter vectors count as 0.
    A candidate that is repeated is found as often; of queries with one id, the greatest vector
    counts.
    """
    checkpoint_dir(candidates.sparkSession)
    candidates, queries = (t.select("id", "terms").dropna() for t in (candidates, queries))
    (rows, width), (asked, own) = (t.agg(F.count("*"), F.max(F.size("terms"))).first()
                                   for t in (candidates, queries))
    width = max(1, width or 0, own or 0)
    padded = F.concat("terms", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("terms")))
    parts = max(1, math.ceil(rows / BLOCK / OUTLINES))
    copies = max(1, math.ceil(asked / VISITORS))

    place = F.monotonically_increasing_id()
    vectors = (candidates.withColumn("terms", padded)
               .repartitionByRange(max(1, math.ceil(rows / RANGE)), "id")
               .sortWithinPartitions("id")
               .withColumn("place", place - F.pmod(place, F.lit(RANGE))).checkpoint())
    outlines = _outlines(vectors, parts).checkpoint()
    queries = queries.groupBy("id").agg(F.max("terms").alias("terms")).withColumn("terms", padded)

    def search(ids: np.ndarray, terms: np.ndarray, batch: pa.RecordBatch
               ) -> Iterator[pa.RecordBatch]:
        found = best_in_range(batch["id"].to_numpy(), _matrix(batch), batch["limit"].to_numpy(),
                              ids, terms, k)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "id", "score"])

    def searched(visitors: DataFrame) -> DataFrame:
        return _meet(vectors, visitors, copies, search, "query_id long, id long, score long")

    homes = (_meet(outlines, _everywhere(queries, parts), copies, _best_range,
                   "id long, home long, bound double")
             .groupBy("id").agg(F.max_by("home", F.struct("bound", "home")).alias("home")))
    queries = queries.join(homes, "id").checkpoint()
    first = searched(queries.select("id", "terms", F.lit(LOWEST).alias("limit"),
                                    F.col("home").alias("place"))).checkpoint()
    limits = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("limit"))
    limited = queries.join(limits, "id", "left").withColumn(
        "limit", F.coalesce("limit", F.lit(LOWEST)))
    others = searched(further_visits(limited, outlines, parts, copies))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (first.union(others)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth embedding."""
    vectors = spark.read.parquet(join_path(sf_dir, "embeddings.parquet")).select(
        F.col("vec_id").alias("id"), whole_terms("embedding").alias("terms"))
    return top_scores(vectors, vectors.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")
