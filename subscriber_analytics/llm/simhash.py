"""Near-duplicates by SimHash fingerprints, found with a generalised pigeonhole search.

The 64 bits of a fingerprint are divided into groups, each with a threshold of its own. If the
thresholds add up to ``distance - groups + 1``, two fingerprints within the distance differ by no
more than the threshold in at least one group. Bits that vary together share a group, and the
thresholds are those with the fewest expected candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.batches import add_columns
from subscriber_analytics.llm.components import connected_components, join_groups
from subscriber_analytics.session import checkpoint_dir, join_path

BITS = 64
# A probe of one bucket costs about as much as comparing two fingerprints this often.
PROBE_COST = 20
# Fingerprints of one bucket that a task compares; larger buckets are divided, and every two of
# their blocks meet.
BLOCK = 20_000


def fingerprint(text: bytes, words: int = 4, seed: int = 42) -> int:
    """The SimHash of runs of ``words`` words, 0 without words; A-Z counts as a-z.

    A bit is set if the hashes of more than half of all runs, repeats included, have it. A text
    with fewer words is one run.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    stops = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    last = max(0, len(parts) - words)
    runs = zip(starts[:last + 1].tolist(), stops[min(words, len(parts)) - 1:].tolist(),
               strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in runs], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def add_fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """Add ``fingerprint``, 64 bits as a long, from the whole ``text``; null counts as empty."""
    def start():
        def compute(column: pa.Array) -> list[pa.Array]:
            found = [fingerprint(text or b"", words)
                     for text in column.cast(pa.binary()).to_pylist()]
            return [pa.array(np.array(found, np.uint64).view(np.int64))]

        return compute

    return add_columns(docs, ["text"], "fingerprint long", start)


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both of any two bits set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _unpacked(batch.column(0).to_numpy().view(np.uint64)).astype(np.float32)
            together, n = together + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_pydict({
            "pair": np.arange(BITS * BITS + 1),
            "n": np.append(together.ravel(), n).astype(np.int64)})

    rows = (prints.select("fingerprint").mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").collect())
    counts = np.array([row["n"] for row in rows] or [0] * (BITS * BITS + 1), np.float64)
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def _unpacked(prints: np.ndarray) -> np.ndarray:
    """One column per bit, bit 0 the least significant."""
    return np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")


def _grouped(correlation: np.ndarray, groups: int) -> list[list[int]]:
    """Even groups of bits: each starts with the free bit that is most correlated to the others
    and takes those most correlated to what it has."""
    free, found = list(range(BITS)), []
    for i in range(groups):
        size = (BITS - sum(map(len, found))) // (groups - i)
        own = [max(free, key=lambda bit: correlation[bit, free].sum())]
        free.remove(own[0])
        while len(own) < size:
            own.append(max(free, key=lambda bit: correlation[bit, own].sum()))
            free.remove(own[-1])
        found.append(sorted(own))
    return found


def _expected(agree: np.ndarray, pairs: float, rows: int, most: int) -> list[float]:
    """The cost of thresholds -1 (no search), 0, 1, ...: probes, and candidates if the bits of a
    group, each equal in a share ``agree`` of all pairs, were independent."""
    chance = np.zeros(most + 2)
    chance[0] = 1.0
    for p in agree:
        chance[1:] = chance[1:] * p + chance[:-1] * (1 - p)
        chance[0] *= p
    costs = [0.0]
    for threshold in range(most + 1):
        probes = sum(math.comb(len(agree), k) for k in range(threshold + 1))
        costs.append(PROBE_COST * rows * probes + pairs * probes * chance[:threshold + 1].sum())
    return costs


def search_plan(rows: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, chosen by dynamic programming over the expected
    costs, for the number of groups that comes out cheapest. Groups without a search are left
    out."""
    rows = max(1, rows)
    share = np.diag(together) / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(together / rows - np.outer(share, share)) / np.outer(spread, spread)
    agree = share ** 2 + (1 - share) ** 2
    plans = []
    for groups in range(1, min(distance + 1, BITS) + 1):
        found = _grouped(correlation, groups)
        # best[s]: the least cost at which the thresholds so far, each raised by one, add up to s.
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in found:
            costs = _expected(agree[group], rows * rows / 2, rows, min(distance, len(group)))
            best = {total: min((cost + costs[total - s], [*chosen, total - s - 1])
                               for s, (cost, chosen) in best.items()
                               if 0 <= total - s < len(costs))
                    for total in range(distance + 2)
                    if any(0 <= total - s < len(costs) for s in best)}
        cost, thresholds = best[distance + 1]
        plans.append((cost, [(group, t) for group, t in zip(found, thresholds, strict=True)
                             if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _components(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the place of the first one that links of a bucket lead to."""
    first = np.arange(len(prints))
    left = first
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for at in front:
                rest = np.flatnonzero(~near)
                near[rest] = np.bitwise_count(prints[left[rest]] ^ prints[at]) <= distance
            front, left = left[near], left[~near]
            first[front] = root
    return first


def _linked(distance: int):
    """Verify the candidates of sorted buckets; link each fingerprint to the first of its
    component within the bucket, so that a bucket yields fewer links than it has rows."""
    def verified(rows: np.ndarray) -> pa.RecordBatch:
        bucket, prints = rows
        cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1, append=bucket[-1:] + 1))
        found = [np.zeros((2, 0), np.int64)]
        for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            own = prints[start:stop].view(np.uint64)
            if len(own) == 1 or len(own) <= 64 and np.count_nonzero(
                    np.bitwise_count(own[:, None] ^ own) <= distance) == len(own):
                continue
            first = _components(own, distance)
            joined = np.flatnonzero(first != np.arange(len(own)))
            found.append(prints[start + np.stack([joined, first[joined]])])
        a, b = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, [column.to_numpy() for column in batch.columns]], axis=1)
            # The rows of the last bucket wait for the next batch, which may hold more of it.
            cut = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            if cut:
                yield verified(rows[:, :cut])
            kept = rows[:, cut:]
        if kept.shape[1]:
            yield verified(kept)

    return run


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def _buckets(number: int, group: list[int], threshold: int) -> Column:
    """The buckets of a fingerprint in one group of bits: its own value there, and all that differ
    from it in up to ``threshold`` bits."""
    own = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << bit for bit in group))))
    flips = [_signed(sum(1 << bit for bit in chosen)) for k in range(threshold + 1)
             for chosen in combinations(group, k)]
    return F.transform(F.array(*[F.lit(flip).cast("long") for flip in flips]),
                       lambda flip: F.xxhash64(F.lit(number), own.bitwiseXOR(flip)))


def near_duplicate_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join distinct fingerprints into the same components as the links
    of all pairs within ``distance`` bits would.

    Buckets with more than 20,000 fingerprints are cut into blocks of about that size, and any two
    blocks are compared in a task of their own.
    """
    plan = search_plan(*_bit_counts(prints), distance)
    probed = prints.select("fingerprint", F.explode(F.concat(*[
        _buckets(number, group, threshold) for number, (group, threshold) in enumerate(plan)]))
        .alias("bucket"))
    large = (probed.groupBy("bucket").count().where(F.col("count") > BLOCK)
             .select("bucket", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other:
                           F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)))
    tasks = probed.join(large, "bucket", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(meetings))
        .alias("bucket"), "fingerprint")
    return (tasks.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_linked(distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Texts are linked if their fingerprints differ in ``distance`` bits or fewer; the component id
    is the smallest document id that links lead to. Null and empty texts share fingerprint 0 and
    are linked like others. Rows without an id count too, but never name a component; one made of
    such rows only has a null id.
    """
    checkpoint_dir(docs.sparkSession)
    marked = add_fingerprints(docs.select("doc_id", "text"), words).drop("text").checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"),
                                               F.count("*").alias("size")).checkpoint()
    texts, documents = prints.agg(F.count("*"), F.sum("size")).first()
    joined = connected_components(near_duplicate_links(prints, distance))
    grouped = (prints.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint"))
               .withColumnRenamed("size", "copies"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"),
                                             F.count("*").alias("size"))
    named = join_groups(grouped, names, "component", texts).select(
        "fingerprint", "component_id", F.col("copies").alias("size"))
    return join_groups(marked, named, "fingerprint", documents or 0).select(
        "doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint as hexadecimal digits."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    return near_duplicate_groups(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
