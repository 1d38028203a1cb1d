"""A uniform shuffle into shards of exactly equal size.

How many rows each part of the input sends to each shard is drawn first, from the distribution
that a shuffle of all rows would give (a matrix of hypergeometric counts with fixed row and column
sums). Each part then orders its own rows at random and deals them out by its counts, and each
shard orders what it gets at random again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.llm.running import part_bits, running_sum
from subscriber_analytics.session import checkpoint_dir, join_path

# Candidates per random count. One in two is taken, so that all fail in one of 10^14 draws; the
# likeliest count stands in then, and sums stay exact.
TRIES = 48


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, evaluating ``value`` once."""
    return F.transform(F.array(value), use)[0]


def _log_factorial(n: Column) -> Column:
    small = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(10)])
    large = ((n + 0.5) * F.ln(n) - n + 0.5 * math.log(2 * math.pi)
             + 1 / (12 * n) - 1 / (360 * n * n * n))
    return F.when(n < 10, F.get(small, n.cast("int"))).otherwise(large)


def _uniform(*seeds: Column) -> Column:
    """A number between 0 and 1, both excluded, that depends on the seeds alone."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 11) + 0.5) / float(1 << 53)


def hypergeometric(marked: Column, others: Column, drawn: Column, *seeds: Column) -> Column:
    """How many of ``marked`` rows are among ``drawn`` taken from ``marked + others``.

    Rejection by the ratio of two uniform numbers, under a curve that covers every distribution
    of this kind.
    """
    urn = F.struct(marked.cast("double").alias("m"), others.cast("double").alias("o"),
                   drawn.cast("double").alias("d"))

    def log_chance(u: Column, k: Column) -> Column:
        return -(_log_factorial(k) + _log_factorial(u["m"] - k) + _log_factorial(u["d"] - k)
                 + _log_factorial(u["o"] - u["d"] + k))

    def with_shape(u: Column) -> Column:
        rows = u["m"] + u["o"]
        mean = u["d"] * u["m"] / F.greatest(rows, F.lit(1.0))
        spread = mean * u["o"] / F.greatest(rows, F.lit(1.0)) * (rows - u["d"]) \
            / F.greatest(rows - 1, F.lit(1.0))
        mode = F.floor((u["d"] + 1) * (u["m"] + 1) / (rows + 2)).cast("double")
        shape = F.struct(mean.alias("mean"), mode.alias("mode"),
                         log_chance(u, mode).alias("peak"),
                         (1.7155277699214135 * F.sqrt(spread + 0.5)
                          + 0.8989161620588988).alias("width"))
        return _let(shape, lambda s: F.coalesce(F.get(F.filter(
            F.transform(F.sequence(F.lit(1), F.lit(TRIES)), lambda i: candidate(u, s, i)),
            lambda k: k.isNotNull()), F.lit(0)), s["mode"]))

    def candidate(u: Column, s: Column, i: Column) -> Column:
        height = _uniform(*seeds, i, F.lit(0))
        place = s["mean"] + 0.5 + s["width"] * (_uniform(*seeds, i, F.lit(1)) - 0.5) / height
        return _let(F.floor(place).cast("double"), lambda k: F.when(
            (k >= F.greatest(F.lit(0.0), u["d"] - u["o"])) & (k <= F.least(u["m"], u["d"])),
            F.when(2 * F.ln(height) <= log_chance(u, k) - s["peak"], k)))

    return _let(urn, with_shape).cast("long")


def communication_matrix(parts: DataFrame, shards: int, seed: int) -> DataFrame:
    """``part`` and ``bounds``: how many of its rows go to shard 0, to shards 0 and 1, and so on.

    ``parts`` has ``part`` and ``rows``. All counts are drawn in one pass over the parts, a few
    numbers for each 100,000 rows of the table.
    """
    def deal(state: Column, part: Column) -> Column:
        """Draw a part's count for each shard from the room that the shards have left."""
        def draw(row: Column, room: Column) -> Column:
            count = hypergeometric(room, row["room"] - room, row["rows"], F.lit(seed),
                                   part["part"], F.size(row["counts"]))
            return _let(count, lambda n: F.struct(
                F.array_append(row["counts"], n).alias("counts"),
                (row["rows"] - n).alias("rows"), (row["room"] - room).alias("room")))

        total = F.aggregate(state["room"], F.lit(0).cast("long"), lambda a, b: a + b)
        empty = F.struct(F.array().cast("array<bigint>").alias("counts"),
                         part["rows"].alias("rows"), total.alias("room"))
        counts = F.aggregate(state["room"], empty, draw, lambda row: row["counts"])
        return _let(counts, lambda drawn: F.struct(
            F.zip_with(state["room"], drawn, lambda a, b: a - b).alias("room"),
            F.array_append(state["matrix"], F.struct(part["part"].alias("part"),
                                                     drawn.alias("counts"))).alias("matrix")))

    listed = parts.agg(F.array_sort(F.collect_list(F.struct("part", "rows"))).alias("parts"),
                       F.coalesce(F.sum("rows"), F.lit(0)).alias("n"))
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(
        F.col("n") / shards).cast("long") + F.when(s < F.col("n") % shards, 1).otherwise(0))
    start = F.struct(room.alias("room"), F.array().cast(
        "array<struct<part: bigint, counts: array<bigint>>>").alias("matrix"))
    drawn = listed.select(F.inline(F.aggregate("parts", start, deal, lambda s: s["matrix"])))
    bounds = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda s: F.aggregate(
        F.slice("counts", F.lit(1), s), F.lit(0).cast("long"), lambda a, b: a + b))
    return drawn.select("part", bounds.alias("bounds"))


def shuffle_into_shards(df: DataFrame, shards: int, key: str = "doc_id",
                        seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Shard sizes differ by one at most, and every such division is equally likely. The result
    depends on ``key``, which should be unique, and ``seed`` alone; rows with equal keys, null
    included, are placed in any order among themselves. Columns of those names are replaced.
    """
    kept = df.drop("shard", "slot")
    rows = kept.count()
    bits = part_bits(rows)
    hashed = [F.xxhash64(F.lit(seed), F.lit(use), F.col(key)) for use in ("part", "deal", "slot")]
    parted = kept.withColumns({"_in": F.shiftright(hashed[0], 64 - bits), "_deal": hashed[1],
                               "_slot": hashed[2], "_one": F.lit(1)})
    matrix = communication_matrix(
        parted.groupBy(F.col("_in").cast("long").alias("part")).agg(F.count("*").alias("rows")),
        shards, seed)
    place = F.row_number().over(Window.partitionBy("_in").orderBy("_deal"))
    dealt = (parted.join(matrix.toDF("_in", "_bounds"), "_in").withColumn("_n", place)
             .withColumn("shard", F.size(F.filter("_bounds", lambda b: b < F.col("_n"))))
             .drop("_in", "_deal", "_n", "_bounds"))
    checkpoint_dir(df.sparkSession)
    return (running_sum(dealt.checkpoint(), ["shard"], "_slot", "_one", "slot", rows)
            .drop("_slot", "_one"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in forty shards of equal row counts, with their size and text checksum."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
