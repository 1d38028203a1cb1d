"""Mixing sources to target weights by tokens, whole documents at a time.

Each document has a random place within its source, the hash of its id. Running sums of document
sizes along these places find the cut where a source's budget is met; a source whose budget
exceeds its size is taken whole, as often as it fits, before the cut applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.llm.running import running_sum
from subscriber_analytics.session import checkpoint_dir, join_path

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
# Sources up to this number are copied to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def word_count(text: str = "text") -> Column:
    """Words of a text, divided by spaces, tabs and line breaks; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources in order of their names, null last, take the weights in turn and share the sum of all
    sizes. None gets more than ``most_epochs`` times its size; what it cannot use goes to the
    others by weight, until all fit. With sources ordered by how soon they are full, the ones to
    fill come first, so that one pass finds the level that the rest share.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    every = Window.partitionBy(F.lit(1))
    filled = (Window.partitionBy(F.lit(1)).orderBy("_full_at", F.asc_nulls_last("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    turn = (F.row_number().over(order) - 1) % len(weights)
    rest = (F.sum("source_size").over(every)
            - F.coalesce(F.sum("_most").over(filled), F.lit(0)))
    weight_left = (F.sum("_weight").over(every)
                   - F.coalesce(F.sum("_weight").over(filled), F.lit(0)))
    level = F.max(F.when(F.col("_full_at") > F.col("_level"), F.col("_level"))).over(every)
    return (sizes.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), turn))
            .withColumn("_most", F.col("source_size") * most_epochs)
            .withColumn("_full_at", F.col("_most") / F.col("_weight"))
            .withColumn("_level", rest / weight_left)
            .withColumn("target", F.least(F.col("_most").cast("double"),
                                          level * F.col("_weight")))
            .drop("_weight", "_most", "_full_at", "_level"))


def mix_sources(docs: DataFrame, size: Column | None = None, seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes a row.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``size`` counts the words of the text unless
    another measure is given. A source's last document is taken if more than half of it fits, so
    the sum taken misses the target by half a document at most. Rows with equal ids, null
    included, share one place and are taken alike. Columns named like the results are replaced.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    size = word_count() if size is None else size
    place = F.xxhash64(F.lit(seed), "doc_id")
    base = docs.drop("size", "source_size", "target", "copies")
    # Null sources form a group of their own; joins and windows get keys without nulls.
    names = {"_none": F.col("source").isNull(), "_source": F.coalesce("source", F.lit(""))}
    rows = (base.select("source", size.alias("size"), place.alias("_place"))
            .groupBy("source", "_place").agg(F.sum("size").alias("size")).checkpoint())
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    spare = F.col("target") % F.greatest("source_size", F.lit(1))
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = targets.withColumns({**names, "_spare": spare, "_epochs": epochs}).checkpoint()
    placed = running_sum(rows.withColumns(names).drop("source"), ["_none", "_source"], "_place",
                         "size", "_before", rows.count())
    few = targets.count() <= BROADCAST_SOURCES

    def with_sources(left: DataFrame, sources: DataFrame) -> DataFrame:
        return left.join(F.broadcast(sources) if few else sources, ["_none", "_source"])

    cuts = (with_sources(placed, targets.select("_none", "_source", "_spare"))
            .where((F.col("_before") + F.col("size") / 2 < F.col("_spare")))
            .groupBy("_none", "_source").agg(F.max("_place").alias("_cut")))
    sources = (targets.join(cuts, ["_none", "_source"], "left").drop("source", "_spare")
               .checkpoint())
    taken = F.coalesce((F.col("_place") <= F.col("_cut")).cast("int"), F.lit(0))
    return (with_sources(base.withColumns({**names, "_place": place, "size": size}), sources)
            .withColumn("copies", (F.col("_epochs") + taken).cast("int"))
            .drop("_none", "_source", "_place", "_epochs", "_cut"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    sized = docs.select("doc_id", "source", word_count().alias("words"))
    return mix_sources(sized, F.col("words")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).cast("long").alias("taken"))
