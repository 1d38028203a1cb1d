"""Prepare the documents of a corpus for language-model training, stage by stage.

Documents without a recognisable language go, one of each group of near-duplicates stays, secrets
are masked, sources are mixed to their target weights, and the texts become vocabulary pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.llm.languages import UNDETERMINED, identify_languages, learn_languages
from subscriber_analytics.llm.mixing import mix_sources
from subscriber_analytics.llm.secrets import new_ledger, redact, update_ledger, with_secrets
from subscriber_analytics.llm.segmentation import encode_documents
from subscriber_analytics.llm.simhash import near_duplicate_groups
from subscriber_analytics.session import checkpoint_dir, join_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters; without labelled languages nothing else is known to go."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    return identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(
        docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if it repeats.

    Id and text together name a document, so missing and shared ids lose none; documents without
    an id come last.
    """
    named = docs.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicate_groups(named.select(F.col("_key").alias("doc_id"), "text"))
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_key"))
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return (named.join(first, "_key", "left_semi").withColumn("_copy", copy)
            .where("_copy = 1").select(docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of a secret in its place and count the characters anew."""
    findings = update_ledger(docs, new_ledger(spark), first=True)
    return (redact(with_secrets(docs, findings))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words."""
    return (mix_sources(docs).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into sampled vocabulary pieces."""
    return encode_documents(docs).drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each but the last returns."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    folder = join_path(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stored = join_path(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return STAGES[-1][1](spark, docs, sf_dir)
