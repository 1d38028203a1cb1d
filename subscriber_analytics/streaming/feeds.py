"""Raw feeds read as streams of files.

A feed's files are picked up from its folder as they arrive (``pathGlobFilter`` selects the
feed's files when several feeds share a folder); every micro-batch is a DataFrame of raw rows
with the feed's declared schema.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics.session import join_path, warehouse_dir
from subscriber_analytics.sources.feeds import Feed


# Layout version of the stream stores; a new layout starts a new store beside the old one.
STORE_LAYOUT = 2


def stream_feed(spark: SparkSession, source_dir: str, feed: Feed,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over the feed in ``source_dir``: files named like it, or folders of
    part files (Parquet, or CSV with a header read with the declared column types)."""
    reader = spark.readStream.schema(feed.schema())
    source = join_path(source_dir, f"{feed.name}*.{fmt}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", True).csv(source)
    return reader.format(fmt).load(source)


def stream_locations(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    """Stable (table folder, progress folder) of one streaming job reading one source.

    The progress log lives inside the table folder (under ``_state``, which table readers
    skip), so the tables and the record of which files they already hold always move, and
    vanish, together. The same job over the same source resumes where it stopped.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    table = join_path(warehouse_dir(spark), "streams", f"{job}-v{STORE_LAYOUT}-{tag}")
    return table, join_path(table, "_state")
