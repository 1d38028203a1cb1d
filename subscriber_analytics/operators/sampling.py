"""Reproducible sampling by key: a row is kept when a seeded hash of its key falls low.

The decision depends only on the key and the seed, so the same seed always draws the same
rows, across runs, partitionings and re-executions of lost tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Resolution of the sampling fraction.
BUCKETS = 1_000_000


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose key hashes below ``fraction``; rows with a NULL key are never drawn."""
    cut = int(round(fraction * BUCKETS))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(BUCKETS))
    return df.where(F.col(key).isNotNull() & (draw < cut))
