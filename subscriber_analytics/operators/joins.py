"""Dimension lookups: left outer equi-joins against a side that is unique on its key.

A dimension is broadcast only after its row count has been checked against a bound; above
the bound, or when no bound is given, Spark plans a shuffle join and adaptive execution
re-plans it at run time (including splitting skewed fact partitions, such as a gateway
account that holds a large share of all sessions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that may be copied to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int) -> bool:
    """True when ``dim`` holds at most ``max_rows`` rows; every task counts its own."""
    return dim.count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` when its size is proven small, else ``dim`` for a shuffle join."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def lookup_join(fact: DataFrame, dim: DataFrame, key: str | Sequence[str],
                dim_cols: Sequence[str] | None = None, fact_key: str | None = None,
                broadcast_rows: int | bool | None = None) -> DataFrame:
    """Add ``dim_cols`` of the dimension row whose key equals the fact's, NULL when none.

    The dimension must be unique on ``key``, so the fact's row count is kept. ``fact_key``
    names the fact column when it differs from the dimension's. With an integer
    ``broadcast_rows`` the dimension is broadcast if it has at most that many rows; ``True``
    means the caller has already proven it small.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(dim_cols) if dim_cols is not None else [c for c in dim.columns if c not in keys]
    clash = [c for c in cols if c in fact.columns and c not in keys]
    if clash:
        raise ValueError(f"dimension columns {clash} already exist on the fact side")
    side = dim.select(*keys, *cols)
    if broadcast_rows is True:
        side = F.broadcast(side)
    elif broadcast_rows:
        side = bounded_broadcast(side, broadcast_rows)
    if fact_key is not None and fact_key != keys[0]:
        renamed = side.withColumnRenamed(keys[0], fact_key)
        return fact.join(renamed, on=fact_key, how="left")
    return fact.join(side, on=keys, how="left")


def salted_lookup_join(fact: DataFrame, dim: DataFrame, key: str,
                       dim_cols: Sequence[str] | None, hot_keys: DataFrame,
                       tasks: int | None = None, how: str = "left") -> DataFrame:
    """``lookup_join`` that spreads the rows of hot keys over many tasks.

    ``hot_keys`` (columns ``key`` and ``share``) lists keys that hold a large share of the fact
    rows; it is bounded by construction (see ``sketches.hot_keys``) and broadcast. A key gets as
    many salts as its share of ``tasks`` (by default the number of shuffle partitions), at least
    two, so each salt carries about as many rows as an ordinary partition. Fact rows of a hot
    key get a salt from a hash of the whole row, so the choice is repeatable when a task is
    retried; the dimension row of each hot key is copied once per salt. Other keys keep salt
    0 and join as usual. The result equals the plain join, row for row.
    """
    cols = list(dim_cols) if dim_cols is not None else [c for c in dim.columns if c != key]
    clash = [c for c in cols if c in fact.columns and c != key]
    if clash:
        raise ValueError(f"dimension columns {clash} already exist on the fact side")
    tasks = tasks or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = F.greatest(F.lit(2), F.ceil(F.col("share") * tasks))
    hot = F.broadcast(hot_keys.select(key, salts.alias("__salts")))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.join(hot, key, "left").withColumn(
        "__salt", F.coalesce(F.pmod(row_hash, "__salts"), F.lit(0))).drop("__salts")
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce("__salts", F.lit(1)) - 1)
    salted_dim = (dim.select(key, *cols).join(hot, key, "left")
                  .withColumn("__salt", F.explode(copies)).drop("__salts"))
    joined = salted_fact.join(salted_dim, [key, "__salt"], how)
    return joined.select(key, *[c for c in fact.columns if c != key], *cols)
