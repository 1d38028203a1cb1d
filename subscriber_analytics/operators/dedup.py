"""Keep one row per key, choosing the survivor deterministically.

The survivor is the row that sorts first by the ordering columns, ascending, NULL last (NaN
sorts above every number). It is found with ``min`` over a struct of (is-NULL, value) pairs,
an ordinary aggregate: each map task combines its rows per key before the shuffle, so exact
repeats, a hot key, or all rows with a NULL key shrink to one row per task before any data
moves. No key is ever gathered into a single task as a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEST = "__best"


def _order_struct(order_by: Sequence[str], carry: Sequence[str]) -> Column:
    fields = []
    for i, c in enumerate(order_by):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    for j, c in enumerate(carry):
        fields.append(F.col(c).alias(f"c{j}"))
    return F.struct(*fields)


def dedup_by_key(df: DataFrame, key: str | Sequence[str],
                 order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key value (NULL keys form one group), columns in their original order.

    ``order_by`` defaults to every non-key column in schema order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order_by) if order_by is not None else [c for c in df.columns if c not in keys]
    carry = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.min(_order_struct(order, carry)).alias(_BEST))
    pick = {c: F.col(f"{_BEST}.v{i}") for i, c in enumerate(order)}
    pick.update({c: F.col(f"{_BEST}.c{j}") for j, c in enumerate(carry)})
    return best.select(*[F.col(c) if c in keys else pick[c].alias(c) for c in df.columns])
