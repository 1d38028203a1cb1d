"""Columns computed in Python over Arrow batches, added to whatever a table already holds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1_000_000


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about a megabyte."""
    step = -(-batch.num_rows // max(1, -(-batch.nbytes // SLICE_BYTES)))
    for low in range(0, batch.num_rows, max(1, step)):
        yield batch.slice(low, step)


def add_columns(df: DataFrame, inputs: list[str], schema: str, start: Callable) -> DataFrame:
    """Append the columns of ``schema``, replacing any others of the same name.

    In each task ``start()`` returns a function that takes the ``inputs`` of a slice of rows as
    Arrow arrays and returns an array for each new column.
    """
    added = T.StructType.fromDDL(schema)
    kept = df.drop(*added.names)
    at = [[name.lower() for name in kept.columns].index(column.lower()) for column in inputs]
    names = kept.columns + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch):
                new = compute(*[part.column(i) for i in at])
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added.fields]))
