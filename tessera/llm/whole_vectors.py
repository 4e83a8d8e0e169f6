"""Embedding vectors as whole numbers, packed into bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sums of products of two vectors below this length are exact in double precision.
MOST_SQUARED_LENGTH = 2.0**50


def unpack(packed: pa.Array) -> np.ndarray:
    """The packed vectors as rows of 64-bit integers."""
    rows = packed.to_pylist()
    return np.frombuffer(b"".join(rows), dtype="<i4").reshape(len(rows), -1).astype(np.int64) if rows else np.zeros((0, 0), np.int64)


def _whole(vectors: pa.Array, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors and floor(factor * component) of these."""
    at = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
    some = vectors.take(pa.array(at))
    widths = np.unique(pc.list_value_length(some).to_numpy(zero_copy_only=False))
    if len(widths) > 1:
        raise ValueError("vectors differ in their number of components")
    x = some.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(at), -1 if len(at) else 0)
    finite = np.isfinite(x).all(axis=1)
    x = np.floor(x[finite] * factor)
    if (np.square(x).sum(axis=1) > MOST_SQUARED_LENGTH).any():
        raise ValueError("vector too long for exact sums of whole numbers")
    return at[finite], x.astype("<i4")


def whole_vectors(df: DataFrame, keep: list[str | Column], embedding: str, factor: float) -> DataFrame:
    """``keep`` columns and ``x``, the components times ``factor``, rounded down, as little-endian 32-bit integers.

    Null vectors and those with null or non-finite components are left out.
    All vectors need the same number of components, and a length below
    2**25 after scaling; others fail the job with a message that says so.
    """
    rows = df.select(*keep, F.col(embedding).alias("x"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("x", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = _whole(batch.column(batch.num_columns - 1), factor)
            packed = pa.array([row.tobytes() for row in x], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns[:-1], packed], names=schema.names)

    return rows.mapInArrow(run, schema)
