"""Steps that several corpus operators share: Arrow text batches, samples, saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import new_folder

SLICE_BYTES = 4 << 20
HELD_OUT_REMAINDER = 2


def held_out(id_column: str) -> Column:
    """True for the quarter of the ids that models never learn from; a null id is not held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage: later reads, also after the loss of an executor,
    find the files and compute nothing again.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about ``max_bytes``; a longer text is alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    text: str,
    keep: list[str | Column],
    compute: Callable[[pa.Array], list],
    results: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns and what ``compute`` makes of every text.

    ``compute`` gets an Arrow array of strings, nulls included, and returns one
    array (Arrow, numpy or list) for each column of the DDL string ``results``.
    Whatever other columns ``df`` has are not read.
    """
    kept = df.select(*keep)
    rows = df.select(*keep, F.col(text).cast("string").alias("_text_"))
    found = T.StructType.fromDDL(results)
    schema = T.StructType([*kept.schema.fields, *found.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.num_columns - 1
            for part in text_slices(batch, last, max_bytes):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(last))]
                yield pa.RecordBatch.from_arrays([*part.columns[:last], *made], names=schema.names)

    return rows.mapInArrow(run, schema)


def filter_texts(df: DataFrame, text: str, accept: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Rows of ``df``, all columns unchanged, whose text ``accept`` marks true."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, at):
                yield part.filter(pa.array(accept(part.column(at)), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def labelled_sample(
    docs: DataFrame, id_column: str, labels: DataFrame, label_column: str, per_label: dict[int, int]
) -> DataFrame:
    """Documents of a bounded sample of labelled ids, with column ``_label_``.

    For each label, the first ids in hash order, as many as ``per_label`` says;
    held-out ids are never among them.  An id labelled more than once has its
    highest label.  At most ``sum(per_label.values())`` ids are broadcast.
    """
    known = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column))
        .groupBy(F.col(id_column).alias("_id_"))
        .agg(F.max(label_column).cast("int").alias("_label_"))
    )
    chosen = None
    for label, most in per_label.items():
        part = known.where(F.col("_label_") == label).orderBy(F.xxhash64("_id_"), "_id_").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    return docs.join(F.broadcast(chosen), F.col(id_column) == F.col("_id_")).drop("_id_")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40.0, 40.0)))
