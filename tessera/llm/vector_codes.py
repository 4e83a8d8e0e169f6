"""Vector code compression: each part of a vector becomes the number of the nearest entry of a small codebook.

Nearest entries are found through memoised grid cells.  A part lies in a coarse
cell, found by hash.  The first time a cell occurs, the distances from its box to
all entries tell which of them can be nearest to anything in it: those whose
least distance isn't above the smallest greatest distance.  The cell keeps this
short list, and only its entries are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import saved
from tessera.llm.whole_vectors import unpack, whole_vectors

GRID = 4096.0
PARTS = 8
ENTRIES = 16
ROUNDS = 6
_BATCH_ROWS = 2_048
_MOST_CELLS = 1 << 16


class CellCache:
    """Nearest entries of one codebook, with the candidates of every coarse cell met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = np.square(entries[:, None] - entries[None]).sum(axis=2)
        apart = between[between > 0]
        # A quarter of the entries' mean distance: finer cells keep shorter lists but repeat less.
        self.side = max(1, int(np.sqrt(apart.mean()) / 4)) if len(apart) else 1
        self.known: dict[bytes, int] = {}
        self.candidates = np.zeros((_MOST_CELLS, len(entries)), dtype=bool)

    def _learn(self, keys: list[bytes]) -> None:
        new = list(dict.fromkeys(k for k in keys if k not in self.known))
        if len(self.known) + len(new) > _MOST_CELLS:  # start anew rather than grow
            self.known.clear()
            new = list(dict.fromkeys(keys))
        if not new:
            return
        low = np.frombuffer(b"".join(new), dtype=np.int64).reshape(len(new), 1, -1) * self.side
        high = low + self.side - 1
        least = np.square(np.maximum(np.maximum(low - self.entries, self.entries - high), 0)).sum(axis=2)
        greatest = np.square(np.maximum(self.entries - low, high - self.entries)).sum(axis=2)
        first = len(self.known)
        self.candidates[first : first + len(new)] = least <= greatest.min(axis=1, keepdims=True)
        self.known.update(zip(new, range(first, first + len(new))))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every row, the lower number among equals, and its squared distance."""
        cells = np.ascontiguousarray(parts // self.side)
        keys = cells.view(f"V{8 * parts.shape[1]}").ravel().tolist()
        self._learn(keys)
        row, entry = np.nonzero(self.candidates[[self.known[k] for k in keys]])
        distance = np.square(parts[row] - self.entries[entry]).sum(axis=1)
        least = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(parts))))
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], least


@dataclass
class Codebooks:
    """``entries``: part, entry, component; whole numbers."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Hex digest of all components in decimal, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def caches(self) -> list[CellCache]:
        return [CellCache(e) for e in self.entries]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size and their vectors, whose packed form is the last column."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            part = batch.slice(start, _BATCH_ROWS)
            yield part, unpack(part.column(part.num_columns - 1))


def _sums(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``part, entry, place, total, n``: sums of the components nearest to each entry; a few rows from each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches, totals = books.caches(), np.zeros_like(books.entries)
        counts = np.zeros(totals.shape[:2], dtype=np.int64)
        for _, x in _slices(batches):
            for p, part in enumerate(np.split(x, len(caches), axis=1)):
                entry, _ = caches[p].nearest(part)
                np.add.at(totals[p], entry, part)
                counts[p] += np.bincount(entry, minlength=counts.shape[1])
        part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None], totals.shape))
        columns = [part, entry, place, totals[part, entry, place], counts[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "place", "total", "n"])

    partial = rows.select("x").mapInArrow(run, "part long, entry long, place long, total long, n long")
    return partial.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def fit_codebooks(rows: DataFrame, id_column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of packed vectors ``x``, from the vectors with the smallest ids and ``rounds`` rounds over all rows.

    Every round moves each entry to the mean of its parts, rounded down; an entry without parts stays.
    """
    first = rows.select(id_column, "x").orderBy(F.col(id_column).asc_nulls_last(), "x").limit(entries).toArrow()
    x = unpack(first.column("x"))
    if x.shape[1] % parts:
        raise ValueError(f"vectors of {x.shape[1]} components can't be cut into {parts} equal parts")
    books = Codebooks(x.reshape(len(x), parts, x.shape[1] // parts).swapaxes(0, 1).copy())
    for _ in range(rounds if len(x) else 0):
        moved = books.entries.copy()
        for r in _sums(rows, books).collect():  # at most as many as the codebooks have components
            moved[r.part, r.entry, r.place] = r.total // r.n
        books = Codebooks(moved)
    return books


def encode_vectors(rows: DataFrame, books: Codebooks) -> DataFrame:
    """All columns but the packed vector ``x``, then ``code``, one byte for each part, and the squared ``error``."""
    kept = rows.drop("x")
    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL("code binary, error long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = books.caches()
        for batch, x in _slices(batches):
            found = [c.nearest(part) for c, part in zip(caches, np.split(x, len(caches), axis=1))]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            error = np.sum([f[1] for f in found], axis=0)
            made = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=schema.names)

    return rows.select(*kept.columns, "x").mapInArrow(run, schema)


def compress_vectors(vectors: DataFrame, keep: list[str], id_column: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """``keep`` columns, ``code`` and ``error`` of every usable vector, and the codebooks that decode them.

    Components count in steps of 1/4096.  Null vectors and those with null or
    non-finite components are left out.  Repeated rows count, and are returned,
    as often as they occur; with fewer vectors than entries, codebooks are shorter.
    """
    rows = saved(whole_vectors(vectors, [F.col(id_column).alias("_id_"), *keep], embedding, GRID), "whole-vectors")
    books = fit_codebooks(rows, "_id_")
    return encode_vectors(rows.drop("_id_"), books), books
