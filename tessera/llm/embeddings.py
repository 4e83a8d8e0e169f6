"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within cells.

Every vector belongs to the cell of its nearest centroid.  A vector close to the
border of a cell of lower number is also a guest there, so that a pair on two
sides of a border meets once.  Cells are cut into blocks, and one task
compares two blocks at a time, whatever the size of the cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.components import connected_components

BLOCK_ROWS = 1_024


def _unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and these vectors in double precision at length 1.

    Null and zero vectors and those with null or non-finite components aren't usable.
    """
    kept, rows = [], []
    for i, v in enumerate(vectors):
        if v.is_valid and v.values.null_count == 0:
            x = np.asarray(v.values.to_numpy(zero_copy_only=False), dtype=np.float64)
            top = np.abs(x).max() if len(x) else 0.0
            if np.isfinite(top) and top > 0:
                x = x / top  # so that squares neither overflow nor vanish
                kept.append(i)
                rows.append(x / np.linalg.norm(x))
    width = max(map(len, rows), default=0)
    same = [len(r) == width for r in rows]
    if not all(same):
        raise ValueError("vectors differ in their number of components")
    return np.array(kept, dtype=np.int64), np.array(rows, dtype=np.float64).reshape(len(rows), width)


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Unit centroids of at most ``cells`` cells of the unit rows ``x``."""
    rng = np.random.default_rng(seed)
    centers = x[rng.permutation(len(x))[:cells]]
    for _ in range(rounds):
        nearest = np.concatenate([(x[i : i + 4096] @ centers.T).argmax(1) for i in range(0, len(x), 4096)])
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, x)
        norms = np.linalg.norm(sums, axis=1)
        full = norms > 1e-9
        centers[full] = sums[full] / norms[full, None]
    return centers


def fit_cells(vectors: DataFrame, id_column: str, embedding: str, per_cell: int = 16, most_rows: int = 100_000) -> np.ndarray:
    """Centroids from a sample in hash order, about the square root of the number of rows.

    The sample has ``per_cell`` vectors for each cell, ``most_rows`` at most.
    """
    n = vectors.count()
    cells = max(1, int(np.sqrt(n)))
    share = F.lit(min(1.0, min(per_cell * cells, most_rows) / max(n, 1)) * (1 << 30))
    draw = F.xxhash64(F.col(id_column)).bitwiseAND(F.lit((1 << 30) - 1))
    sample = vectors.where(draw <= share).select(embedding).toArrow().column(0).combine_chunks()
    _, x = _unit_rows(sample if isinstance(sample, pa.Array) else pa.concat_arrays(sample.chunks))
    return spherical_kmeans(x, min(cells, len(x))) if len(x) else np.zeros((1, 0))


def _assign(rows: DataFrame, centers: np.ndarray, border: float) -> DataFrame:
    """``cell``, ``home`` and the columns ``vec_id, n, x``: each vector once at home and as a guest of near cells of lower number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                at, x = _unit_rows(part.column(2))
                if not len(at):
                    continue
                near = x @ centers.T
                home = near.argmax(1)
                inside = near >= near.max(1, keepdims=True) - border
                inside &= np.arange(len(centers)) <= home[:, None]
                row, cell = np.nonzero(inside)
                known = part.take(pa.array(at[row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(cell == home[row]), *known.columns], names=["cell", "home", *known.schema.names]
                )

    kinds = [f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("vec_id", "n", "x")]
    return rows.select("vec_id", "n", "x").mapInArrow(run, f"cell bigint, home boolean, {', '.join(kinds)}")


def _block_pairs(assigned: DataFrame) -> DataFrame:
    """Every row once for each pair of blocks of its cell that it takes part in: ``cell, one, two, first``.

    Home rows are dealt to blocks by hash and meet all home blocks; guests have
    blocks of their own, after the home blocks, and meet home blocks only.
    """
    sizes = assigned.groupBy("cell").agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).alias("homes"), F.ceil(F.count_if(~F.col("home")) / BLOCK_ROWS).alias("guests")
    )
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests")))
    block = F.when(F.col("home"), block).otherwise(F.col("homes") + block)
    others = F.when(F.col("home"), F.col("homes") + F.col("guests")).otherwise(F.col("homes"))
    return (
        assigned.join(sizes, "cell")
        .where("homes > 0")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), others - 1)))
        .select(
            "cell", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "vec_id", "n", "x"
        )
    )


def _link_blocks(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For two blocks: how many links each vector has, and one link of each to the first vector it reaches.

    A vector that ``n`` rows share counts as ``n`` links.
    """
    first = rows["block"].to_numpy() == rows["one"].iloc[0]
    same = rows["one"].iloc[0] == rows["two"].iloc[0]
    ids, times = rows["vec_id"].to_numpy(), rows["n"].to_numpy()
    _, x = _unit_rows(pa.array(rows["x"]))
    a, b = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(first), np.flatnonzero(~first))
    linked = x[a] @ x[b].T >= threshold
    if same:
        np.fill_diagonal(linked, False)
    counts = np.zeros(len(ids), dtype=np.int64)
    counts[a] += linked @ times[b]
    if not same:
        counts[b] += times[a] @ linked
    # Labels spread over the links until all that reach each other have the lowest position.
    label = np.arange(len(ids))
    while linked.any():
        before = label.copy()
        label[a] = np.minimum(label[a], np.where(linked, label[b][None, :], len(ids)).min(1))
        label[b] = np.minimum(label[b], np.where(linked, label[a][:, None], len(ids)).min(0))
        if (label == before).all():
            break
    some = counts > 0
    return pd.DataFrame({"vec_id": ids[some], "links": counts[some], "first": ids[label[some]]})


def find_near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95, border: float = 0.15
) -> DataFrame:
    """``id_column``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors link when their cosine in double precision reaches ``threshold``;
    ``component_id`` is the smallest id that links reach, and only that vector
    is kept.  Unusable vectors, and rows with a null id, link with nothing.
    All vectors need the same number of components; others fail the job.  A
    pair whose homes differ is found when the vector in the cell of higher
    number scores its own centroid at most ``border`` higher than the other's;
    a wider border finds more and compares more.  Rows with one id count as
    different vectors when they are linked to each other.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(embedding).alias("x"))
    usable = rows.where("vec_id is not null and x is not null")
    # Equal vectors are compared once, under the smallest of their ids.
    usable = saved(usable.groupBy("x").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n")), "distinct-vectors")
    centers = fit_cells(usable, "vec_id", "x")
    kind = rows.schema["vec_id"].dataType.simpleString()
    if centers.shape[1]:
        assigned = saved(_assign(usable, centers, border), "vector-cells")
        pairs = _block_pairs(assigned).groupBy("cell", "one", "two")
        links = saved(
            pairs.applyInPandas(lambda rows: _link_blocks(rows, threshold), f"vec_id {kind}, links bigint, first {kind}"), "vector-links"
        )
        copies = assigned.where("home and n > 1").select("vec_id", (F.col("n") - 1).alias("links"), F.col("vec_id").alias("first"))
    else:
        links = copies = rows.sparkSession.createDataFrame([], f"vec_id {kind}, links bigint, first {kind}")
    counts = links.unionByName(copies).groupBy(F.col("vec_id").alias("_of_")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    found = (
        usable.join(counts, F.col("vec_id") == F.col("_of_"))
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(F.col("x").alias("_x_"), "links", F.coalesce("component", "vec_id").alias("component"))
    )
    return (
        rows.join(found, F.col("x") == F.col("_x_"), "left")
        .select(
            F.col("vec_id").alias(id_column),
            F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("links")), F.lit(0)).cast("bigint").alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )
