"""Exact top-k search by inner product in M-trees, best node first.

Vectors get one more component that brings all of them to one length; queries get
a zero there.  Then the highest inner product is the smallest Euclidean distance,
and the triangle inequality holds.  Vectors are divided into regions around a few
of them, and large regions into several trees.  A tree is a table of pages.  Each
entry of a page has a vector, its distance to the vector that leads to the page,
and, above the leaves, the radius that covers all below it.

A query first searches one tree of its own region.  The k-th distance found there
rules out every region that lies farther away, and the query visits the others.
Within a tree, stored distances rule out entries before their own is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.whole_vectors import unpack, whole_vectors

GRID = 64.0
PAGE_ENTRIES = 256
TREE_ROWS = 8_192
MOST_REGIONS = 256
QUERY_BLOCK = 1_024
# Distances are rounded; bounds give way by this much, so that no match is lost.
SLACK = 1e-6


def _raised(x: np.ndarray, squared_length: float) -> np.ndarray:
    """Vectors with the component that brings them to the common length."""
    return np.column_stack([x, np.sqrt(np.maximum(squared_length - np.square(x).sum(axis=1), 0.0))])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Between every row of ``x`` and every row of ``y``."""
    squares = np.square(x).sum(axis=1)[:, None] + np.square(y).sum(axis=1) - 2.0 * (x @ y.T)
    return np.sqrt(np.maximum(squares, 0.0))


def build_pages(x: np.ndarray, top: np.ndarray) -> list[dict]:
    """The pages of one tree over the raised vectors ``x``; ``top`` is the vector that leads to page 0.

    A page has ``rows`` (of ``x``), their distances ``to_parent`` and, unless it
    is a leaf, each entry's ``radius`` and the ``child`` page it leads to.
    """
    pages: list[dict] = []
    waiting = [(np.arange(len(x)), top, None)]
    while waiting:
        rows, parent, above = waiting.pop()
        if above is not None:
            above[0]["child"][above[1]] = len(pages)
        distance = _distances(x[rows], parent[None])[:, 0]
        if len(rows) <= PAGE_ENTRIES:
            pages.append({"rows": rows, "to_parent": distance, "radius": None, "child": None})
            continue
        rows = rows[np.argsort(distance, kind="stable")]
        fan = min(PAGE_ENTRIES, -(-2 * len(rows) // PAGE_ENTRIES))
        leaders = rows[np.arange(fan) * len(rows) // fan]
        apart = _distances(x[rows], x[leaders])
        group = apart.argmin(axis=1)
        if np.bincount(group).max() > len(rows) // 2:  # copies of one vector: cut evenly instead
            group = np.arange(len(rows)) * fan // len(rows)
        used = np.unique(group)
        radius = [apart[group == g, g].max() for g in used]
        page = {"rows": leaders[used], "to_parent": _distances(x[leaders[used]], parent[None])[:, 0], "radius": np.array(radius)}
        page["child"] = np.zeros(len(used), dtype=np.int64)
        pages.append(page)
        waiting += [(rows[group == g], x[leaders[g]], (page, i)) for i, g in enumerate(used)]
    return pages


class Tree:
    """Pages in memory, with the ids and vectors of their entries."""

    def __init__(self, pages: pd.DataFrame, top: np.ndarray, squared_length: float):
        self.top, self.squared_length, self.pages = top, squared_length, {}
        for p in pages.itertuples():
            x = np.frombuffer(p.x, dtype="<i4").reshape(len(p.to_parent), -1).astype(np.float64)
            self.pages[p.page] = (x, p.to_parent, p.radius, p.child, p.ids)

    def search(self, q: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of ``q``, id and score of each query's ``k`` best entries that score its ``least`` or more, ties to the smaller id.

        Each query visits the nearest page it knows of, then the next two, four
        and so on, until no page can hold a better entry.  All queries that
        visit a page in the same turn are compared with it at once.
        """
        squares, least = np.square(q).sum(axis=1) + self.squared_length, least.copy()
        limit = np.sqrt(np.maximum(squares - 2.0 * least, 0.0)) + SLACK
        ids, scores = np.zeros((len(q), k), dtype=np.int64), np.full((len(q), k), -np.inf)
        # For each query and page: the least distance of what the page leads to, infinite unless
        # a visit is due, and the distance of the vector that leads to the page.
        nearest, to_parent = np.full((len(q), len(self.pages)), np.inf), np.zeros((len(q), len(self.pages)))
        nearest[:, 0], to_parent[:, 0] = 0.0, np.sqrt(np.maximum(squares - 2.0 * (q @ self.top), 0.0))
        asking, visits = np.arange(len(q)), 1
        while len(asking):
            lower = nearest[asking]
            furthest = np.partition(lower, visits - 1, axis=1)[:, visits - 1]
            due = np.isfinite(lower) & (lower <= furthest[:, None])
            first = np.where(due, lower, np.inf).min(axis=0)
            for p in first.argsort()[: np.isfinite(first).sum()]:
                rows = asking[due[:, p]]
                rows = rows[nearest[rows, p] <= limit[rows]]
                if not len(rows):
                    continue
                nearest[rows, p] = np.inf
                x, stored, radius, child, page_ids = self.pages[p]
                cover = 2 * SLACK + (0.0 if radius is None else radius)
                low, high = (to_parent[rows, p] - limit[rows]).min(), (to_parent[rows, p] + limit[rows]).max()
                some = np.flatnonzero((stored + cover >= low) & (stored - cover <= high))
                score = q[rows] @ (x if len(some) == len(x) else x[some]).T
                if radius is not None:
                    distance = np.sqrt(np.maximum(squares[rows][:, None] - 2.0 * score, 0.0))
                    below = np.ix_(rows, child[some])
                    nearest[below], to_parent[below] = distance - radius[some] - SLACK, distance
                    continue
                row, entry = np.nonzero(score >= least[rows][:, None])
                if len(row):
                    better = _keep_best(ids, scores, rows[row], page_ids[some[entry]], score[row, entry])
                    least[better] = np.maximum(least[better], scores[better, -1])
                    limit[better] = np.sqrt(np.maximum(squares[better] - 2.0 * least[better], 0.0)) + SLACK
            lower = nearest[asking].min(axis=1)
            asking = asking[np.isfinite(lower) & (lower <= limit[asking])]
            visits = min(2 * visits, len(self.pages))
        row, place = np.nonzero(np.isfinite(scores))
        return row, ids[row, place], scores[row, place]


def _keep_best(ids: np.ndarray, scores: np.ndarray, row: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray) -> np.ndarray:
    """Merge new entries into the best ``ids`` and ``scores`` of each row, highest score first; returns the rows concerned."""
    k, rows = ids.shape[1], np.unique(row)
    row = np.concatenate([np.repeat(rows, k), row])
    all_ids, all_scores = np.concatenate([ids[rows].ravel(), new_ids]), np.concatenate([scores[rows].ravel(), new_scores])
    order = np.lexsort((all_ids, -all_scores, row))
    place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    order = order[place < k].reshape(-1, k)
    ids[rows], scores[rows] = all_ids[order], all_scores[order]
    return rows


def _longest(rows: DataFrame) -> tuple[int, float]:
    """How many rows there are, and the greatest squared length of their vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squares = np.square(unpack(batch.column(0))).sum(axis=1)
            yield pa.RecordBatch.from_pydict({"n": [len(squares)], "squares": [int(squares.max(initial=0))]})

    found = rows.select("x").mapInArrow(run, "n long, squares long").agg(F.sum("n"), F.max("squares")).first()
    return found[0] or 0, float(found[1] or 0)


def _place(rows: DataFrame, centers: np.ndarray, squared_length: float) -> DataFrame:
    """``id`` and ``x`` with the ``region`` of the nearest center and the ``distance`` to it."""
    raised = _raised(centers, squared_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                apart = _distances(_raised(unpack(part.column(1)), squared_length), raised)
                places = [pa.array(apart.argmin(axis=1)), pa.array(apart.min(axis=1))]
                yield pa.RecordBatch.from_arrays([*part.columns, *places], names=["id", "x", "region", "distance"])

    return rows.select("id", "x").mapInArrow(run, "id long, x binary, region long, distance double")


def _grow_trees(placed: DataFrame, centers: np.ndarray, squared_length: float) -> DataFrame:
    """The pages of all trees, one row each, from rows ``region, tree, id, x``."""

    def grow(key: tuple, rows: pa.Table) -> pa.Table:
        region, tree = (k.as_py() for k in key)
        x, ids = unpack(rows.column("x")), rows.column("id").to_numpy()
        pages = build_pages(_raised(x, squared_length), _raised(centers[region][None], squared_length)[0])
        return pa.table({
            "region": pa.array([region] * len(pages), pa.int64()),
            "tree": pa.array([tree] * len(pages), pa.int64()),
            "page": pa.array(range(len(pages)), pa.int64()),
            "ids": pa.array([ids[p["rows"]] for p in pages], pa.list_(pa.int64())),
            "x": pa.array([x[p["rows"]].astype("<i4").tobytes() for p in pages], pa.binary()),
            "to_parent": pa.array([p["to_parent"] for p in pages], pa.list_(pa.float64())),
            "radius": pa.array([p["radius"] for p in pages], pa.list_(pa.float64())),
            "child": pa.array([p["child"] for p in pages], pa.list_(pa.int64())),
        })

    schema = "region long, tree long, page long, ids array<long>, x binary, to_parent array<double>, radius array<double>, child array<long>"
    return placed.groupBy("region", "tree").applyInArrow(grow, schema)


def _search_trees(visits: DataFrame, pages: DataFrame, centers: np.ndarray, squared_length: float, k: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of the best entries for ``visits`` (region, tree, query, x, least).

    The queries of a tree are dealt to blocks, and each block gets the tree's pages.
    """
    visits = saved(visits, "visits")
    blocks = visits.groupBy("region", "tree").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("bigint").alias("blocks"))
    keys = ["region", "tree", "block"]
    tasks = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much to compute
    dealt = visits.join(blocks, keys[:2]).withColumn("block", F.pmod(F.xxhash64("query"), F.col("blocks"))).drop("blocks")
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    copies = pages.join(blocks, keys[:2]).withColumn("block", every_block).drop("blocks")

    def search(key: tuple, queries: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        if not len(pages) or not len(queries):
            return pd.DataFrame({"query": [], "id": [], "score": []}, dtype=np.int64)
        q = np.frombuffer(b"".join(queries["x"]), dtype="<i4").reshape(len(queries), -1).astype(np.float64)
        row, ids, scores = Tree(pages, centers[key[0]], squared_length).search(q, k, queries["least"].to_numpy())
        return pd.DataFrame({"query": queries["query"].to_numpy()[row], "id": ids, "score": scores.astype(np.int64)})

    left, right = (df.repartition(tasks, *keys).groupBy(*keys) for df in (dealt, copies))
    return left.cogroup(right).applyInPandas(search, "query long, id long, score long")


def _further_trees(queries: DataFrame, centers: np.ndarray, regions: pd.DataFrame, squared_length: float) -> DataFrame:
    """Each query once for every tree, but its first, that can hold a score of ``least`` or more."""
    at, radius, trees = (regions[c].to_numpy() for c in ("region", "radius", "trees"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                q, least = unpack(part.column("x")).astype(np.float64), part.column("least").to_numpy()
                squares = np.square(q).sum(axis=1) + squared_length
                distance = np.sqrt(np.maximum(squares[:, None] - 2.0 * (q @ centers[at].T), 0.0))
                limit = np.sqrt(np.maximum(squares - 2.0 * least, 0.0)) + 2 * SLACK
                row, found = np.nonzero(distance - radius <= limit[:, None])
                times = trees[found]
                row, region = np.repeat(row, times), np.repeat(at[found], times)
                tree = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                new = (region != part.column("region").to_numpy()[row]) | (tree != part.column("tree").to_numpy()[row])
                known = part.select(["query", "x", "least"]).take(pa.array(row[new]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(region[new]), pa.array(tree[new]), *known.columns], names=["region", "tree", "query", "x", "least"]
                )

    return queries.mapInArrow(run, "region long, tree long, query long, x binary, least double")


def best_matches(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_column`` and ``score``: the ``k`` best other rows for every query row.

    Ids are whole numbers.  Components count as floor(64 * component); the score
    is the inner product of these, and the smaller id comes first among equals.
    All rows are searched; a query has fewer matches where fewer other rows
    exist.  Rows with a null id, and vectors that are null or have null or
    non-finite components, take no part.  Repeated rows count once.  No row with
    the query's own id is a match, so a query whose id stands for several
    vectors may get fewer matches than ``k``.
    """
    known = [F.col(id_column).cast("bigint").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks")]
    rows = saved(whole_vectors(vectors.where(F.col(id_column).isNotNull()), known, embedding, GRID), "whole-vectors")
    n, squared_length = _longest(rows)
    result = [F.col("id").alias("query_id"), "rank", F.col("best.id").alias(id_column), F.col("best.score").alias("score")]
    # Of equal vectors, no query has more than the first k + 1 ids among its best, its own one included.
    order = Window.partitionBy("x").orderBy("id")
    first = rows.select("id", "x").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    picked = rows.select("x").distinct().orderBy(F.xxhash64("x"), "x").limit(min(MOST_REGIONS, -(-n // TREE_ROWS)))
    centers = unpack(picked.toArrow().column("x")).astype(np.float64)
    placed = saved(_place(first, centers, squared_length), "vector-regions")
    trees = F.ceil(F.count(F.lit(1)) / TREE_ROWS).cast("bigint").alias("trees")
    regions = saved(placed.groupBy("region").agg(F.max("distance").alias("radius"), trees), "regions")  # at most MOST_REGIONS rows
    in_tree = F.pmod(F.xxhash64("id"), F.col("trees")).alias("tree")
    members = placed.join(F.broadcast(regions), "region").select("region", in_tree, "id", "x")
    pages = saved(_grow_trees(members, centers, squared_length), "tree-pages")
    # Equal queries are searched once, under the smallest of their ids.
    asked = rows.where("asks").groupBy("x").agg(F.min("id").alias("id"))
    asked = _place(asked, centers, squared_length).join(F.broadcast(regions), "region")
    asked = saved(asked.select("region", in_tree, F.col("id").alias("query"), "x"), "queries")
    near = saved(_search_trees(asked.withColumn("least", F.lit(-np.inf)), pages, centers, squared_length, k + 1), "near-matches")
    floor = near.groupBy("query").agg(F.when(F.count(F.lit(1)) > k, F.min("score")).cast("double").alias("least"))
    wide = asked.join(floor, "query", "left").withColumn("least", F.coalesce("least", F.lit(-np.inf)))
    far = _search_trees(_further_trees(wide, centers, regions.toPandas(), squared_length), pages, centers, squared_length, k + 1)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = near.unionByName(far).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    best = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("matches"))
    by_vector = asked.select("query", "x").join(best, "query").select("x", "matches")
    others = F.slice(F.filter("matches", lambda m: m["id"] != F.col("id")), 1, k)
    ranked = rows.where("asks").select("id", "x").distinct().join(by_vector, "x").select("id", F.posexplode(others).alias("at", "best"))
    return ranked.withColumn("rank", F.col("at") + 1).select(*result)
