"""Periodic runs, vector codes and exact search against plain versions, over small rows made for each test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.llm import metric_tree, periodic, vector_codes

ODD_VECTORS = [None, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [0.0] * 15]


def plain_runs(words):
    """Every run, by trying all periods."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            stretch = words[start : start + length]
            shorter = any(all(stretch[k] == stretch[k + g] for k in range(length - g)) for g in range(1, q))
            if length >= max(6, 4 * q) and not shorter:
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words, kinds = [], rng.choice([1, 2, 3, 40])
    while len(words) < rng.choice([0, 5, 40, 250]):
        part = [f"w{rng.randrange(kinds)}" for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 13, 31]))]
        words += (part * rng.randrange(1, 9))[: rng.randrange(1, 200)]
    return words


def test_periodic_runs(spark):
    rng = random.Random(11)
    texts = {i: repetitive(rng) for i in range(120)}
    rows = [(i, " \n".join(w) + "\t") for i, w in texts.items()] + [(900, None), (901, ""), (902, " \r\n"), (903, "a " * 70_000), (904, "é é é é é é")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, runs string, period int")
    found = periodic.find_runs(docs, ["doc_id"])
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert {i: runs for i, (runs, _) in got.items() if i < 900} == {i: plain_runs(w) for i, w in texts.items()}
    assert sum(len(runs) for runs, _ in got.values()) > 100
    assert got[900] == got[901] == got[902] == ([], "")
    assert got[903] == ([(0, 70_000, 1)], "a") and got[904] == ([(0, 6, 1)], "é")
    for r in periodic.digest_runs(found.where("doc_id < 900"), ["doc_id"]).collect():
        words, runs = texts[r.doc_id], plain_runs(texts[r.doc_id])
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        rest = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r.collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        longest = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *longest)
        assert r.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
    assert periodic.find_runs(docs.limit(0), ["doc_id"]).count() == 0


def some_vectors(n, width, seed):
    """Random vectors, of which a third are copies of one and a third lie close to another."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)).astype(np.float32)
    x[: n // 3] = x[0]
    x[n // 3 : 2 * n // 3] = x[n - 1] + rng.normal(size=(2 * n // 3 - n // 3, width)) * 0.02
    return x[rng.permutation(n)]


@pytest.mark.parametrize("n", [0, 5, 700])
def test_vector_codes(spark, n):
    x = some_vectors(n, 16, 3) if n else np.zeros((0, 16), np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(-i, v, "x") for i, v in enumerate(ODD_VECTORS, 1)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string"), ["vec_id"])
    whole = np.floor(4096 * x.astype(float)).astype(np.int64).reshape(n, 8, 2)
    entries = whole[:16].swapaxes(0, 1).copy()
    for last in [False] * 6 + [True]:
        apart = np.square(whole[:, :, None] - entries[None]).sum(axis=3) if n else np.zeros((0, 8, 1))
        nearest = apart.argmin(axis=2)
        for p, e in np.ndindex(entries.shape[:2] if not last else (0, 0)):
            if (nearest[:, p] == e).any():
                entries[p, e] = whole[nearest[:, p] == e, p].sum(axis=0) // (nearest[:, p] == e).sum()
    assert not n or (books.entries == entries).all()
    expected = {i: (bytes(c.tolist()), int(a.min(axis=1).sum())) for i, (c, a) in enumerate(zip(nearest, apart))}
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected


@pytest.mark.parametrize("n", [0, 5, 1500])
def test_best_matches(spark, monkeypatch, n):
    # Small pages and trees, so that these few rows fill several levels, regions and blocks.
    for name, value in {"PAGE_ENTRIES": 8, "TREE_ROWS": 200, "QUERY_BLOCK": 16}.items():
        monkeypatch.setattr(metric_tree, name, value)
    x = some_vectors(n, 16, 4) if n else np.zeros((0, 16), np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(-20 * i, v, 1) for i, v in enumerate(ODD_VECTORS, 1)] + [(None, [1.0] * 16, 1)]
    rows += rows[:3]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    whole, expected = np.floor(64 * x.astype(float)), {}
    for i in range(0, n, 20):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(n), -scores)) if j != i][:20]
        expected[i] = [(rank, j, scores[j]) for rank, j in enumerate(order, 1)]
    got = {}
    for r in metric_tree.best_matches(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert got == expected


def test_queries_are_compared_with_a_page_together(monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE_ENTRIES", 64)
    rng, k = np.random.default_rng(5), 7
    x, q = rng.integers(-9, 9, size=(900, 6)), rng.integers(-9, 9, size=(200, 6)).astype(float)
    x[:40] = x[0]
    q[0] = 0.0  # all entries tie
    ids, length = rng.integers(0, 500, size=900), 6 * 81.0  # ids repeat
    top = x[0].astype(float)
    built = metric_tree.build_pages(metric_tree._raised(x, length), metric_tree._raised(top[None], length)[0])
    table = [(n, ids[p["rows"]], x[p["rows"]].astype("<i4").tobytes(), p["to_parent"], p["radius"], p["child"]) for n, p in enumerate(built)]
    tree = metric_tree.Tree(pd.DataFrame(table, columns=["page", "ids", "x", "to_parent", "radius", "child"]), top, length)

    class Counted(dict):
        reads = 0

        def __getitem__(self, page):
            self.reads += 1
            return super().__getitem__(page)

    tree.pages = Counted(tree.pages)
    least = np.where(np.arange(200) % 3 == 0, 150.0, -np.inf)
    least[1] = 1e9  # nothing scores as much
    got = [[] for _ in q]
    for row, id_, score in zip(*tree.search(q, k, least)):
        got[row].append((id_, score))
    for i, scores in enumerate(q @ x.T):
        order = [j for j in np.lexsort((ids, -scores)) if scores[j] >= least[i]][:k]
        assert got[i] == [(ids[j], scores[j]) for j in order]
    together, tree.pages.reads = tree.pages.reads, 0
    for i in range(200):
        tree.search(q[i : i + 1], k, least[i : i + 1])
    assert together < tree.pages.reads / 3


def test_vectors_of_two_lengths_fail_with_a_reason(spark):
    frame = spark.createDataFrame([(1, [1.0] * 16), (2, [1.0] * 8)], "vec_id long, embedding array<float>").coalesce(1)
    with pytest.raises(Exception, match="vectors differ in their number of components"):
        vector_codes.compress_vectors(frame, ["vec_id"])
