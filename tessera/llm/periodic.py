"""Periodic runs: stretches of words that repeat the same few words over and over.

Words become numbers, and the words of a batch of texts are cut into blocks at
every power of two.  At scale B one exact convolution per block, a number-theoretic
transform of squared differences, tells at which of the distances B to 2B - 1 the
block occurs again: where the sum of squares is zero.  A run with a period in that
range repeats at least four times, so two neighbouring blocks within it occur again
at that distance.  Such pairs are compared word by word and extended to both sides.
Every run is found, and the work grows with n log² n.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import map_texts

LEAST_WORDS = 6
LEAST_REPEATS = 4
# A prime of the form 15 * 2**27 + 1 and a primitive root of it: roots of unity exist for all sizes to 2**27.
PRIME, ROOT = 2_013_265_921, 31
_P = np.uint64(PRIME)
_TRANSFORM_CELLS = 1 << 17
_TEXT_BYTES = 1 << 20


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P  # a division by a constant is several times faster than a remainder


def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first ``size // 2`` powers of a root of unity of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    found = np.ones(1, dtype=np.uint64)
    while len(found) < size // 2:
        found = np.concatenate([found, _reduced(found * np.uint64(pow(root, len(found), PRIME)))])
    return found


def _transform(x: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every column of ``x``, whose values are below the prime."""
    size, columns = x.shape
    half = size // 2
    while half:
        a, b = x.reshape(2, half, -1)
        both = np.empty((half, 2, a.shape[1]), dtype=np.uint64)
        total = a + b
        both[:, 0] = np.minimum(total, total - _P)
        both[:, 1] = _reduced((a + (_P - b)) * powers[:: size // 2 // half][:half, None])
        x, half = both, half // 2
    return x.reshape(size, columns)


def _recurrences(ids: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring blocks of ``scale`` words that occur again ``scale`` to ``2 * scale - 1`` words later.

    Returns the number of each pair's first block and the distance.  A sum of
    squares that is a multiple of the prime looks like zero, so pairs need a check.
    """
    blocks = len(ids) // scale  # the last three only serve as windows
    x = ids[: blocks * scale].astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_reduced(x * x))])
    energy = np.zeros(blocks * scale, dtype=np.uint64)
    energy[: len(sums) - scale] = _reduced(sums[scale:] - sums[:-scale])
    energy, x = energy.reshape(blocks, scale), x.reshape(blocks, scale)
    forward, back = _powers(2 * scale, False), _powers(2 * scale, True)
    to_unit = np.uint64(pow(2 * scale, -1, PRIME))
    odd = np.arange(2 * scale) % 2 == 1
    step = max(1, _TRANSFORM_CELLS // (2 * scale) - 3)
    found = []
    for first in range(0, blocks - 3, step):
        part = x[first : first + step + 3]
        padded = np.zeros((2 * scale, len(part)), dtype=np.uint64)
        padded[:scale] = part.T
        spectrum = _transform(padded, forward)
        # The window after a block is its next two blocks; the second one, moved by half, changes sign at odd places.
        later = spectrum[:, 2:].copy()
        later[odd] = _P - later[odd]
        window = _reduced(spectrum[:, 1:-1] + later)
        mirrored = np.concatenate([spectrum[:1], spectrum[:0:-1]])[:, :-2]
        products = _transform(_reduced(window * mirrored), back)[:scale]
        twice = _reduced(products * np.uint64(2 * int(to_unit) % PRIME))
        squares = _reduced(energy[first : first + len(part) - 2, 0] + energy[first + 1 : first + len(part) - 1].T)
        same = squares == twice
        distance, block = np.nonzero(same[:, :-1] & same[:, 1:])
        found.append((block + first, distance + scale))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _equal_ahead(ids: np.ndarray, at: np.ndarray, distance: np.ndarray, width: int) -> np.ndarray:
    """Whether each of the ``width`` words from ``at`` equals the one ``distance`` later; one row per item."""
    rows = sliding_window_view(ids, width)
    return rows[at] == rows[at + distance]


def _whole_pairs(ids: np.ndarray, at: np.ndarray, distance: np.ndarray, width: int) -> np.ndarray:
    step = max(1, (1 << 20) // width)
    parts = [_equal_ahead(ids, at[i : i + step], distance[i : i + step], width).all(1) for i in range(0, len(at), step)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=bool)


def runs_of(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs of texts whose word numbers stand in ``words`` one text after another, longest text first.

    Returns rows of (start in ``words``, length, period).  A run has at least
    ``LEAST_REPEATS`` times its smallest period and ``LEAST_WORDS`` words, and
    no word before or after it continues the period.
    """
    ends = np.cumsum(lengths)
    runs = np.zeros((0, 3), dtype=np.int64)
    scale = 1
    while len(lengths) and lengths[0] >= LEAST_REPEATS * scale:
        used = int(ends[np.searchsorted(-lengths, -LEAST_REPEATS * scale, side="right") - 1])
        ids = np.concatenate([words[:used], np.zeros(5 * scale, dtype=words.dtype)])
        block, distance = _recurrences(ids, scale)
        at = block * scale
        text = np.minimum(np.searchsorted(ends, at, side="right"), len(ends) - 1)
        inside = at + 2 * scale + distance <= ends[text]
        # What a shorter period already explains: a run that holds both copies and whose period divides the distance.
        whole = runs[(runs[:, 1] >= 3 * scale) & (runs[:, 0] < used)]
        first = -(-whole[:, 0] // scale)
        times = np.maximum((whole[:, 0] + whole[:, 1]) // scale - 2 - first, 0)
        covered = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        period, until = np.ones(len(ids) // scale + 1, np.int64), np.zeros(len(ids) // scale + 1, np.int64)
        period[covered], until[covered] = np.repeat(whole[:, 2], times), np.repeat(whole[:, 0] + whole[:, 1], times)
        inside &= (distance % period[block] != 0) | (at + 2 * scale + distance > until[block])
        block, distance, at, text = block[inside], distance[inside], at[inside], text[inside]
        true = _whole_pairs(ids, at, distance, 2 * scale)
        order = np.lexsort((block[true], distance[true]))
        block, distance, text = block[true][order], distance[true][order], text[true][order]
        # Pairs in a row with one distance are parts of one run; each end lies within a block of the outermost pairs.
        new = np.ones(len(block) + 1, dtype=bool)
        new[1:-1] = (np.diff(block) != 1) | (np.diff(distance) != 0) | (np.diff(text) != 0)
        left, right = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        found = []
        for i in range(0, len(left), step := max(1, (1 << 20) // scale)):
            a, b = left[i : i + step], right[i : i + step]
            gap, begin, end = distance[a], (ends - lengths)[text[a]], ends[text[a]]
            start, stop = block[a] * scale, (block[b] + 2) * scale
            before = _equal_ahead(ids, np.maximum(start - scale, 0), gap, scale)[:, ::-1]
            after = _equal_ahead(ids, stop, gap, scale)
            start = np.maximum(start - np.where(before.all(1), scale, before.argmin(1)), begin)
            stop = np.minimum(stop + np.where(after.all(1), scale, after.argmin(1)) + gap, end)
            found.append(np.stack([start, stop - start, gap], axis=1))
        fresh = np.concatenate([runs[:0], *found])
        runs = np.concatenate([runs, fresh[fresh[:, 1] >= np.maximum(LEAST_REPEATS * fresh[:, 2], LEAST_WORDS)]])
        scale *= 2
    return runs


def _runs_and_rest(texts: pa.Array) -> list[pa.Array]:
    """The runs of every text, by start and period, and its words without repetitions."""
    split = [(t.as_buffer().to_pybytes() if t.is_valid else b"").split() for t in texts.cast(pa.large_binary())]
    lengths = np.array([len(words) for words in split], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    numbers = pa.array([w for i in order for w in split[i]], pa.large_binary()).dictionary_encode().indices
    runs = runs_of(numbers.to_numpy(), lengths[order])
    starts = np.cumsum(lengths[order]) - lengths[order]
    place = np.searchsorted(starts + lengths[order], runs[:, 0], side="right")
    text = order[place] if len(runs) else np.zeros(0, np.int64)
    runs[:, 0] -= starts[place] if len(runs) else 0
    by_text = np.lexsort((runs[:, 2], runs[:, 0], text))
    runs, text = runs[by_text], text[by_text]
    limits = np.searchsorted(text, np.arange(len(split) + 1))
    for i in np.unique(text):
        own = runs[limits[i] : limits[i + 1]]
        dropped = np.zeros(len(split[i]) + 1, dtype=np.int64)
        np.add.at(dropped, own[:, 0] + own[:, 2], 1)
        np.add.at(dropped, own[:, 0] + own[:, 1], -1)
        split[i] = [split[i][k] for k in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]
    fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=["start", "length", "period"])
    rest = pa.array([b" ".join(words) for words in split], pa.binary())
    return [pa.ListArray.from_arrays(pa.array(limits, pa.int32()), fields), rest.view(pa.string())]


def find_runs(docs: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """``keep`` columns, ``runs`` and ``collapsed`` for every row.

    ``runs`` lists (start, length, period) in words, by start and period.
    ``collapsed`` is the text's words, joined by single spaces, without those
    that only repeat: in each run the first period stays.  Words are separated
    by ASCII white space.  Null texts count as empty: no runs, nothing left.
    Repeated rows each get their own result, and other columns aren't read.
    """
    results = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return map_texts(docs, text, keep, _runs_and_rest, results, _TEXT_BYTES)


def digest_runs(found: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the number of runs, the longest one, and digests of all runs and of the rest.

    Of equally long runs the first counts, then the one with the shorter period.
    """
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.select(
        *keep,
        F.size("runs").cast("bigint").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        *keep,
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
