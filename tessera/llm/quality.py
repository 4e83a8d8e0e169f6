"""Quality rules: fixed floors on length and repetition, then boosted trees over document statistics.

The trees learn from labelled documents.  Where more of a statistic can only be
worse (symbols, repeated lines, repeated words), the score is bound to fall with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.common import filter_texts, labelled_sample, map_texts
from tessera.llm.trees import Forest, fit_forest

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Further statistics that only the trees see, and how each may move the score.
FEATURES = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "distinct_share": 0, "exclamations_per_word": -1, "digits_per_word": 0, "upper_share": 0, "stops_per_word": 0,
    "words_per_line": 0,
}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that appears at least twice."""
    n = len(words)
    if n < 4:
        return 0
    code = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(code.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * len(code) + ids[1:]
    if len(code) > 2_000_000:  # three codes would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(code) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    covered = np.zeros(n, dtype=bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= twice
    return int(covered.sum())


def statistics_of(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the values named in ``FEATURES``; a null text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8")
    words = raw.split()  # bytes.split cuts at space and tab to carriage return, nothing else
    n = len(words)
    bytes_seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    spaces = int(bytes_seen[9:14].sum() + bytes_seen[32])
    lines = [x for x in raw.split(b"\n") if x.strip()]
    symbols = int(bytes_seen[list(SYMBOLS)].sum())
    dup_lines, repeats = len(lines) - len(set(lines)), repeated_words(words)
    chars, some = len(text) - spaces, max(n, 1)
    return [n, chars, symbols, dup_lines, repeats], [
        np.log1p(n), chars / some, symbols / some, dup_lines / max(len(lines), 1), repeats / some,
        len(set(words)) / some, bytes_seen[ord("!")] / some, bytes_seen[48:58].sum() / some,
        bytes_seen[65:91].sum() / max(chars, 1), bytes_seen[ord(".")] / some, n / max(len(lines), 1),
    ]


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Documents too short or mostly made of repeated three-word windows."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])


def _arrays(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    both = [statistics_of(t) for t in texts.to_pylist()]
    return (
        np.array([b[0] for b in both], dtype=np.int64).reshape(-1, len(COUNTS)),
        np.array([b[1] for b in both], dtype=np.float64).reshape(-1, len(FEATURES)),
    )


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
    most_good: int = 10_000, most_bad: int = 10_000,
) -> Forest | None:
    """Boosted trees from a bounded sample of labelled documents; None where labels of one kind are missing."""
    sample = labelled_sample(docs.select(id_column, text), id_column, labels, label, {1: most_good, 0: most_bad})
    rows = map_texts(
        sample, text, ["_label_"], lambda t: [pa.array(_arrays(t)[1].tolist(), pa.list_(pa.float64()))], "x array<double>"
    ).toArrow()
    target = rows.column("_label_").to_numpy().astype(np.float64)
    if not len(target) or target.min() == target.max():
        return None
    x = np.array(rows.column("x").to_pylist(), dtype=np.float64)
    return fit_forest(x, target, list(FEATURES.values()))


def _judge(texts: pa.Array, forest: Forest | None, least_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts, x = _arrays(texts)
    score = forest.score(x) if forest else np.ones(len(x))
    return counts, score, ~base_failed(counts) & (score >= least_score)


def judge_texts(
    docs: DataFrame, forest: Forest | None, keep: list, text: str = "text", least_score: float = 0.5
) -> DataFrame:
    """``keep`` columns, the counts, ``base_failed``, ``quality_score`` and ``kept`` for every document.

    Null and empty texts have no words and fail.  Without trees the floors alone decide.
    """

    def compute(texts: pa.Array) -> list:
        counts, score, kept = _judge(texts, forest, least_score)
        return [*counts.T, base_failed(counts), score, kept]

    results = ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, quality_score double, kept boolean"
    return map_texts(docs, text, keep, compute, results)


def drop_poor(docs: DataFrame, forest: Forest | None, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Documents that pass the floors and the trees, with all their columns."""
    return filter_texts(docs, text, lambda t: _judge(t, forest, least_score)[2])
