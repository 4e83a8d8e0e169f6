"""Toxicity scores learned by weak supervision.

Many voters look at a document: words of an insult lexicon, patterns of
insults, and word stems that labelled documents suggest.  A generative label
model estimates how often each voter fires on toxic and on clean documents and
how far voters repeat each other, and turns the votes of a document, without its
label, into the probability that it is toxic.  A linear classifier over word
stems is then trained on these probabilities and scores every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import filter_texts, labelled_sample, map_texts, sigmoid

# Insults that count as a vote wherever they appear as a word.
LEXICON = (
    "idiot", "idiots", "moron", "morons", "loser", "losers", "scum", "trash", "clown", "pathetic", "worthless",
    "disgusting", "stupid", "dumb", "imbecile", "vermin", "filth", "bastard", "bitch", "asshole", "retard", "slut",
    "whore", "kys", "cretin", "dimwit",
)
# Ways of addressing or threatening someone, over lower-cased text.
PATTERNS = {
    "you_are": r"\byou(?:'re| are) (?:an? )?(?:such an? )?\w+",
    "people_like_you": r"\bpeople like you\b|\byou people\b",
    "harm": r"\b(?:kill|hurt|hang|burn) (?:yourself|you|them|him|her)\b",
    "hate": r"\bi hate (?:you|them|all)\b|\bgo to hell\b|\bshut up\b",
}
STEMS = (4, 5, 6, 7)
CLEAR_VOTE = 5.0  # standard errors by which a stem must favour toxic documents to vote
PRIOR = 0.1  # belief that a document is toxic before any vote; the training sample's own share depends on its size
_WORD = re.compile(r"\w+")


def features_of(text: str | None) -> set[str]:
    """Lexicon words, word beginnings of 4 to 7 letters (``stem*``) and patterns (``<name>``) found in a text."""
    if not text:
        return set()
    lower = text.lower()
    words = set(_WORD.findall(lower))
    found = words.intersection(LEXICON)
    for n in STEMS:
        found.update({w[:n] + "*" for w in words if len(w) >= n})
    if "you" in words or "hell" in words or "shut" in words or "hate" in words or not words.isdisjoint(_HARM):
        found.update(f"<{name}>" for name, pattern in _COMPILED.items() if pattern.search(lower))
    return found


_COMPILED = {name: re.compile(pattern) for name, pattern in PATTERNS.items()}
_HARM = {"kill", "hurt", "hang", "burn"}


@dataclass
class LabelModel:
    """How often each voter fires on toxic and clean documents, and how much of its vote is its own."""

    on_toxic: np.ndarray
    on_clean: np.ndarray
    share: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of toxic for each row of a 0/1 vote matrix; a silent voter abstains."""
        return sigmoid(np.log(PRIOR / (1 - PRIOR)) + votes @ (np.log(self.on_toxic / self.on_clean) * self.share))


def fit_label_model(votes: np.ndarray, toxic: np.ndarray) -> LabelModel:
    """Estimate the voters from a 0/1 vote matrix and 0/1 labels, both of which must occur.

    Voters that fire together more than their class explains are correlated;
    each then counts only for its share of what the correlated group says.
    """
    clean, votes = 1 - toxic, votes.astype(np.float64)
    on_toxic = (toxic @ votes + 0.5) / (toxic.sum() + 1)
    on_clean = (clean @ votes + 0.5) / (clean.sum() + 1)
    rest = votes - np.outer(toxic, on_toxic) - np.outer(clean, on_clean)
    spread = np.sqrt((rest**2).mean(0)) + 1e-9
    correlation = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
    share = 1.0 / np.clip(np.where(correlation > 0.1, correlation, 0.0).sum(0), 1.0, None)
    return LabelModel(on_toxic, on_clean, share)


@dataclass
class ToxicityModel:
    """Weight of each feature and the intercept of the linear classifier."""

    weights: dict[str, float]
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        get = self.weights.get
        sums = [sum(get(f, 0.0) for f in features_of(t) & self.weights.keys()) for t in texts.to_pylist()]
        return sigmoid(np.array(sums, dtype=np.float64) + self.intercept)


def _fit_linear(rows: np.ndarray, cols: np.ndarray, n: int, m: int, target: np.ndarray, steps: int = 400) -> tuple:
    """Logistic regression on sparse 0/1 features and soft targets, with an L2 penalty, by Adam."""
    weights, mean, square = np.zeros(m + 1), np.zeros(m + 1), np.zeros(m + 1)
    for step in range(1, steps + 1):
        error = sigmoid(np.bincount(rows, weights[cols], n) + weights[m]) - target
        gradient = np.append(np.bincount(cols, error[rows], m) / n + 0.3 / n * weights[:m], error.mean())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:m], float(weights[m])


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most_toxic: int = 4_000,
    most_clean: int = 8_000,
    most_voters: int = 256,
    most_features: int = 4_096,
) -> ToxicityModel:
    """Fit the label model and the classifier on a bounded sample of labelled documents.

    The sample has at most ``most_toxic`` and ``most_clean`` documents, whatever
    the size of the tables.  Without any labelled document the lexicon alone
    decides: one insult gives 0.5, more give more.
    """
    sample = labelled_sample(docs.select(id_column, text), id_column, labels, label, {1: most_toxic, 0: most_clean})
    found = map_texts(
        sample, text, ["_label_"], lambda t: [pa.array([sorted(features_of(x)) for x in t.to_pylist()], pa.list_(pa.string()))],
        "features array<string>",
    ).toArrow()
    target = found.column("_label_").to_numpy().astype(np.float64)
    if not len(target) or target.min() == target.max():
        return ToxicityModel({w: 2.0 for w in LEXICON}, -2.0)
    lists = found.column("features").combine_chunks()
    coded = pc.list_flatten(lists).dictionary_encode()
    names = coded.dictionary.to_pylist()
    cols = coded.indices.to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(target), dtype=np.int32), sizes)
    del found, lists, coded

    # How far the share of toxic documents with a feature stands out from that of clean ones.
    n1, n0, m = target.sum(), (1 - target).sum(), len(names)
    k1, k0 = np.bincount(cols, target[rows], m), np.bincount(cols, 1 - target[rows], m)
    common = (k1 + k0 >= 3)[cols]
    rows, cols = rows[common], cols[common]
    pooled = (k1 + k0 + 1) / (n1 + n0 + 2)
    stands_out = ((k1 + 0.5) / (n1 + 1) - (k0 + 0.5) / (n0 + 1)) / np.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0))
    fixed = np.array([not x.endswith("*") for x in names])
    rank = np.where(k1 + k0 >= 3, stands_out, -np.inf)
    by_rank = np.argsort(-rank, kind="stable")
    voters = by_rank[: max(0, most_voters - fixed.sum())]
    voters = np.union1d(voters[rank[voters] > CLEAR_VOTE], np.flatnonzero(fixed))
    place = np.full(m, -1)
    place[voters] = np.arange(len(voters))
    votes = np.zeros((len(target), len(voters)), dtype=np.float32)
    seen = place[cols] >= 0
    votes[rows[seen], place[cols[seen]]] = 1
    belief = fit_label_model(votes, target).posterior(votes)

    strong = by_rank[:most_features]
    strong = np.union1d(strong[rank[strong] > 3], np.flatnonzero(fixed))
    place = np.full(m, -1)
    place[strong] = np.arange(len(strong))
    seen = place[cols] >= 0
    weights, intercept = _fit_linear(rows[seen], place[cols[seen]], len(target), len(strong), belief)
    learned = {names[i]: float(w) for i, w in zip(strong.tolist(), weights.tolist()) if abs(w) > 1e-3}
    return ToxicityModel(learned, intercept)


def score_texts(docs: DataFrame, model: ToxicityModel, keep: list, text: str = "text") -> DataFrame:
    """``keep`` columns and ``score``, 0 to 1; null and empty texts get the score of a text without any feature."""
    return map_texts(docs, text, keep, lambda t: [model.score(t)], "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Documents that score below ``threshold``, with all their columns."""
    return filter_texts(docs, text, lambda t: model.score(t) < threshold)


def predicted(score: str = "score", threshold: float = 0.3):
    """1 where the score reaches the threshold, else 0."""
    return (F.col(score) >= threshold).cast("int")
