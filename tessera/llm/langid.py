"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import held_out, map_texts

BUCKETS = 1 << 16
BATCH_BYTES = 1 << 20  # of text scored together
UNKNOWN = "und"
_MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_WORD_CHAR = re.compile(r"\w")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _gram_rounds(codes: np.ndarray) -> Iterator[np.ndarray]:
    """The buckets of all runs of one character, then of two, then of three, by first character."""
    mixed = np.zeros(len(codes), dtype=np.uint32)
    for n, mixer in enumerate(_MIXERS[: len(codes)]):
        mixed = (mixed[: len(codes) - n] ^ codes[n:]) * mixer
        yield (mixed ^ (mixed >> np.uint32(15))) >> np.uint32(16 - n) & np.uint32(BUCKETS - 1)


def gram_buckets(text: str) -> np.ndarray:
    """The bucket of every run of one, two and three characters of the lower-cased text."""
    return np.concatenate([np.zeros(0, dtype=np.uint32), *_gram_rounds(_codes(text))])


def has_letter(text: str | None) -> bool:
    """True when the text holds a character of a Unicode letter category."""
    return text is not None and any(m.group().isalpha() for m in _WORD_CHAR.finditer(text))


@dataclass
class LanguageModel:
    """Log-probability of each bucket (rows) in each language (columns), and of the languages themselves."""

    languages: list[str]
    grams: np.ndarray
    prior: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability.

        The n-grams of all texts are looked up together, as the rows of one sparse matrix.
        """
        listed = texts.to_pylist()
        names, scores = [UNKNOWN] * len(listed), np.zeros(len(listed))
        known = [i for i, text in enumerate(listed) if self.languages and has_letter(text)]
        if not known:
            return names, scores
        parts = [_codes(listed[i]) for i in known]
        ends = np.cumsum([len(p) for p in parts])
        starts = np.concatenate([[0], ends[:-1]])
        total = np.tile(self.prior, (len(known), 1))
        for n, buckets in enumerate(_gram_rounds(np.concatenate(parts))):
            inside = np.ones(ends[-1], dtype=bool)  # a run that reaches into the next text counts for neither
            for back in range(1, n + 1):
                inside[np.maximum(ends - back, 0)] = False
            inside = inside[: len(buckets)]
            for place in range(len(self.languages)):
                found = np.zeros(ends[-1])
                found[: len(buckets)] = self.grams[buckets, place] * inside
                total[:, place] += np.add.reduceat(found, starts)
        best = total.argmax(1)
        scores[known] = 1.0 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        for i, place in zip(known, best.tolist()):
            names[i] = self.languages[place]
        return names, scores


def train(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang", most_per_language: int = 3_000
) -> LanguageModel:
    """Count n-grams of the labelled documents that are not held out.

    At most ``most_per_language`` documents of each language are read, the first
    in hash order; the prior counts all of them.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & ~held_out(id_column))
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    # A share of each language by hash, so that a language with most of the rows is never gathered in one task.
    draw = (F.xxhash64(F.col(id_column).cast("string")) % F.lit(1 << 30) + F.lit(1 << 30)) % F.lit(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, most_per_language / n))])
    sample = known.where(draw < share[F.col(lang)] * F.lit(1 << 30))
    languages = sorted(sizes)
    place = {name: i for i, name in enumerate(languages)}

    def count(batches):
        table = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                table[place[name]] += np.bincount(gram_buckets(value), minlength=BUCKETS)
        rows, buckets = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(buckets), pa.array(table[rows, buckets])], names=["l", "b", "n"])

    counted = (
        sample.select(F.col(lang), F.col(text)).mapInArrow(count, "l bigint, b bigint, n bigint")
        .groupBy("l", "b").agg(F.sum("n").alias("n")).toArrow()
    )
    table = np.zeros((BUCKETS, len(languages)))
    table[counted.column("b").to_numpy(), counted.column("l").to_numpy()] = counted.column("n").to_numpy()
    smooth = table + 0.1
    documents = np.array([sizes[name] for name in languages], dtype=np.float64)
    return LanguageModel(languages, np.log(smooth / smooth.sum(0)).astype(np.float32), np.log(documents / documents.sum()))


def identify(docs: DataFrame, model: LanguageModel, keep: list, text: str = "text") -> DataFrame:
    """``keep`` columns, ``lang_pred`` and ``score``; ``und`` and 0 for null texts and texts without a letter."""
    return map_texts(docs, text, keep, lambda t: list(model.predict(t)), "lang_pred string, score double", BATCH_BYTES)
