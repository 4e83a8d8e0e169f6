"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits in two segments.  Where two fingerprints differ in at
most two bits, their low segments differ in one bit at most, or their high
segments are equal.  So a table holds every fingerprint under the value of each
segment, and each fingerprint looks up the one-bit Hamming ball of its low
segment and its own high segment.  The complete distance of every match is verified.

Many different near copies can share a segment and crowd a bucket.  Those who
look there meet under whole fingerprints instead: two that differ in at most two
bits have a common neighbour, one bit from each at most.  Only 65 fingerprints
are that near to one value, so no group needs all of its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import map_texts, saved
from tessera.llm.components import connected_components

SEED = 42
SEGMENT_BITS = 32
CROWD = 8  # fingerprints in a bucket, above which whole fingerprints are keys
MAX_DISTANCE = 2
_OFFSETS = (np.arange(8) * 256).astype(np.int64)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text, unsigned; 0 for a text without words."""
    words = (text or "").encode("utf-8").lower().split()  # bytes.lower changes A-Z alone
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    n = len(words)
    if n <= shingle:
        return digest(joined, SEED)  # one hash: every set bit is in over half of them
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: n - shingle + 1].tolist()
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist())], dtype="<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _OFFSETS).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 3) -> DataFrame:
    """``keep`` columns and the ``fingerprint`` as a signed 64-bit integer."""

    def compute(texts: pa.Array) -> list:
        return [np.array([fingerprint(t, shingle) for t in texts.to_pylist()], dtype=np.uint64).view(np.int64)]

    return map_texts(docs, text, keep, compute, "fingerprint bigint")


def _ball(value: Column, bits: int) -> list[Column]:
    """``value`` and its neighbours that differ in one of its low ``bits``."""
    return [value, *(value.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in range(bits))]


def _meet_at_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Links of ``high`` to ``low``, the first of those that are at most one bit from the same value."""
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*_ball(F.col("fingerprint"), 64))).alias("key"))
    met = keyed.groupBy("key").agg(F.sort_array(F.collect_list("fingerprint")).alias("met")).where(F.size("met") > 1)
    return met.select(F.explode("met").alias("high"), F.col("met")[0].alias("low"))


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of column ``fingerprint`` within two bits."""
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", SEGMENT_BITS).bitwiseOR(F.lit(1 << SEGMENT_BITS))  # apart from low segments
    # Each fingerprint becomes many rows, so the few bytes there are now must not be gathered in one task.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = fingerprints.select("fingerprint").repartition(tasks)
    table = spread.select(F.col("fingerprint").alias("low"), F.explode(F.array(low, high)).alias("key"))
    lookups = spread.select(F.col("fingerprint").alias("high"), F.explode(F.array(*_ball(low, SEGMENT_BITS), high)).alias("key"))
    crowded = table.groupBy("key").count().where(F.col("count") > CROWD).select("key")
    matches = lookups.join(table.join(crowded, "key", "left_anti"), "key").select("high", "low")
    crowd = lookups.join(crowded, "key", "left_semi").select(F.col("high").alias("fingerprint")).distinct()
    return (
        matches.unionByName(_meet_at_neighbours(crowd))
        .where(F.col("high") > F.col("low"))
        .where(F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= MAX_DISTANCE)
        .select(F.col("high").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def find_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``id_column``, ``fingerprint`` (bigint) and ``component_id`` for every row.

    ``component_id`` is the smallest id that links reach; documents link when
    their fingerprints differ in at most two bits.  Texts without words,
    nulls included, have fingerprint 0 and link like any other.  A group
    whose ids are all null has a null ``component_id``.
    """
    marked = saved(add_fingerprints(docs, [id_column], text, shingle), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    groups = connected_components(near_fingerprints(first))
    joined = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    smallest = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    of_print = joined.join(smallest, "group").select(F.col("fingerprint").alias("_print_"), "component_id")
    return marked.join(of_print, F.col("fingerprint") == F.col("_print_")).select(
        id_column, "fingerprint", "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    Repeated rows with one id count as copies of each other.  Documents with a
    null id stay, as nothing names the one to keep.
    """
    found = find_near_duplicates(docs.where(F.col(id_column).isNotNull()), id_column, text, shingle)
    first = found.where(F.col(id_column) == F.col("component_id")).select(F.col(id_column).alias("_kept_")).distinct()
    kept = docs.join(first, F.col(id_column) == F.col("_kept_"), "left_semi").dropDuplicates([id_column])
    return kept.unionByName(docs.where(F.col(id_column).isNull()))
