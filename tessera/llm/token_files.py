"""Token ids of a corpus in compact binary blocks.

Each block ranks its ids by how often they occur in it, so that frequent ones
take one byte, and carries that ranking.  The ranks take one to four bytes each
and, apart from them, control bytes hold two bits for the length of each rank.
No pass over the corpus has to come first, and a block can be read alone.

Blocks are rows of a Parquet dataset, written by Spark's own committer, so a task
that runs twice leaves one copy.  Columns: ``shard``, ``block``, ``doc_ids``,
``lengths`` (ids of each document), ``shard_offset`` (ids of the shard before the
block), ``vocabulary`` (the id of each rank), ``control`` and ``data``.  Documents
ascend by id over shards, blocks and places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import text_slices
from tessera.llm.encoding import PUNCTUATION, TEXT_BYTES, WordEncoder, places_of

# For each control byte, the lengths of its four values.
_LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)


def pack_ranks(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    quads[: len(values)] = extra
    control = np.bitwise_or.reduce([quads[i::4] << (2 * i) for i in range(4)])
    ends = np.cumsum(extra + 1, dtype=np.int64)
    starts = ends - extra - 1
    data = np.empty(ends[-1] if len(ends) else 0, dtype=np.uint8)
    data[starts] = values.astype(np.uint8)
    for place in (1, 2, 3):
        longer = np.flatnonzero(extra >= place)
        data[starts[longer] + place] = (values[longer] >> (8 * place)).astype(np.uint8)
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values of a block."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    read = np.frombuffer(data, np.uint8)
    values = read[starts].astype(np.uint32)
    for place in (1, 2, 3):
        longer = np.flatnonzero(lengths > place)
        values[longer] |= read[starts[longer] + place].astype(np.uint32) << np.uint32(8 * place)
    return values


def rank_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each id by falling frequency, and the id of each rank."""
    times = np.bincount(ids)
    vocabulary = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]
    rank_of = np.zeros(len(times), dtype="<u4")
    rank_of[vocabulary] = np.arange(len(vocabulary))
    return rank_of[ids], vocabulary


def _gathered(ids: np.ndarray, sizes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The ids of all ``pieces``, numbers of stretches of ``ids`` whose lengths are ``sizes``."""
    counts = sizes[pieces]
    source = np.repeat((np.cumsum(sizes) - sizes)[pieces] - np.cumsum(counts) + counts, counts)
    return ids[source + np.arange(len(source))]


def _endings(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    """The last ``lengths`` bytes of every word."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset + 1 : words.offset + 1 + len(words)].astype(np.int64)
    stops = np.cumsum(lengths)
    source = np.repeat(ends - stops, lengths) + np.arange(stops[-1] if len(stops) else 0)
    data = np.frombuffer(words.buffers()[2], np.uint8)[source]
    offsets = np.concatenate([[0], stops]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class LineEncoder(WordEncoder):
    """Learns words as lines of one text, whose ids it cuts at the line feeds, so no object is made for each word.

    A line feed between a word and a space is a pre-token of its own in
    byte-level BPE, and stands in no other token of words without white space.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
        self.line_feed = self._encode(["\n"])[0]
        super().__init__(self._encode_each, self._encode_each)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in encoded]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [ids.tobytes() for start in range(0, len(texts), 10_000) for ids in self._encode(texts[start : start + 10_000])]

    def _encode_lines(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words with a space before them, and how many each has."""
        lines, parts, sizes = words.to_pylist(), [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for start in range(0, len(lines), 10_000):
            (ids,) = self._encode([" " + "\n ".join(lines[start : start + 10_000]) + "\n"])
            feeds = np.flatnonzero(ids == self.line_feed[0])
            sizes.append(np.diff(feeds, prepend=-1) - 1)
            parts.append(np.delete(ids, feeds))
        return np.concatenate(parts), np.concatenate(sizes)

    def _learn(self, new: list[str]) -> None:
        words = pa.array(new, pa.string())
        opens, closes = (pc.utf8_is_space(pc.utf8_slice_codeunits(words, *x)) for x in ((0, 1), (-1, None)))
        empty = pc.equal(words, "")
        opens, closes = pc.or_(opens, empty), pc.or_(closes, empty)
        # Letters and the punctuation behind them are pre-tokens of their own.
        cores = pc.utf8_rtrim(words, characters=PUNCTUATION)
        spelt = pc.utf8_is_alpha(cores)
        plain = pc.invert(pc.or_(pc.or_(spelt, pc.or_(opens, closes)), pc.match_substring(words, "\n")))
        rest = pc.invert(pc.or_(spelt, plain))

        letters = cores.filter(spelt).dictionary_encode()
        at = places_of(letters.dictionary, self.words)
        unseen = letters.dictionary.filter(pa.array(at < 0))
        at[at < 0] = len(self.words) + np.arange(len(unseen))
        tail_sizes = pc.subtract(pc.binary_length(words), pc.binary_length(cores)).to_numpy()
        tails = _endings(words, tail_sizes.astype(np.int64)).filter(spelt).dictionary_encode()
        singles = [*tails.dictionary.to_pylist(), *(" " + w for w in words.filter(rest).to_pylist())]
        packed = self._encode_each(singles)

        # All that was encoded, one after another, and the two pieces that make up each word; the last piece is empty.
        found = [(self.ids, self.sizes), self._encode_lines(unseen), self._encode_lines(words.filter(plain))]
        found.append((np.frombuffer(b"".join(packed), "<u4"), np.array([len(x) // 4 for x in packed] + [0], dtype=np.int64)))
        firsts = np.cumsum([0, *(len(sizes) for _, sizes in found)])
        pieces = np.full((len(words), 2), firsts[-1] - 1)
        spelt, plain, rest = (np.flatnonzero(x.to_numpy(zero_copy_only=False)) for x in (spelt, plain, rest))
        pieces[spelt, 0], pieces[spelt, 1] = at[letters.indices.to_numpy()], firsts[3] + tails.indices.to_numpy()
        pieces[plain, 0] = firsts[2] + np.arange(len(plain))
        pieces[rest, 0] = firsts[3] + len(tails.dictionary) + np.arange(len(rest))
        ids, sizes = (np.concatenate(x) for x in zip(*found))

        # Bare words that have only been seen with punctuation are worth knowing too.
        bare = pc.is_null(pc.index_in(unseen, words))
        extra = firsts[1] + np.flatnonzero(bare.to_numpy(zero_copy_only=False))
        self.words = pa.concat_arrays([self.words, words, unseen.filter(bare)])
        self.ids = np.concatenate([self.ids, _gathered(ids, sizes, np.append(pieces.ravel(), extra))])
        self.sizes = np.concatenate([self.sizes, sizes[pieces].sum(axis=1), sizes[extra]])
        none = np.zeros(len(extra), dtype=bool)
        self.opens = np.concatenate([self.opens, opens.to_numpy(zero_copy_only=False), none])
        self.closes = np.concatenate([self.closes, closes.to_numpy(zero_copy_only=False), none])


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> LineEncoder:
    """One encoder for each Python worker, kept between tasks with the words it has seen."""
    return LineEncoder(tokenizer)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, id_column: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text with a byte-level BPE tokenizer and write the blocks to ``folder``.

    ``tokenizer`` is the JSON text of the tokenizer's file.  Each document ends
    with ``end_id``; null and empty texts have that id alone.  Documents ascend by
    id, null first, then by text.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, offset = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in text_slices(batch, 1, TEXT_BYTES):
                ids, counts = _encoder(tokenizer).encode(part.column(1))
                ranks, vocabulary = rank_ids(np.insert(ids, np.cumsum(counts), end_id))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([block]), pa.array([offset]), _one_list(part.column(0)), _one_list(counts + 1),
                     _one_list(vocabulary.astype(np.int32)), *(pa.array([x]) for x in pack_ranks(ranks))],
                    names=["shard", "block", "shard_offset", "doc_ids", "lengths", "vocabulary", "control", "data"],
                )
                block, offset = block + 1, offset + len(ranks)

    ordered = docs.select(F.col(id_column), F.col(text).cast("string").alias("_text_"))
    ordered = ordered.repartitionByRange(F.col(id_column).asc()).sortWithinPartitions(F.col(id_column).asc(), "_text_")
    ordered.mapInArrow(
        run,
        f"shard bigint, block bigint, shard_offset bigint, doc_ids array<{kind}>, lengths array<bigint>, vocabulary array<int>, "
        "control binary, data binary",
    ).write.parquet(folder)


def _one_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """All values as the list of a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed 32-bit integers) of every document.

    ``start`` is the number of ids of all documents before it.
    """
    blocks = spark.read.parquet(folder)
    counted = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)
    shards = blocks.groupBy("shard").agg(F.max(F.col("shard_offset") + counted).alias("n"))
    # One row for each shard, as many as the write had tasks, whatever the size of the corpus.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    placed = blocks.join(F.broadcast(starts), "shard").select(
        (F.col("shard_start") + F.col("shard_offset")).alias("start"), "doc_ids", "lengths", "vocabulary", "control", "data"
    )
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, lengths, vocabulary, control, data = (c[i] for c in batch.columns)
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                ranks = unpack_ranks(control.as_py(), data.as_py(), int(ends[-1]))
                packed = vocabulary.values.to_numpy().astype("<u4")[ranks].tobytes()
                begins = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(begins + start.as_py()), pa.array(lengths),
                     pa.array([packed[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return placed.mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
