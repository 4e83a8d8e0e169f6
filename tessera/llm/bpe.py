"""Byte-level BPE by a rank file, run by the sentencepiece library.

A rank file lists every token's bytes with its rank; the pair of lowest rank
merges first.  sentencepiece merges the pair of highest score first, so a model
whose pieces score minus their rank does the same.  The model is serialised
straight from the ranks: each byte is written as one character, normalisation
changes nothing, and the id of a piece is its rank.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as sp_model

from tessera.llm.common import map_texts
from tessera.llm.encoding import TEXT_BYTES, WordEncoder, id_lists, pack

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern of the rank files, with white space spelled out as the Unicode property has it.
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_FIRST_CHARACTER = 0x100  # byte 0 is written as this character, byte 1 as the next, and so on
_AS_CHARACTERS = {b: chr(_FIRST_CHARACTER + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The bytes of each token in order of rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def as_characters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_AS_CHARACTERS)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model of these tokens; the unknown piece it demands comes last and never appears."""
    model = sp_model.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-float(rank), type=sp_model.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=sp_model.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size, spec.unk_id = sp_model.TrainerSpec.BPE, len(tokens) + 1, len(tokens)
    spec.bos_id = spec.eos_id = spec.pad_id = -1
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=2)
def _encoder(model: bytes, pattern: str) -> WordEncoder:
    """One encoder for each Python worker, kept between tasks with the words it has seen."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    split = regex.compile(pattern)

    def encode_pre_tokens(found: list[str]) -> list[bytes]:
        made = processor.encode([as_characters(p.encode("utf-8")) for p in found], num_threads=1) if found else []
        return [pack(ids) for ids in made]

    def encode_any(texts: list[str]) -> list[bytes]:
        found = [split.findall(t) for t in texts]
        ids = iter(encode_pre_tokens([p for pieces in found for p in pieces]))
        return [b"".join(next(ids) for _ in pieces) for pieces in found]

    return WordEncoder(encode_pre_tokens, encode_any)


def encode_texts(docs: DataFrame, ranks: list[bytes], keep: list, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``keep`` columns and ``ids``, an array of token ids; null and empty texts have none."""
    model = serialise_model(ranks)

    def compute(texts: pa.Array) -> list:
        return [id_lists(*_encoder(model, pattern).encode(texts))]

    return map_texts(docs, text, keep, compute, "ids array<int>", TEXT_BYTES)


def encode_and_decode(docs: DataFrame, ranks: list[bytes], keep: list, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``keep`` columns, ``ids`` and ``decoded``, the bytes that the ids stand for, in one pass over the texts.

    Ids and decoded bytes are held together, so fewer texts go at a time than in :func:`encode_texts`.
    """
    model = serialise_model(ranks)

    def compute(texts: pa.Array) -> list:
        ids = id_lists(*_encoder(model, pattern).encode(texts))
        return [ids, bytes_of_ids(ids, ranks)]

    return map_texts(docs, text, keep, compute, "ids array<int>, decoded binary", TEXT_BYTES // 2)


def bytes_of_ids(ids: pa.ListArray, ranks: list[bytes]) -> pa.Array:
    """The bytes of each list of ids; null stays null."""
    tokens = pa.array(ranks, pa.binary()).take(ids.flatten())
    # The tokens lie one after another, so the bytes of a list begin where its first token does.
    places = np.frombuffer(tokens.buffers()[1], np.int32)
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = places[np.concatenate([[0], np.cumsum(counts)])]
    whole = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), tokens.buffers()[2]])
    return pc.if_else(ids.is_valid(), whole, None)


def decode_ids(rows: DataFrame, ranks: list[bytes], ids: str = "ids") -> DataFrame:
    """All columns and ``decoded``, the bytes that the ids stand for; null ids give null."""
    schema = rows.select("*", F.lit(None).cast("binary").alias("decoded")).schema
    at = rows.columns.index(ids)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                yield pa.RecordBatch.from_arrays([*part.columns, bytes_of_ids(part.column(at), ranks)], names=schema.names)

    return rows.mapInArrow(run, schema)
