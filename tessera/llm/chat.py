"""Chat transcripts formatted for training, with the spans that carry loss.

A turn reads ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
Control strings inside a text are escaped by one more backslash between ``<``
and ``|``, which reading takes away again, so no text can open or close a turn.

Many conversations are assembled at once: the lengths of all segments give
their places in one buffer, and each kind of segment is copied there in one step.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_slices

OPEN, BREAK, CLOSE = b"<|im_start|>", b"\n", b"<|im_end|>\n"
TRAINED_ROLE = "assistant"
SCATTER_BYTES = 1 << 20
MOST_BYTES = (1 << 31) - 1  # of an Arrow string column
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    """Add a backslash wherever ``<``, any backslashes and ``|`` follow each other."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    """Roles stand on one line: a line break in a role is written as backslash and n."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and the length of each string."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.zeros(0, np.uint8)
    return data, np.diff(offsets).astype(np.int64)


def _scatter(out: np.ndarray, places: np.ndarray, data: np.ndarray, size: np.ndarray) -> None:
    """Copy segments of ``size`` bytes, which follow each other in ``data``, to their ``places`` in ``out``.

    Every byte has an index of eight bytes, so those of a mebibyte are made at a time.
    """
    ends = np.cumsum(size)
    starts = ends - size
    for begin in range(0, len(data), SCATTER_BYTES):
        end = min(begin + SCATTER_BYTES, len(data))
        some = slice(np.searchsorted(ends, begin, side="right"), np.searchsorted(starts, end, side="left"))
        here = np.minimum(ends[some], end) - np.maximum(starts[some], begin)
        out[np.repeat(places[some] - starts[some], here) + np.arange(begin, end)] = data[begin:end]


def assemble(roles: pa.Array, texts: pa.Array, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """One string for each conversation and its loss spans, from all turns in order and the turns of each conversation."""
    trained = pc.equal(roles, TRAINED_ROLE).to_numpy(zero_copy_only=False)
    role, text = _escape_role(roles), escape(texts)
    n = len(role)
    parts = [OPEN, _bytes_of(role), BREAK, _bytes_of(text), CLOSE]
    lengths = np.stack([np.full(n, len(p)) if isinstance(p, bytes) else p[1] for p in parts], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(n, len(parts))
    places = ends - lengths
    if ends[-1, -1] > MOST_BYTES:
        raise ValueError("a formatted conversation takes over 2 GiB")
    out = np.empty(int(ends[-1, -1]), dtype=np.uint8)
    for k, part in enumerate(parts):
        if isinstance(part, bytes):
            out[places[:, k, None] + np.arange(len(part))] = np.frombuffer(part, np.uint8)
        else:
            _scatter(out, places[:, k], *part)

    last = np.cumsum(sizes)
    offsets = np.concatenate([[0], ends[last - 1, -1]]).astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(out))

    # Spans count characters, so that they can slice the string.
    chars = lengths.copy()
    chars[:, 1], chars[:, 3] = pc.utf8_length(role).to_numpy(), pc.utf8_length(text).to_numpy()
    upto = np.cumsum(chars.ravel()).reshape(n, len(parts))
    base = np.repeat(np.concatenate([[0], upto[last[:-1] - 1, -1]]), sizes)
    spans = pa.StructArray.from_arrays(
        [pa.array((upto[:, 2] - base)[trained]), pa.array((upto[:, 3] - base)[trained])], names=["start", "end"]
    )
    counts = np.concatenate([[0], np.cumsum(trained)])[np.concatenate([[0], last])]
    return formatted, pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), spans)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conversation``, ``n_turns``, ``formatted`` and ``loss_spans`` for every conversation.

    Turns come in order of ``turn``, null first; turns with one number by role,
    then text, repeated rows included.  Null roles and texts are empty.  Turns without
    a conversation id form one conversation.  A conversation of over 2 GiB
    fails the job.
    """
    rows = turns.select(
        F.col(conversation).alias("_conversation_"), F.col(turn).alias("_turn_"),
        F.coalesce(F.col(role), F.lit("")).alias("_role_"), F.coalesce(F.col(text), F.lit("")).alias("_text_"),
    )
    rows = rows.repartition("_conversation_").sortWithinPartitions("_conversation_", "_turn_", "_role_", "_text_")
    kind = turns.schema[conversation].dataType.simpleString()
    names = [conversation, "n_turns", "formatted", "loss_spans"]

    def made(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        if pc.sum(pc.binary_length(table.column(3)).cast(pa.int64())).as_py() > MOST_BYTES:
            raise ValueError("a conversation takes over 2 GiB")
        table = table.combine_chunks()
        ids, roles, texts = (table.column(i).chunk(0) for i in (0, 2, 3))
        listed = ids.to_pylist()
        first = np.array([i for i in range(len(listed)) if not i or listed[i] != listed[i - 1]])
        sizes = np.diff(np.append(first, len(listed)))
        formatted, spans = assemble(roles, texts, sizes)
        return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), pa.array(sizes), formatted, spans], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # turns up to the last conversation, which the next batch may continue
        for batch in (part for whole in batches for part in text_slices(whole, 3)):
            ids = batch.column(0).to_pylist()
            cut = len(ids)
            while cut and ids[cut - 1] == ids[-1]:
                cut -= 1
            if cut or (waiting and waiting[-1].column(0)[-1].as_py() != ids[-1]):
                if waiting or cut:
                    yield made([*waiting, *([batch.slice(0, cut)] if cut else [])])
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield made(waiting)

    return rows.mapInArrow(
        run, f"`{conversation}` {kind}, n_turns bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn, as they were before formatting."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def digest_conversations(conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the formatted strings and their spans hold, read back: counts and SHA-256 digests.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss spans.
    """
    kind = conversations.schema[conversation].dataType.simpleString()
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(formatted)
                loss = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                found.append((
                    len(turns), hashlib.sha256(whole.encode("utf-8")).hexdigest(), len(loss),
                    hashlib.sha256(loss.encode("utf-8")).hexdigest(), len(formatted),
                ))
            columns = list(zip(*found)) if found else [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=names)

    return conversations.select(conversation, "formatted", "loss_spans").mapInArrow(
        run,
        f"`{conversation}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )
