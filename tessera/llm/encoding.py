"""Tokenising whole texts quickly with any byte-level BPE tokenizer.

Such tokenizers first cut a text into pre-tokens and never merge across them.
A space that follows a character other than white space, or precedes one, always
begins a pre-token.  So a text can be cut at its words, each distinct word encoded
once, and the ids gathered for all places where it stands; the result equals
that of the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 6 << 20  # texts encoded together: enough that most words repeat
MOST_KNOWN_BYTES = 16 << 20
PUNCTUATION = ".,!?;:*#%$&|"
_SAFE_CUT = re.compile(r"(?<=\S)(?= )|(?= \S)")


def pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def places_of(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Where each of the distinct ``values`` stands in ``known``, which has no repeats; -1 where it doesn't.

    The values are hashed, not the known words, which are many more.
    """
    hits = pc.index_in(known, values)
    places = np.full(len(values), -1, dtype=np.int64)
    places[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid().to_numpy(zero_copy_only=False))
    return places


class WordEncoder:
    """Encodes texts by their words and remembers the words.

    ``encode_pre_tokens`` gets strings that are one pre-token each,
    ``encode_any`` any strings; both return the ids of each, packed as 32-bit
    integers.  Known words lie in Arrow and numpy arrays, some 40 bytes each, and
    are forgotten when they exceed ``MOST_KNOWN_BYTES``.
    """

    def __init__(self, encode_pre_tokens: Callable[[list[str]], list[bytes]], encode_any: Callable[[list[str]], list[bytes]]):
        self.encode_pre_tokens = encode_pre_tokens
        self.encode_any = encode_any
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())  # words that follow a space, without it
        self.ids, self.sizes = np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)
        self.opens = self.closes = np.zeros(0, dtype=bool)  # whether a word begins or ends with white space or is empty

    def _learn(self, new: list[str]) -> None:
        """Encode words with a space before them and append them to the known ones."""
        # Letters and the punctuation behind them are pre-tokens of their own.
        cores = [w.rstrip(PUNCTUATION) for w in new]
        letters = list({c for c in cores if c.isalpha()})
        at = pc.fill_null(pc.index_in(pa.array(letters, pa.string()), self.words), -1).to_numpy().tolist()
        starts = np.cumsum(self.sizes) - self.sizes
        found = {c: self.ids[starts[i] : starts[i] + self.sizes[i]].tobytes() for c, i in zip(letters, at) if i >= 0}
        missing = [c for c, i in zip(letters, at) if i < 0]
        found.update(zip(missing, self.encode_pre_tokens([" " + c for c in missing])))
        tails = list({w[len(c) :] for w, c in zip(new, cores)})
        tail_ids = dict(zip(tails, self.encode_any(tails)))
        others = [w for w, c in zip(new, cores) if c not in found]
        whole = dict(zip(others, self.encode_any([" " + w for w in others])))
        packed = [found[c] + tail_ids[w[len(c) :]] if c in found else whole[w] for w, c in zip(new, cores)]
        # Bare words that have only been seen with punctuation are worth knowing too.
        extra = list(set(missing).difference(new))
        new, packed = new + extra, packed + [found[c] for c in extra]
        self.words = pa.concat_arrays([self.words, pa.array(new, pa.string())])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(packed), dtype="<u4")])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, packed), np.int64, len(packed)) // 4])
        self.opens = np.concatenate([self.opens, np.array([not w or w[0].isspace() for w in new], dtype=bool)])
        self.closes = np.concatenate([self.closes, np.array([not w or w[-1].isspace() for w in new], dtype=bool)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has; null counts as empty."""
        if not len(texts):
            return np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        starts, ends = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
        coded = split.flatten().dictionary_encode()
        if self.words.nbytes > MOST_KNOWN_BYTES:
            self._forget()
        place = places_of(coded.dictionary, self.words)
        new = place < 0
        if new.any():
            place[new] = len(self.words) + np.arange(np.count_nonzero(new))
            self._learn(coded.dictionary.filter(pa.array(new)).to_pylist())
        codes = place[coded.indices.to_numpy()]

        # A space between white space, or between white space and the end, begins no pre-token.
        unsafe = np.flatnonzero(self.closes[codes[:-1]] & self.opens[codes[1:]])
        odd = np.searchsorted(ends, unsafe, side="right")
        odd = np.unique(odd[odd == np.searchsorted(ends, unsafe + 1, side="right")])

        # First words have no space before them; odd texts are one entry each, with nothing for their words.
        first = self.words.take(pa.array(codes[starts])).dictionary_encode()
        added = self.encode_any(first.dictionary.to_pylist())
        codes[starts] = len(self.words) + first.indices.to_numpy()
        for i in odd.tolist():
            codes[starts[i] : ends[i]] = len(self.words) + len(added)
            codes[starts[i]] += 1
            added += [b"", b"".join(self.encode_any(_SAFE_CUT.split(texts[i].as_py())))]

        sizes = np.concatenate([self.sizes, np.fromiter(map(len, added), np.int64, len(added)) // 4])
        ids = np.concatenate([self.ids, np.frombuffer(b"".join(added), dtype="<u4")])
        counts = sizes[codes]
        stops = np.cumsum(counts)
        # The place of each id: where its word's ids begin, and how far it is into them.
        source = np.repeat(((np.cumsum(sizes) - sizes)[codes] - stops + counts).astype(np.int32), counts)
        source += np.arange(len(source), dtype=np.int32)
        total = np.concatenate([[0], stops])
        return ids[source], total[ends] - total[starts]


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list of 32-bit ids for every text."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))
