"""Composite row keys for delimited records.

A key spec names the record fields that make up the key, in key order, and one
strategy per key position.  The key is each part followed by the key separator,
then the MD5 of the whole record as 32 upper-case hex digits:
``part0|part1|...|MD5``.

Key fields are 0-based field indexes or ``ts``, the job's ingest clock in epoch
milliseconds (one value per job, so reruns and resent records map to the same
key).  Strategies, matched without regard to case:

``""`` or ``o``         digit mask (:mod:`tessera.functions.masks`)
``r``                   reverse by code point (spreads sequential keys)
``ls|FORMAT``           formatted time to epoch milliseconds
``sl|FORMAT``           epoch milliseconds to formatted time
``ss|SOURCE|TARGET``    formatted time to another format
(no entry)              the part is used unchanged

Time strategies pass unreadable values through.  A spec is validated once on
the driver, before any data is read; unknown strategies are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions import masks, times
from tessera.functions.codec import md5_hex_upper
from tessera.functions.fields import split_dropping_trailing


def _split_list(text: str, sep: str = ",") -> list[str]:
    """Split like line-oriented tools do: trailing empty entries vanish."""
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@dataclass(frozen=True)
class Strategy:
    kind: str  # "keep", "mask", "reverse", "to_millis", "from_millis", "reformat"
    formats: tuple[str, ...] = ()

    @staticmethod
    def parse(text: str | None) -> "Strategy":
        if text is None:
            return Strategy("keep")
        head, *rest = text.split("|")
        name = head.strip().lower()
        if name in ("", "o") and not rest:
            return Strategy("mask")
        if name == "r" and not rest:
            return Strategy("reverse")
        if name == "ls" and len(rest) == 1 and rest[0]:
            return Strategy("to_millis", (rest[0],))
        if name == "sl" and len(rest) == 1 and rest[0]:
            return Strategy("from_millis", (rest[0],))
        if name == "ss" and len(rest) == 2 and all(rest):
            return Strategy("reformat", (rest[0], rest[1]))
        raise ValueError(f"unknown or malformed key strategy {text!r}")

    def apply(self, part: Column, tz: str) -> Column:
        if self.kind == "keep":
            return part
        if self.kind == "mask":
            return masks.mask_digits(part)
        if self.kind == "reverse":
            return F.reverse(part)
        if self.kind == "to_millis":
            return times.time_to_millis(part, self.formats[0], tz)
        if self.kind == "from_millis":
            return times.millis_to_time(part, self.formats[0], tz)
        return times.time_reformat(part, self.formats[0], self.formats[1], tz)


@dataclass(frozen=True)
class KeySpec:
    """A validated row-key specification."""

    fields: tuple[int | str, ...]
    strategies: tuple[Strategy, ...] = field(default_factory=tuple)
    field_separator: str = "\t"
    key_separator: str = "|"
    separator_is_regex: bool = False
    tz: str = "UTC"

    @staticmethod
    def parse(
        indexes: str | list,
        strategies: str | list | None = None,
        field_separator: str = "\t",
        key_separator: str = "|",
        separator_is_regex: bool = False,
        tz: str = "UTC",
    ) -> "KeySpec":
        raw_fields = _split_list(indexes) if isinstance(indexes, str) else list(indexes)
        if not raw_fields:
            raise ValueError("a row key needs at least one field")
        parsed: list[int | str] = []
        for f in raw_fields:
            text = str(f).strip()
            if text.lower() == "ts":
                parsed.append("ts")
            elif text.isdigit():
                parsed.append(int(text))
            else:
                raise ValueError(f"key field {f!r} is neither a field index nor ts")
        if strategies is None:
            raw_strats: list[str] = []
        elif isinstance(strategies, str):
            raw_strats = _split_list(strategies)
        else:
            raw_strats = list(strategies)
        if len(raw_strats) > len(parsed):
            raise ValueError("more key strategies than key fields")
        strats = tuple(Strategy.parse(s) for s in raw_strats)
        if not field_separator:
            raise ValueError("the field separator must not be empty")
        return KeySpec(tuple(parsed), strats, field_separator, key_separator, separator_is_regex, tz)

    @property
    def required_fields(self) -> int:
        """Number of fields a record needs for every key field to exist."""
        idx = [f for f in self.fields if isinstance(f, int)]
        return max(idx) + 1 if idx else 0

    def strategy_at(self, position: int) -> Strategy:
        return self.strategies[position] if position < len(self.strategies) else Strategy("keep")

    def fields_of(self, line: Column) -> Column:
        return split_dropping_trailing(line, self.field_separator, self.separator_is_regex)

    def is_bad(self, fields: Column) -> Column:
        """True for a record that lacks a key field (also one with no field at all)."""
        return F.size(fields) < F.lit(max(self.required_fields, 1))

    def key(self, line: Column, fields: Column, ingest_ms: int) -> Column:
        """The composite key as text; null for a bad record."""
        pieces: list[Column] = []
        for pos, f in enumerate(self.fields):
            part = F.lit(str(ingest_ms)) if f == "ts" else F.get(fields, f)
            pieces.append(self.strategy_at(pos).apply(part, self.tz))
            pieces.append(F.lit(self.key_separator))
        pieces.append(md5_hex_upper(line))
        return F.when(~self.is_bad(fields), F.concat(*pieces))
