"""Time conversions that pass unreadable values through unchanged.

Parsing is strict: the whole value must match the pattern with padded fields
and a real calendar date.  The time zone is explicit and does not depend on the
session: the zone id is appended to the value and read by the ``VV`` pattern
letter, and formatting names the zone to the writer.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


# Timestamps count microseconds in 64 bits.
MOST_MILLIS = (1 << 63) // 1000 - 1


def _year_shape(fmt: str) -> str:
    """A pattern that a text in ``fmt`` matches if its year, where written ``yyyy``, has four digits and no sign.

    The parser itself takes longer and signed years.
    """
    shape = ""
    for part in re.finditer(r"'(?:[^']|'')*'|([A-Za-z])\1*|[^A-Za-z']", fmt):
        letters = part[1]
        shape += "[0-9]{4}" if part[0] == "yyyy" else ".+" if letters or part[0][0] == "'" else re.escape(part[0])
    return rf"(?s)\A{shape}\z"


def parse_instant(c: Column, fmt: str, tz: str = "UTC") -> Column:
    """Timestamp of ``c`` read strictly with ``fmt`` in zone ``tz``; null if it doesn't read."""
    shaped = F.when(c.rlike(_year_shape(fmt)), c)
    return F.try_to_timestamp(F.concat(shaped, F.lit(" " + tz)), F.lit(fmt + " VV"))


def format_instant(ts: Column, fmt: str, tz: str = "UTC") -> Column:
    """Text of timestamp ``ts`` as the wall clock of zone ``tz`` in ``fmt``."""
    # The JSON writer takes a zone of its own; date_format would go through the session's.
    written = F.to_json(F.struct(ts.alias("t")), {"timestampFormat": fmt, "timeZone": tz})
    return F.get_json_object(written, "$.t")


def time_to_millis(c: Column, fmt: str, tz: str = "UTC") -> Column:
    """Epoch milliseconds of ``c`` as decimal text, or ``c`` unchanged."""
    return F.coalesce(F.unix_millis(parse_instant(c, fmt, tz)).cast("string"), c)


def millis_to_time(c: Column, fmt: str, tz: str = "UTC") -> Column:
    """``c`` read as a decimal count of epoch milliseconds and formatted with
    ``fmt``; a value that is not a decimal integer, or is beyond the range of
    timestamps, passes through unchanged."""
    text = c.cast("string")
    is_integer = text.rlike(r"\A[+-]?[0-9]+\z")
    millis = F.when(is_integer, text.try_cast("long"))
    millis = F.when(millis.between(-MOST_MILLIS, MOST_MILLIS), millis)
    return F.coalesce(format_instant(F.timestamp_millis(millis), fmt, tz), text)


def time_reformat(c: Column, src_fmt: str, dst_fmt: str, tz: str = "UTC") -> Column:
    """``c`` rewritten from ``src_fmt`` to ``dst_fmt``, or unchanged if it doesn't read."""
    return F.coalesce(format_instant(parse_instant(c, src_fmt, tz), dst_fmt, tz), c)
