"""Field splitting for delimited records.

Records are split the way line-oriented import tools split them: at every
separator, keeping leading and inner empty fields but dropping trailing empty
ones.  An empty record has one empty field; a record made only of separators
has none.  The separator is literal unless ``regex=True``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters with a meaning in Java regular expressions.
_REGEX_META = ".$|()[]{}^?*+\\"


def _pattern(sep: str, regex: bool) -> str:
    if regex:
        return sep
    if not sep:
        raise ValueError("the field separator must not be empty")
    if len(sep) == 1 and sep not in _REGEX_META:
        return sep
    return _quote(sep)


def _quote(sep: str) -> str:
    # Java regex quoting; "\E" inside the separator is split out of the quote.
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_dropping_trailing(c: Column, sep: str, regex: bool = False) -> Column:
    """Array of fields of ``c`` split at ``sep`` with trailing empty fields dropped.

    The time is linear in the length of ``c``, however many separators it holds.
    """
    if len(sep) == 1 and not regex:
        stripped = F.rtrim(c, F.lit(sep))
        fields = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, _pattern(sep, regex), -1))
    else:
        every = F.split(c, _pattern(sep, regex), -1)
        last = F.array_max(F.transform(every, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
        fields = F.slice(every, 1, last)
    return F.when(c.isNull(), F.lit(None)).when(c == "", F.array(F.lit(""))).otherwise(fields)


def field(fields: Column, index: int) -> Column:
    """0-based field of a field array; null when the record is shorter."""
    return F.get(fields, index)


def leading_field(c: Column, sep: str = "\t") -> Column:
    """Text before the first separator, or the whole value when there is none."""
    return F.substring_index(c, sep, 1)


def second_field(c: Column, sep: str = "\t") -> Column:
    """Text between the first and second separator (or after the first when
    there is only one); null when the value holds no separator."""
    rest = F.substring(c, F.instr(c, sep) + F.lit(len(sep)), F.lit(1 << 30))
    return F.when(F.instr(c, sep) > 0, F.substring_index(rest, sep, 1))
