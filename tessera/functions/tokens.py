"""Tokenisers as native column expressions (no Python per row).

Three modes are offered because text jobs disagree on what a word is:

``whitespace``
    Maximal runs of characters other than space, tab, line feed, carriage
    return and form feed.  Vertical tab and Unicode spaces are word characters.
``space``
    Split at every single space.  Leading and inner empty tokens are kept,
    trailing ones dropped, so an empty line gives one empty token and a line of
    only spaces gives none.
``space_nonempty``
    Split at every single space and drop all empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.fields import split_dropping_trailing

MODES = ("whitespace", "space", "space_nonempty")

# The five separator characters of the whitespace mode: space, tab, LF, CR, FF.
WHITESPACE_SEPARATORS = " \t\n\r\f"
_WORD_RUN = r"[^ \t\n\r\f]+"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c: Column | str) -> Column:
    """Array of maximal runs of non-separator characters."""
    return F.regexp_extract_all(_as_col(c), F.lit(_WORD_RUN), 0)


def space_tokens(c: Column | str) -> Column:
    """Array of tokens split at each space, trailing empty tokens dropped."""
    return split_dropping_trailing(_as_col(c), " ")


def space_nonempty_tokens(c: Column | str) -> Column:
    """Array of non-empty tokens split at each space."""
    return F.array_remove(F.split(_as_col(c), " ", -1), "")


def tokens(c: Column | str, mode: str = "whitespace") -> Column:
    """Token array of ``c`` in one of :data:`MODES`."""
    if mode == "whitespace":
        return whitespace_tokens(c)
    if mode == "space":
        return space_tokens(c)
    if mode == "space_nonempty":
        return space_nonempty_tokens(c)
    raise ValueError(f"unknown tokenising mode {mode!r}; expected one of {MODES}")
