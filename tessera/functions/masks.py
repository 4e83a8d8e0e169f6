"""Fixed digit substitution for identifier columns.

Every ASCII digit is replaced through a fixed permutation; every other
character becomes U+0000, and a value that is empty or made only of characters
up to U+0020 becomes empty.  This is obfuscation, not protection: the mapping
is public and non-digits cannot be recovered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "0123456789"
# The substitution applied by mask_digits: digit d becomes MASK_MAP[d].
MASK_MAP = "8374012596"
# Its inverse, applied by unmask_digits.
UNMASK_MAP = "4561379208"

_BLANK = r"\A[\x00-\x20]*\z"


def substitute_digits(c: Column, mapping: str) -> Column:
    """Map ASCII digits through ``mapping``; other characters become NUL."""
    if sorted(mapping) != list(DIGITS):
        raise ValueError("a digit mapping must be a permutation of 0-9")
    nul_for_others = F.regexp_replace(c, F.lit("[^0-9]"), F.lit("\u0000"))
    return F.when(c.rlike(_BLANK), F.lit("")).otherwise(F.translate(nul_for_others, DIGITS, mapping))


def mask_digits(c: Column) -> Column:
    return substitute_digits(c, MASK_MAP)


def unmask_digits(c: Column) -> Column:
    return substitute_digits(c, UNMASK_MAP)
