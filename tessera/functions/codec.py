"""Byte-level expressions: payload shifts, fingerprints, readable escapes.

All are native expressions.  A byte shift is a character translation: the
bytes are viewed as ISO-8859-1 text (one character per byte, U+0000 to U+00FF),
translated through a 256-entry table built from the shift, and encoded back.
``translate`` deletes characters mapped to U+0000, so the byte that must become
0x00 is first mapped to a placeholder outside that range and then replaced.

The payload shift is obfuscation: it is keyless and protects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN1 = "ISO-8859-1"
_NUL_STANDIN = "Ā"
_ALL_BYTES = "".join(chr(i) for i in range(256))


def _shift_table(k: int) -> str:
    out = []
    for i in range(256):
        j = (i + k) % 256
        out.append(_NUL_STANDIN if j == 0 else chr(j))
    return "".join(out)


def shift_bytes(b: Column, k: int) -> Column:
    """Add ``k`` to every byte of binary ``b`` modulo 256; null stays null."""
    k %= 256
    if k == 0:
        return b
    text = F.decode(b, _LATIN1)
    shifted = F.replace(F.translate(text, _ALL_BYTES, _shift_table(k)), F.lit(_NUL_STANDIN), F.lit("\u0000"))
    return F.encode(shifted, _LATIN1)


def obfuscate_text(c: Column, shift: int = 3, charset: str = "UTF-8") -> Column:
    """Encode text in ``charset`` and add ``shift`` to every byte (binary result)."""
    return shift_bytes(F.encode(c, charset), shift)


def restore_bytes(b: Column, shift: int = 3) -> Column:
    """Undo :func:`obfuscate_text` at the byte level."""
    return shift_bytes(b, -shift)


def utf8_text(b: Column) -> Column:
    """Decode binary as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def md5_hex_upper(c: Column) -> Column:
    """MD5 of the UTF-8 bytes of ``c`` as 32 upper-case hex digits."""
    return F.upper(F.md5(F.encode(c, "UTF-8")))


# Bytes written unescaped by :func:`escape_binary`: printable ASCII except backslash.
_PRINTABLE = r"[\x20-\x5B\x5D-\x7E]"


def escape_binary(b: Column) -> Column:
    """Readable form of binary: printable ASCII other than a backslash stays,
    every other byte becomes ``\\xHH`` with upper-case hex digits."""
    text = F.decode(b, _LATIN1)
    chars = F.split(text, "", -1)
    rendered = F.transform(
        chars,
        lambda ch: F.when(ch.rlike(_PRINTABLE), ch).otherwise(
            F.concat(F.lit("\\x"), F.lpad(F.hex(F.ascii(ch)), 2, "0"))
        ),
    )
    # Keys made only of printable bytes (the usual case) skip the per-byte array.
    return (
        F.when(b.isNull(), F.lit(None))
        .when(text.rlike(r"\A[\x20-\x5B\x5D-\x7E]*\z"), text)
        .otherwise(F.array_join(rendered, ""))
    )
