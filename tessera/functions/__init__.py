"""Column expressions shared by batch and streaming jobs."""

from tessera.functions.codec import escape_binary, md5_hex_upper, obfuscate_text, restore_bytes, shift_bytes, utf8_text
from tessera.functions.fields import field, leading_field, second_field, split_dropping_trailing
from tessera.functions.masks import mask_digits, unmask_digits
from tessera.functions.rowkeys import KeySpec
from tessera.functions.times import millis_to_time, time_reformat, time_to_millis
from tessera.functions.tokens import MODES, tokens

__all__ = [
    "KeySpec",
    "MODES",
    "escape_binary",
    "field",
    "leading_field",
    "mask_digits",
    "md5_hex_upper",
    "millis_to_time",
    "obfuscate_text",
    "restore_bytes",
    "second_field",
    "shift_bytes",
    "split_dropping_trailing",
    "time_reformat",
    "time_to_millis",
    "tokens",
    "unmask_digits",
    "utf8_text",
]
