"""Text and bytes: the string codec of keys and values, and the consumer's printed line.

All of these are built-in column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Decoder = Callable[[Column], Column]

# The consumer prints each record with this template: key, value, then the offset in decimal.
LINE_TEMPLATE = "Received message: (%s, %s) at offset %d"


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text as UTF-8. Each invalid byte sequence becomes U+FFFD; null stays null, empty
    stays empty; no normalisation, trimming or case folding."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def encode_utf8(c: Column | str) -> Column:
    """Text to its UTF-8 bytes; null stays null and empty text gives empty bytes."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("binary")


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null and empty count as valid)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.is_valid_utf8(c.cast("string")), F.lit(True))


def byte_length(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.octet_length(c).cast("long")


def printed_line(key: Column, value: Column, offset: Column) -> Column:
    """The consumer's line for one record; a null key or value prints as ``null``."""
    return F.format_string(LINE_TEMPLATE, key, value, offset)
