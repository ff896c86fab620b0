"""UTF-8 codecs for message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(data: Column) -> Column:
    """Bytes to text; each ill-formed byte sequence becomes U+FFFD.

    Null stays null and empty bytes give an empty string.
    """
    return F.make_valid_utf8(data.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Text to its UTF-8 bytes; null stays null."""
    return text.cast("binary")
