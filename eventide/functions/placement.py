"""Partitions as message-topic producers choose them for keyed records.

Producers take the 32-bit MurmurHash2 of a key's bytes, clear its top bit and
divide by the number of partitions; the remainder is the partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 0x9747B28C
# Constants of 32-bit MurmurHash2. A 32-bit number times the multiplier fits BIGINT.
MULTIPLIER, SHIFT = 0x5BD1E995, 24

_WORD = 0xFFFFFFFF


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _times(value: Column) -> Column:
    """Product with the multiplier, cut to 32 bits."""
    return (value * _long(MULTIPLIER)).bitwiseAND(_long(_WORD))


def _fold(value: Column, bits: int) -> Column:
    return _once(value, lambda v: v.bitwiseXOR(F.shiftrightunsigned(v, bits)))


def _word_at(data: Column, index: Column) -> Column:
    """Four bytes of ``data`` as an unsigned little-endian number."""
    big = F.conv(F.hex(F.substring(data, index * 4 + 1, F.lit(4))), 16, 10).cast("bigint")

    def turned(word: Column) -> Column:
        parts = [F.shiftleft(F.shiftright(word, 8 * i).bitwiseAND(_long(0xFF)), 24 - 8 * i) for i in range(4)]
        return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2]).bitwiseOR(parts[3])

    return _once(big, turned)


def murmur2(key: Column) -> Column:
    """Unsigned 32-bit MurmurHash2 of the bytes of ``key`` as BIGINT; null stays null."""
    data = key.cast("binary")
    size = F.octet_length(data)
    # Zero bytes fill the last word; they leave its value as the rest bytes alone give it.
    padded = F.concat(data, F.lit(bytes(3)))
    whole = F.floor(size / 4).cast("int")

    def mix(hashed: Column, index: Column) -> Column:
        return _times(hashed).bitwiseXOR(_times(_fold(_times(_word_at(padded, index)), SHIFT)))

    start = _long(SEED).bitwiseXOR(size.cast("bigint"))
    words = F.when(whole > 0, F.sequence(F.lit(0), whole - 1)).otherwise(F.array().cast("array<int>"))
    hashed = F.aggregate(words, start, mix, lambda h: F.when(size % 4 > 0, _times(h.bitwiseXOR(_word_at(padded, whole)))).otherwise(h))
    return F.when(key.isNotNull(), _fold(_times(_fold(hashed, 13)), 15))


def key_partition(key: Column, count: Column) -> Column:
    """Partition of a record with ``key`` among ``count`` ones; null without a key or a partition."""
    return F.when(count > 0, murmur2(key).bitwiseAND(_long(0x7FFFFFFF)) % count).cast("int")
