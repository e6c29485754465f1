"""Key-to-partition routing as the two common log producers do it.

* CRC-32 (IEEE) of the key bytes, unsigned, modulo the partition count.
* Murmur2 as the standard log client's default partitioner computes it: the
  32-bit MurmurHash2 of the key bytes with seed 0x9747b28c, masked to a
  non-negative int, modulo the partition count.

Both are column expressions. Murmur2 runs on unsigned 32-bit values held in
64-bit longs: a product of two such values with the multiplier stays below
2^63, and masking with 0xffffffff after each step reproduces 32-bit overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import let as _let

# MurmurHash2 constants used by the log client's default partitioner.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
MURMUR2_R = 24
MASK32 = 0xFFFFFFFF


def crc32_partition(key: Column, n: Column) -> Column:
    """Unsigned CRC-32 of the key bytes modulo ``n``."""
    return F.pmod(F.crc32(key), n.cast("bigint")).cast("int")


def _mul(x: Column) -> Column:
    return (x * F.lit(MURMUR2_M)).bitwiseAND(F.lit(MASK32))


def _key_bytes(key: Column) -> Column:
    """The key as an array of unsigned byte values (longs)."""
    n = F.octet_length(key)
    hexed = F.hex(key)
    idx = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        idx, lambda i: F.conv(F.substring(hexed, 2 * i - 1, 2), 16, 10).cast("bigint")
    )


def murmur2(key: Column) -> Column:
    """32-bit Murmur2 of the key bytes (seed 0x9747b28c) as an unsigned value in a long."""

    def body(b: Column) -> Column:
        n = F.size(b)
        blocks = F.floor(n / 4).cast("int")
        block_idx = F.when(blocks > 0, F.sequence(F.lit(0), blocks - 1)).otherwise(
            F.array().cast("array<int>")
        )
        words = F.transform(
            block_idx,
            lambda i: b[4 * i]
            .bitwiseOR(F.shiftleft(b[4 * i + 1], 8))
            .bitwiseOR(F.shiftleft(b[4 * i + 2], 16))
            .bitwiseOR(F.shiftleft(b[4 * i + 3], 24)),
        )
        mixed = F.transform(
            F.transform(words, _mul),
            lambda k: _mul(k.bitwiseXOR(F.shiftright(k, MURMUR2_R))),
        )
        start = F.lit(MURMUR2_SEED).bitwiseXOR(n.cast("bigint"))
        h = F.aggregate(mixed, start, lambda acc, k: _mul(acc).bitwiseXOR(k))
        base = blocks * 4
        rem = n - base
        tail = (
            F.when(rem >= 3, F.shiftleft(b[base + 2], 16)).otherwise(F.lit(0).cast("bigint"))
            .bitwiseXOR(F.when(rem >= 2, F.shiftleft(b[base + 1], 8)).otherwise(F.lit(0).cast("bigint")))
            .bitwiseXOR(F.when(rem >= 1, b[base]).otherwise(F.lit(0).cast("bigint")))
        )
        h = F.when(rem >= 1, _mul(h.bitwiseXOR(tail))).otherwise(h)
        h = _let(h, lambda x: _mul(x.bitwiseXOR(F.shiftright(x, 13))))
        return _let(h, lambda x: x.bitwiseXOR(F.shiftright(x, 15)))

    return _let(_key_bytes(key), body)


def murmur2_partition(key: Column, n: Column) -> Column:
    """(Murmur2 AND 0x7fffffff) modulo ``n``, the default partitioner's choice for keyed records."""
    return F.pmod(murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)), n.cast("bigint")).cast("int")
