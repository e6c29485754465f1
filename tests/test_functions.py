"""Column functions against plain-Python versions and hand-worked cases."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F
from ledgerline.functions.hashing import crc32_partition, murmur2, murmur2_partition
from ledgerline.functions.text import decode_utf8


def py_murmur2(data: bytes) -> int:
    """Straightforward MurmurHash2 (seed 0x9747b28c) over bytes, as an unsigned 32-bit value."""
    m, h = 0x5BD1E995, (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    for i in range(len(data) // 4):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    rem, base = len(data) % 4, len(data) & ~3
    if rem >= 3:
        h ^= data[base + 2] << 16
    if rem >= 2:
        h ^= data[base + 1] << 8
    if rem >= 1:
        h ^= data[base]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    return h ^ (h >> 15)


def test_hashes_match_plain_python(spark):
    rng = random.Random(7)
    keys = [b"", b"a", b"ab", b"abc", b"abcd", b"\xff\x00\x80"]
    keys += [bytes(rng.randrange(256) for _ in range(rng.randrange(0, 64))) for _ in range(200)]
    df = spark.createDataFrame([(k,) for k in keys], "k binary")
    rows = df.select("k", murmur2(F.col("k")).alias("m"),
                     crc32_partition(F.col("k"), F.lit(7)).alias("c")).collect()
    for r in rows:
        assert r.m == py_murmur2(bytes(r.k))
        assert r.c == zlib.crc32(bytes(r.k)) % 7


def test_demo_device_routing(spark):
    # The five demo devices on six partitions, as the two producers route them.
    df = spark.createDataFrame([(f"device-{i}".encode(),) for i in range(1, 6)], "k binary")
    rows = df.select(crc32_partition(F.col("k"), F.lit(6)).alias("c"),
                     murmur2_partition(F.col("k"), F.lit(6)).alias("m")).collect()
    assert [r.c for r in rows] == [1, 5, 5, 2, 4]
    assert [r.m for r in rows] == [4, 4, 4, 0, 2]


def test_utf8_repair_matches_python(spark):
    samples = [b"ok", b"a\xffb", b"\xe2\x82", b"\xe2\x82x", b"\xf0\x9f\x98", b"\xc0\xaf",
               b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"", None, "straße ✓".encode()]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    got = [r.t for r in df.select(decode_utf8(F.col("v")).alias("t")).collect()]
    assert got == [None if s is None else s.decode("utf-8", errors="replace") for s in samples]


# Payloads made up for the test, with the rewrite each one must give.
REWRITES = [
    ('{"device_id":"device-5","value":"hello_5"}', '{"device_id":"device-5","value":"HELLO_5"}'),
    (None, "[null]"),
    ("", "processed:"),
    ("hello", "processed:HELLO"),
    (" hi ", "processed: HI "),
    ('[1,"a"]', 'processed:[1,"A"]'),
    ("{}", "processed:{}"),
    ('{"value":null}', 'processed:{"VALUE":NULL}'),
    ('{"value":"null"}', '{"value":"NULL"}'),
    ('{"Value":"a"}', 'processed:{"VALUE":"A"}'),
    ('{"value":"a",', 'processed:{"VALUE":"A",'),
    ('\t{"value": "a"}\n', '{"value":"A"}'),
    ('{"value":"{x"}', '{"value":"{X"}'),
    ('{"value":"straße"}', '{"value":"STRASSE"}'),
    ('{"value":7}', '{"value":"7"}'),
    ('{"value":1.50}', '{"value":"1.5"}'),
    ('{"value":1e3}', '{"value":"1000.0"}'),
    ('{"value":true}', '{"value":"TRUE"}'),
    ('{"value":{"a":1}}', '{"value":""}'),
    ('{"value":[1]}', '{"value":""}'),
    ('{"value":"a","k":1,"value":"b"}', '{"value":"B","k":1}'),
    ('{"value":"a"} x', '{"value":"A"}'),
    ("{'value':'a'}", "processed:{'VALUE':'A'}"),
    ('{"value":NaN}', 'processed:{"VALUE":NAN}'),
    ('{"z":1.0,"value":"a","b":{"y": 1.50,"x":[1,"2"]},"n":null,"s":"q\\"1"}',
     '{"z":1.0,"value":"A","b":{"y":1.5,"x":[1,"2"]},"n":null,"s":"q\\"1"}'),
]
