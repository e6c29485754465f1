"""SimHash near-duplicate documents, found through deletion-variant signatures.

Fingerprints within ``MAX_BITS`` differing bits are linked. Cutting the 64 bits
into three segments leaves one segment with at most one differing bit, so two
linked fingerprints agree on some segment once a single bit of it is wiped out.
Every fingerprint is indexed under all 64 such one-wildcard variants, equal
variants meet in one bucket, and each pair in a bucket is verified on the full
64 bits. Buckets hand back a spanning forest of their links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Buckets above this many fingerprints are compared as pairs of blocks, in different tasks.
BLOCK = 4096
CHUNK = 1 << 16
#: Tells rows apart that share a doc_id; rows that repeat exactly share it too.
ROW = "xxhash64(doc_id, text)"


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a whole text; 0 if it has no word."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        pieces = zip(starts[i:i + CHUNK].tolist(), ends[i:i + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pieces], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, row, fp`` for every row of ``docs``: a hash of id and text, and the fingerprint's bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(fps.view(np.int64))], ["doc_id", "row", "fp"])

    return docs.select("doc_id", F.expr(ROW).alias("row"), "text").mapInArrow(run, "doc_id long, row long, fp long")


def _segment(i: int) -> Column:
    start, width = SEGMENTS[i]
    return F.shiftrightunsigned("fp", start).bitwiseAND((1 << width) - 1)


def _wildcards(i: int, value: Column) -> Column:
    """Keys of a segment value with each of its bits wiped out in turn; the bit's number is part of the key."""
    start, width = SEGMENTS[i]
    return F.array(*(
        value.bitwiseAND(((1 << width) - 1) ^ (1 << bit)).bitwiseOR(F.lit((start + bit) << 22)) for bit in range(width)
    ))


def links(fps: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect the same distinct ``fp`` values as all pairs within ``max_bits`` do.

    A bucket that may hold more than ``block`` fingerprints is dealt out as
    pairs of blocks under sub-keys, so no task compares a whole large bucket.
    """
    if max_bits > 2 * len(SEGMENTS) - 1:
        raise ValueError(f"max_bits is at most {2 * len(SEGMENTS) - 1}")
    keys = F.concat(*(_wildcards(i, _segment(i)) for i in range(len(SEGMENTS))))
    indexed = fps.select("fp", F.explode(keys).alias("key"))
    values = F.array(*(F.struct(F.lit(i).alias("i"), _segment(i).alias("value")) for i in range(len(SEGMENTS))))
    sizes = fps.select(F.explode(values).alias("s")).groupBy("s.i", "s.value").count().where(F.col("count") > block // 2)
    wide = F.when(F.col("i") == 0, _wildcards(0, F.col("value"))).when(F.col("i") == 1, _wildcards(1, F.col("value"))) \
        .otherwise(_wildcards(2, F.col("value")))
    hot = sizes.select(F.explode(wide).alias("key"), "count").groupBy("key") \
        .agg(F.ceil((F.sum("count") + block // 2) / (block // 2)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    subs = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own)))
    dealt = indexed.join(hot, "key", "left").select("key", F.explode(subs).alias("sub"), "fp")
    grouped = dealt.repartition("key", "sub").sortWithinPartitions("key", "sub")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, starts in _whole_groups(batches):
            a, b = _forest(members, starts, max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return grouped.mapInArrow(run, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of complete (key, sub) groups from sorted batches: their fingerprints and each group's start."""
    rest = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        cols = [np.concatenate((r, batch.column(c).to_numpy(zero_copy_only=False))) for r, c in zip(rest, ("key", "sub", "fp"))]
        change = np.flatnonzero((np.diff(cols[0]) != 0) | (np.diff(cols[1]) != 0)) + 1
        if len(change):
            last = change[-1]
            yield cols[2][:last].view(np.uint64), np.concatenate(([0], change[:-1]))
            cols = [c[last:] for c in cols]
        rest = cols
    if len(rest[0]):
        yield np.ascontiguousarray(rest[2]).view(np.uint64), np.zeros(1, np.int64)


def _forest(fps: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the groups: every close pair of small groups, a spanning forest of larger ones."""
    sizes = np.diff(np.append(starts, len(fps)))
    left, right = [], []
    small = np.repeat(np.where(sizes <= 16, np.arange(len(sizes)), -1 - np.arange(len(sizes))), sizes)
    for shift in range(1, min(16, int(sizes.max()))):
        near = (small[shift:] == small[:-shift]) & (small[shift:] >= 0)
        at = np.flatnonzero(near)
        at = at[np.bitwise_count(fps[at] ^ fps[at + shift]) <= max_bits]
        left.append(fps[at])
        right.append(fps[at + shift])
    for g in np.flatnonzero(sizes > 16):
        a, b = _spanning(fps[starts[g]:starts[g] + sizes[g]], max_bits)
        left.append(a)
        right.append(b)
    a, b = np.concatenate(left or [fps[:0]]), np.concatenate(right or [fps[:0]])
    pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), 1), axis=0) if len(a) else np.zeros((0, 2), np.uint64)
    return np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1])


def _spanning(group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Breadth-first trees over one group; each member is compared with the rest once."""
    todo, a, b = group, [], []
    while len(todo) > 1:
        frontier, todo = todo[:1], todo[1:]
        while len(frontier) and len(todo):
            here, frontier = frontier[0], frontier[1:]
            near = np.bitwise_count(todo ^ here) <= max_bits
            if near.any():
                found, todo = todo[near], todo[~near]
                a.append(np.full(len(found), here))
                b.append(found)
                frontier = np.concatenate((frontier, found))
    return np.concatenate(a or [group[:0]]), np.concatenate(b or [group[:0]])


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, row, fp, group, component_id`` for every row; ``group`` is one fingerprint of the group."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    joined = connected_components(links(distinct.select("fp"), max_bits))
    named = distinct.join(joined, F.col("fp") == F.col("node"), "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "group").select("fp", "group", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case hex
    digits), ``component_id`` (smallest doc_id reachable, itself included).
    Texts without a word (null, empty, blank) have fingerprint zero and link like
    any other. Repeated rows stay and share their component. A null doc_id
    belongs to its group but never names one, so a group of only null ids has a
    null component_id. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The row with the smallest doc_id stays; of several, the one whose text hashes
    lowest. A row without a doc_id stays only if its whole group has none.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    chosen = _grouped(docs, shingle_words, max_bits).groupBy("group").agg(F.min(order).alias("first")).select("first.row")
    whole = docs.select(F.expr(ROW).alias("row"), F.struct("*").alias("document"))
    return whole.join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
