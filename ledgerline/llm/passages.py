"""Passages that repeat across documents, found through compact windows.

A text is a string of five-word shingles. Under a random hash, the shingle with
the smallest value in a stretch is also the smallest in every stretch around it
that holds no smaller one: that range, a subtree of the Cartesian tree over the
hashes, is a compact window and stands for all its sub-passages at once. Near
copies of a passage agree on the smallest shingle about as often as they share
shingles, so a few hashes find nearly all of them. Windows with the same
smallest shingle are joined where enough of both overlaps. Windows that read the
same are copies, and only the lowest document among them meets the other texts:
all of them, if they are few. Where many different texts share a shingle, their
windows are compared with each other, and each meets the texts whose passages
reach furthest around its smallest shingle. Hits on one alignment, from all hashes, are joined into
segments, and the shingles of both segments are compared to find the
near-duplicate passages and where they begin and end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

SHINGLE = 5
#: Words of the shortest passage, and its shingles.
PASSAGE = 50
WIDTH = PASSAGE - SHINGLE + 1
SIMILARITY = 0.8
#: Random hashes under which passages are looked for.
HASHES = 5
#: Shingles from the smallest one on that windows must share, so that common phrases don't count: eight words.
BESIDE = 3
#: Shingles by which two overlapping windows may fall short of a passage: a word more or less on one side.
SLACK = 5
#: Different texts with the same key of which all pairs become segments; more are compared by their windows first.
FEW = 8
#: Different texts with one key that a task compares; more are dealt out as pairs of blocks.
BLOCK = 2048
#: Shingles before and after the smallest one that passages around it can reach, and all of them.
REACH = WIDTH - 1
SPREAD = 2 * REACH + 1
#: Shingles that may be missing from a passage's width: the longest gap that passages are joined over.
GAP = 2 * SHINGLE
#: What a shared shingle adds and a missing one takes, so that stretches with SIMILARITY don't fall below zero.
GAIN, LOSS = 1, 8
#: Shingles that texts with a passage in common share at least.
SIMILAR = -(-WIDTH * LOSS // (GAIN + LOSS))
#: Shingles next to the smallest one, half a passage's width, of which a passage may miss so many at most.
MISSING = 7
#: Windows and texts that are compared at once, and pairs of them that are looked at in detail.
ROWS, TEXTS, PAIRS = 64, 1024, 1 << 12
#: Bits by which keys and contents are shorter than 64: 48 tell them apart, and there are many to move.
SPARE = np.uint64(16)
#: Bytes of text handled at a time; longer texts are cut between words, with an overlap.
STRETCH = 1 << 22
OVERLAP = 4 * PASSAGE

_SPACE = re.compile(rb"[\t-\r ]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after it; ASCII white space divides words."""
    inside = np.concatenate(([False], ~((data == 32) | ((data >= 9) & (data <= 13))), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _powers(count: int, base: np.uint64, kept: dict = {}) -> np.ndarray:
    """Powers of ``base``, remembered between calls in a task."""
    if len(kept.get(base, ())) < count:
        kept[base] = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(max(count, STRETCH), base))))
    return kept[base][:count]


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of every word, without regard to the case of ASCII letters."""
    raw = np.frombuffer(data.lower(), np.uint8)
    starts, ends = word_bounds(raw)
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * _powers(len(raw), _BASE))))
    return _mix((sums[ends] - sums[starts]) * _powers(len(raw), _INVERSE)[starts])


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash of the five words from every word on. The last four start no shingle."""
    count = max(0, len(words) - SHINGLE + 1)
    found = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        found = found * _BASE + words[i:i + count]
    return _mix(found)


def stretches(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Shingle hashes of a text in stretches, each with the number of its first word.

    A stretch begins with the last words before it, so no passage is cut in two,
    however few words a stretch holds.
    """
    data, at, number = text.encode("utf-8", "replace"), 0, 0
    words = np.zeros(0, np.uint64)
    while True:
        space = _SPACE.search(data, at + STRETCH)
        end = space.start() if space else len(data)
        words = np.concatenate((words, word_hashes(data[at:end])))
        yield number, shingles(words)
        if end >= len(data):
            return
        passed = max(0, len(words) - OVERLAP)
        words, number, at = words[passed:], number + passed, end


def whole(text: str | None) -> np.ndarray:
    """The low 32 bits of all shingle hashes of a text."""
    parts = [(number, found.astype(np.uint32)) for number, found in stretches(text or "")]
    out = np.zeros(parts[-1][0] + len(parts[-1][1]), np.uint32)
    for number, found in parts:
        out[number:number + len(found)] = found
    return out


def windows(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compact windows of several texts in a row that are at least as wide as a passage.

    ``first`` and ``last`` bound the text around every shingle. Returns the
    place of each window's smallest shingle and how far the window reaches
    before and after it, up to a passage's width at least.
    """
    n = len(hashes)
    low = np.uint64((1 << 24) - 1)
    value = hashes & ~low | np.arange(n, dtype=np.uint64)
    smallest = [value]  # over stretches of 1, 2, 4, ... shingles
    while 2 << (len(smallest) - 1) <= WIDTH:
        half = 1 << (len(smallest) - 1)
        smallest.append(np.minimum(smallest[-1][:-half], smallest[-1][half:]))
    top = 1 << (len(smallest) - 1)
    lowest = np.minimum(smallest[-1][:n - WIDTH + 1], smallest[-1][WIDTH - top:][:n - WIDTH + 1])
    inside = last[:n - WIDTH + 1] >= np.arange(n - WIDTH + 1) + WIDTH - 1
    anchor = np.unique((lowest[inside] & low).astype(np.int64))
    left, right = anchor.copy(), anchor.copy()
    for level in range(len(smallest) - 1, -1, -1):
        size, table = 1 << level, smallest[level]
        step = (left - size >= first[anchor]) & (table[np.maximum(left - size, 0)] > value[anchor])
        left[step] -= size
        step = (right + size <= last[anchor]) & (table[np.minimum(right + 1, len(table) - 1)] > value[anchor])
        right[step] += size
    return anchor, anchor - left, right - anchor


SIGNATURES = "key long, doc long, window long, content long"


def signatures(texts: DataFrame) -> DataFrame:
    """``key, doc, window, content``: each compact window under each hash, keyed with its smallest shingle and the words after it.

    ``window`` holds the shingle's place and, in seven bits each, how far the window reaches before and after it.
    ``content`` is a hash of the shingles that passages around the smallest one can hold.
    """

    def handle(parts: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(part[2]) for part in parts])
        hashes, ends = np.concatenate([part[2] for part in parts]), np.cumsum(sizes)
        first, last = np.repeat(ends - sizes, sizes), np.repeat(ends - 1, sizes)
        owner = np.repeat(np.arange(len(parts)), sizes)
        docs, offsets = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(len(hashes), _BASE))))
        for i in range(HASHES):
            seed = np.uint64(i + 1)
            shift = np.uint64((i + 1) * int(_BASE) % (1 << 64))
            anchor, before, after = windows(_mix(hashes + shift), first, last)
            inside = anchor + BESIDE <= last[anchor]
            anchor, before, after = anchor[inside], before[inside], after[inside]
            key = _mix(_mix(hashes[anchor] + seed) + hashes[anchor + BESIDE]) >> SPARE
            part = owner[anchor]
            place = anchor - first[anchor] + offsets[part]
            start, end = anchor - np.minimum(before, REACH), anchor + np.minimum(after, REACH) + 1
            content = (sums[end] - sums[start]) * _powers(len(hashes), _INVERSE)[start]
            content = _mix(content) >> SPARE
            columns = (key.view(np.int64), docs[part], place << 14 | before << 7 | after, content.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc", "window", "content"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                for number, found in stretches(text.as_py() or ""):
                    if len(found) >= WIDTH:
                        parts.append((doc, number, found))
                        size += len(found)
                    if size >= 1 << 19:
                        yield from handle(parts)
                        parts, size = [], 0
        if parts:
            yield from handle(parts)

    return texts.select("doc", "text").mapInArrow(run, SIGNATURES)


def alignments(found: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc, low, high, other, shift``: segments of a document that may repeat one of a lower document.

    A window that reads the same in a lower document meets the lowest of these,
    so a passage that thousands share gives thousands of rows, not their square.
    The first of each kind meets the lower ones of all other kinds with its key,
    or what :func:`nearest` finds among them if they are many. ``shift`` is how
    many words further on the segment lies than in the other document.
    """
    alike, same = Window.partitionBy("key", "content").orderBy("doc", "window"), Window.partitionBy("key")
    held, own = F.struct("doc", "window"), F.expr("first.doc = doc")
    kinds = found.repartition("key").withColumn("first", F.first(held).over(alike)).withColumn("kinds", F.count_if(own).over(same)) \
        .where(~own | (F.col("kinds") > 1))
    few = F.col("kinds") <= FEW
    others = F.when(~own, F.array("first")).when(few, F.collect_list(F.when(own & few, held)).over(same)).otherwise(F.array(F.lit(None)))
    both = F.expr("least(window >> 7 & 127, other.window >> 7 & 127) + least(window & 127, other.window & 127) + 1")
    place, crowded = F.expr("cast(window >> 14 as int)"), F.col("other").isNull()
    shift = F.when(crowded, F.col("window")).otherwise(place - F.expr("cast(other.window >> 14 as int)"))
    met = kinds.withColumn("others", others).withColumn("other", F.explode("others")) \
        .where(crowded | (F.expr("other.doc < doc") & (both >= WIDTH - SLACK))) \
        .groupBy("doc", F.col("other.doc").alias("other"), F.when(crowded, F.col("key")).alias("key"), shift.alias("shift")) \
        .agg(F.min(place).alias("low"), F.max(place).alias("high"))
    met = stored(met, "alignments")
    many = met.where("key is not null").select("key", "doc", F.col("shift").alias("window"))
    columns = ["doc", "other", "shift", "low", "high"]
    return met.where("key is null").select(columns).union(stored(nearest(many, texts).select(columns), "nearest"))


def surroundings(found: DataFrame, texts: DataFrame) -> DataFrame:
    """``key, doc, places, around``: what each document's windows hold, 16 bits a shingle, and where it reads so.

    The smallest shingle is in the middle; zeros stand for what lies outside the window.
    """
    lists = found.groupBy("doc").agg(F.collect_list(F.struct("key", "window")).alias("windows"))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.maximum(whole(text.as_py()).astype("<u2"), 1).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(values, pa.binary())], ["doc", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, content, windows_ in zip(*(batch.column(c) for c in ("doc", "shingles", "windows"))):
                values = np.frombuffer(content.as_py(), "<u2")
                places = {}
                for key, window in zip(windows_.values.field("key").to_pylist(), windows_.values.field("window").to_pylist()):
                    place, before, after = window >> 14, min(window >> 7 & 127, REACH), min(window & 127, REACH)
                    around = np.zeros(SPREAD, "<u2")
                    around[REACH - before:REACH + after + 1] = values[place - before:place + after + 1]
                    places.setdefault((key, around.tobytes()), []).append(place)
                columns = ([key for key, _ in places], [doc.as_py()] * len(places), list(places.values()), [around for _, around in places])
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "doc", "places", "around"])

    short = texts.select("doc", "text").mapInArrow(shorten, "doc long, shingles binary")  # less to move than texts
    return short.dropDuplicates(["doc"]).join(lists, "doc").select("doc", "shingles", "windows").mapInArrow(
        run, "key long, doc long, places array<int>, around binary")


def _bits(values: np.ndarray) -> np.ndarray:
    """256 bits for each row, as four columns; every value sets one bit, and a missing value all of them."""
    bits = np.zeros((len(values), 256), bool)
    bits[np.arange(len(values))[:, None], values & 255] = True
    bits[(values == 0).any(1)] = True
    return np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)


def extents(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How far passages reach around the middle shingle: the columns that hold any, the first start and the last end.

    Each column of ``shared`` tells which shingles of a window another text holds. A passage begins and ends with
    a shared one and is similar enough, were it as long in the other text. All hold the middle, as they are wider than half.
    """
    # A stretch is similar enough if this sum doesn't fall from its start to its end.
    steps, sums = np.where(shared, np.int16(GAIN), np.int16(-LOSS)), np.zeros((SPREAD + 1, shared.shape[1]), np.int16)
    for i in range(SPREAD):
        np.add(sums[i], steps[i], out=sums[i + 1])
    starts = np.where(shared[:WIDTH], sums[:WIDTH], np.int16(1 << 14))
    ends = np.where(shared[REACH:], sums[WIDTH:], np.int16(-1 << 14))
    lowest, highest = starts.copy(), ends.copy()
    for i in range(1, WIDTH):
        np.minimum(lowest[i], lowest[i - 1], out=lowest[i])
        np.maximum(highest[-1 - i], highest[-i], out=highest[-1 - i])
    begun, ended = highest >= starts, ends >= lowest
    found = np.flatnonzero(np.logical_or.reduce(begun, axis=0))
    return found, begun[:, found].argmax(0), SPREAD - ended[::-1, found].argmax(0)


def meetings(docs: np.ndarray, around: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each text, lower ones that hold all that any lower one repeats of the passages around the middle shingle.

    Rows are in the order of ``docs``. All these passages hold the middle, so the text whose passage begins first
    and the one whose passage ends last cover them all; of equals, the one that shares most is given.
    """
    if docs[0] == docs[-1]:
        return
    # Of texts that hold the same shingles in any order, as repetitive ones do, the first stands for all.
    sets = np.sort(around, axis=1)
    sets[:, 1:][sets[:, 1:] == sets[:, :-1]] = 0
    first = np.sort(np.unique(_mix(sets.astype(np.uint64) * _BASE).sum(1, dtype=np.uint64), return_index=True)[1])
    texts, lower = around[first], np.searchsorted(docs[first], docs)
    begin, end = (around > 0).argmax(1), SPREAD - (around[:, ::-1] > 0).argmax(1)
    # A passage holds half its width on one side of the middle at least, of which little may be missing.
    absent = ~_bits(np.where(texts == 0, texts[:, REACH:REACH + 1], texts))
    sides = [_bits(around[:, REACH - WIDTH // 2:REACH]), _bits(around[:, REACH + 1:REACH + 1 + WIDTH // 2])]
    slots = np.zeros(1 << 16, np.int64)
    for at in range(0, len(docs), ROWS):
        rows = np.arange(at, min(at + ROWS, len(docs)))
        values = np.unique(around[rows])
        values = values[values > 0]
        slots[values] = np.arange(1, len(values) + 1)
        own = slots[around[rows]].T.copy()
        best = np.full((2, len(rows)), 1 << 62)
        for low in range(0, int(lower[rows].max()), TEXTS):
            some = slice(low, low + TEXTS)
            open_ = (best[0] >> 40 > begin[rows]) | (SPREAD - (best[1] >> 40) < end[rows])
            near = np.zeros((len(rows), len(texts[some])), bool)
            for side in sides:
                near |= sum(np.bitwise_count(mine[rows][:, None] & gone[some]) for mine, gone in zip(side, absent)) <= MISSING
            near &= open_[:, None] & (np.arange(low, low + near.shape[1]) < lower[rows][:, None])
            i, j = np.nonzero(near)
            if not len(i):
                continue
            held = np.zeros((near.shape[1], len(values) + 1), bool)
            held[np.arange(near.shape[1])[:, None], slots[texts[some]]] = True
            held[:, 0] = False
            for k in range(0, len(i), PAIRS):
                mine, other = i[k:k + PAIRS], j[k:k + PAIRS]
                shared = held.ravel()[own[:, mine] + other * held.shape[1]]
                count = np.add.reduce(shared, axis=0, dtype=np.uint8)
                enough = np.flatnonzero(count >= SIMILAR)
                if not len(enough):
                    continue
                found, start, stop = extents(shared[:, enough])
                found = enough[found]
                mine, rank = mine[found], (SPREAD - count[found].astype(np.int64) << 32) + low + other[found]
                np.minimum.at(best[0], mine, (start << 40) + rank)
                np.minimum.at(best[1], mine, (SPREAD - stop << 40) + rank)
        slots[values] = 0
        for i in np.flatnonzero(best[0] < 1 << 62).tolist():
            for j in {int(b) & 0xFFFFFFFF for b in best[:, i]}:
                yield at + i, int(first[j])


def nearest(found: DataFrame, texts: DataFrame, block: int = BLOCK) -> DataFrame:
    """Segments as in :func:`alignments`, for windows whose key many different texts share.

    All texts with a key are compared. More than ``block`` of them are dealt out
    as pairs of blocks, so no task holds all.
    """
    hot = found.groupBy("key").count().where(F.col("count") > block).select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    subs = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own)))
    dealt = surroundings(found, texts).join(hot, "key", "left").select("key", F.explode(subs).alias("sub"), "doc", "places", "around")

    def compare(rows: list[tuple]) -> Iterator[tuple]:
        around = np.frombuffer(b"".join(row[2] for row in rows), "<u2").reshape(-1, SPREAD)
        for i, j in meetings(np.array([row[0] for row in rows]), around):
            for place in rows[i][1]:
                yield rows[i][0], rows[j][0], place - rows[j][1][0], place

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("key", "sub", "doc", "places", "around"))))
        for _, group in groupby(rows, key=lambda row: row[:2]):
            met = list(compare([row[2:] for row in group]))
            if met:
                columns = [pa.array(c, k) for c, k in zip(zip(*met), (pa.int64(), pa.int64(), pa.int64(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "other", "shift", "place"])

    return dealt.repartition("key", "sub").sortWithinPartitions("key", "sub", "doc") \
        .mapInArrow(run, "doc long, other long, shift long, place int") \
        .groupBy("doc", "other", "shift").agg(F.min("place").alias("low"), F.max("place").alias("high"))


def _snapped(low: str, high: str) -> tuple:
    """A segment with a passage's width on both sides, widened to multiples of eight so that equal requests coincide."""
    start = F.greatest(F.lit(0), F.floor((F.expr(low) - WIDTH) / 8) * 8)
    return start.cast("int"), (F.ceil((F.expr(high) + WIDTH + 1) / 8) * 8).cast("int")


def _short(shingles_: np.ndarray) -> bytes:
    """The low 24 bits of each shingle: enough to tell apart the few hundred of two segments."""
    return shingles_.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _numbers(content: bytes) -> np.ndarray:
    """The numbers that :func:`_short` wrote."""
    parts = np.frombuffer(content, np.uint8).reshape(-1, 3).astype(np.uint32)
    return parts[:, 0] | parts[:, 1] << np.uint32(8) | parts[:, 2] << np.uint32(16)


def contents(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles, 24 bits each, of the ``wanted`` segments (``doc, low, high``) of the texts."""
    lists = wanted.distinct().groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("segments"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, doc_id, text, segments in zip(*(batch.column(c) for c in ("doc", "doc_id", "text", "segments"))):
                found = whole(text.as_py())
                rows = [(doc.as_py(), doc_id.as_py(), s["low"], s["high"], _short(found[s["low"]:s["high"]])) for s in segments.as_py()]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc", "doc_id", "low", "high", "content"])

    return texts.dropDuplicates(["doc"]).join(lists, "doc").select("doc", "doc_id", "text", "segments").mapInArrow(
        run, "doc long, doc_id long, low int, high int, content binary")


def common(mine: np.ndarray, theirs: np.ndarray) -> list[tuple[int, int, float]]:
    """Passages of ``mine`` that ``theirs`` holds nearly the same: first word, word after the last, and similarity.

    Runs of shared shingles are joined over short gaps as long as the
    similarity of the whole, were the gaps as long on both sides, stays up.
    """
    shared = np.concatenate(([False], np.isin(mine, theirs), [False]))
    edges = np.flatnonzero(shared[1:] != shared[:-1])
    out, held = [], None
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if held and start - held[1] <= 2 * SHINGLE:
            count = held[2] + end - start
            if count / (2 * (end - held[0]) - count) >= SIMILARITY:
                held = (held[0], end, count)
                continue
        if held:
            out.append(held)
        held = (start, end, end - start)
    if held:
        out.append(held)
    return [(a, b + SHINGLE - 1, n / (2 * (b - a) - n)) for a, b, n in out if b - a >= WIDTH]


SPANS = "doc long, doc_id long, first_word int, end_word int, other_doc_id long, similarity double"


def _identified(docs: DataFrame) -> DataFrame:
    """Documents under a number of their own, so that rows sharing a doc_id don't mix. Null and empty texts hold no passage."""
    return docs.where("text is not null and text != ''").select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least fifty words that another document holds nearly the same.

    Returns one row per passage: ``doc_id``; ``first_word`` and ``end_word``, its
    first word and the one after its last, counted from 0; ``other_doc_id``,
    the document that keeps the passage; ``similarity``, the Jaccard similarity
    of their five-word shingles, 0.8 or more; and ``doc``, the document's number
    here. Of all documents that share a passage, one is not listed for it and
    thereby keeps it. Rows that repeat exactly are one document; null and empty
    texts hold no passage. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = _identified(docs)
    pairs = alignments(signatures(texts), texts)
    low, high = _snapped("low", "high")
    other_low, other_high = _snapped("low - shift", "high - shift")
    pairs = pairs.select("doc", low.alias("low"), high.alias("high"), "other", other_low.alias("other_low"), other_high.alias("other_high")).distinct()
    wanted = pairs.select("doc", "low", "high").union(pairs.select("other", "other_low", "other_high"))
    parts = stored(contents(texts, wanted), "segments")
    theirs = parts.select(F.col("doc").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"),
                          F.col("doc_id").alias("other_doc_id"), F.col("content").alias("other_content"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, doc_id, low, other_doc_id, mine, other in zip(*(batch.column(c).to_pylist() for c in (
                    "doc", "doc_id", "low", "other_doc_id", "content", "other_content"))):
                for first, end, similarity in common(_numbers(mine), _numbers(other)):
                    rows.append((doc, doc_id, low + first, low + end, other_doc_id, similarity))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64())
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in SPANS.split(", ")])

    found = pairs.join(parts, ["doc", "low", "high"]).join(theirs, ["other", "other_low", "other_high"]).mapInArrow(verify, SPANS)
    return found.groupBy("doc", "doc_id", "first_word", "end_word").agg(
        F.min("other_doc_id").alias("other_doc_id"), F.max("similarity").alias("similarity"))


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the words of the given spans; white space around what stays is kept."""
    data = text.encode("utf-8", "replace")
    starts, ends = word_bounds(np.frombuffer(data, np.uint8))
    out, at = [], 0
    for first, end in sorted(spans):
        start, stop = int(starts[first]), int(ends[end - 1])
        if start > at:
            out.append(data[at:start])
        at = max(at, stop)
    return b"".join((*out, data[at:])).decode("utf-8", "replace")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the one that keeps it.

    All rows stay, with all their columns; a document that was nothing but
    repeated passages is left with an empty or blank text. A column ``n_chars``
    is brought up to date.
    """
    spans = repeated_passages(docs).groupBy("doc").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
    names = docs.columns
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.struct("*").alias("document"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("document").flatten()
            at = names.index("text")
            columns[at] = pa.array([
                cut(text.as_py(), [(s["first_word"], s["end_word"]) for s in held.as_py()]) if held.is_valid else text.as_py()
                for text, held in zip(columns[at], batch.column("spans"))], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    kept = rows.join(spans, "doc", "left").select("document", "spans").mapInArrow(run, docs.schema)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else kept
