"""Packing documents into fixed-length token sequences with bounded-space online packing.

Each task keeps a fixed number of open windows. Whole windows' worth of a
document is cut off at once; the rest goes to the open window that it fills
best. When none has room, the fullest window is topped up from the document and
emitted, so no window that leaves early holds padding. At the end of its input
a task merges what its open windows still hold into full sequences, and cuts
the last few tokens at powers of two, which need no padding either.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 1024
OPEN_WINDOWS = 32
END_OF_DOCUMENT = 0
PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")
#: How byte-level vocabularies split a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file; the file's added tokens keep their own ids in a text.

    Long texts are encoded in stretches. A blank before a non-blank always
    starts a new piece of the vocabulary's pattern, so cutting there changes no id.
    """

    def __init__(self, path: str, stretch: int = 1 << 20):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if longest_first else r"(?!)")
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self._added}
        self._encode = tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._stretch, self._cut = stretch, re.compile(r" (?=\S)")

    def ids(self, text: str) -> np.ndarray:
        if not self._marks.search(text):
            return self._ordinary(text)
        return np.concatenate([
            np.array([self._added[part]], "<u4") if i % 2 else self._ordinary(part) for i, part in enumerate(self._marks.split(text))])

    def _ordinary(self, text: str) -> np.ndarray:
        if len(text) <= self._stretch:
            return np.array(self._encode(text), "<u4")
        parts, at = [], 0
        while at < len(text):
            cut = self._cut.search(text, at + self._stretch)
            end = cut.start() if cut else len(text)
            parts.append(np.array(self._encode(text[at:end]), "<u4"))
            at = end
        return np.concatenate(parts)


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Packer:
    """Packs one task's documents; ``rows`` collects a row for each placed piece."""

    def __init__(self, window: int, open_windows: int, first_sequence: int):
        self.window, self.next_sequence = window, first_sequence
        self.open: list[list] = [[] for _ in range(open_windows)]
        self.free = np.full(open_windows, window)
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        """Give a sequence its number and place its pieces one after the other."""
        offset, total = 0, sum(len(piece[2]) for piece in pieces)
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, self.next_sequence, offset, total))
            offset += len(ids)
        self.next_sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        at, total = 0, len(ids)
        while total - at >= self.window:
            self.emit([(doc_id, at, ids[at:at + self.window], total)])
            at += self.window
        while at < total:
            room = np.where(self.free >= total - at, self.free, self.window + 1)
            best = int(room.argmin())
            if room[best] > self.window:  # none has room: top up the fullest
                best = int(self.free.argmin())
            piece = ids[at:at + int(self.free[best])]
            self.open[best].append((doc_id, at, piece.copy(), total))
            self.free[best] -= len(piece)
            at += len(piece)
            if not self.free[best]:
                self.emit(self.open[best])
                self.open[best], self.free[best] = [], self.window

    def finish(self) -> None:
        """Merge what is left into full sequences, then into lengths that are powers of two."""
        rest = [piece for i in np.argsort(self.free, kind="stable") for piece in self.open[i]]
        left = sum(len(piece[2]) for piece in rest)
        while left:
            size = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= size
            sequence = []
            while size:
                doc_id, start, ids, total = rest.pop(0)
                sequence.append((doc_id, start, ids[:size], total))
                if len(ids) > size:
                    rest.insert(0, (doc_id, start + size, ids[size:], total))
                size -= len(sequence[-1][2])
            self.emit(sequence)


def pack(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack every document's tokens, each followed by token 0, into sequences of at most ``window`` tokens.

    ``tokenizer_file`` is a byte-level BPE vocabulary that every executor can
    read; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.

    Returns one row per piece: ``doc_id``; ``start`` and ``length`` of the piece
    among the document's tokens; ``ids_crc32`` of its ids as little-endian
    unsigned 32-bit integers; ``doc_tokens``, all the document's tokens;
    ``sequence_id``; the piece's ``offset`` in that sequence; ``sequence_tokens``.
    Sequences are full or as long as a power of two. A null or empty text is the
    closing token alone. Repeated rows and null doc_ids are packed like others.
    Numbering follows the input's partitions. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        packer = Packer(window, open_windows, TaskContext.get().partitionId() << 33)
        end = np.array([END_OF_DOCUMENT], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, np.concatenate((tokenizer.ids(text.as_py() or ""), end)))
                if len(packer.rows) >= 10_000:
                    yield _rows(packer)
        packer.finish()
        yield _rows(packer)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)


def _rows(packer: Packer) -> pa.RecordBatch:
    names = [field.split()[0] for field in PACKED.split(", ")]
    columns = list(zip(*packer.rows)) or [()] * len(names)
    packer.rows = []
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)
