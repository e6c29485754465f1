"""A document quality score from how well two zstandard dictionaries compress a text.

One dictionary holds text of documents labelled good, the other of documents
labelled bad. A text is compressed with each, in stretches so that the whole
text counts alike; the normalised difference of the two sizes says which kind
it resembles, and the compressed share of its length exposes text that only
repeats itself. A logistic curve fitted on other labelled documents turns both
into a probability.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import fit_logistic, labelled_sample, sigmoid

#: Labelled documents that the dictionaries and the calibration are made from, at most.
SAMPLE = 8000
#: Bytes taken of each document for a dictionary, and bytes of a dictionary at most.
EXCERPT, DICTIONARY = 512, 1 << 19
STRETCH = 1024
THRESHOLD = 0.7


class SizeModel:
    """Compressed sizes under the good and the bad dictionary, and the calibration."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = good, bad
        self.centre, self.spread, self.weights = np.zeros(2), np.ones(2), None
        self._tools = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tools": None}  # compressors are made anew in each Python worker

    def _compressors(self) -> tuple:
        if self._tools is None:
            self._tools = tuple(
                zstandard.ZstdCompressor(
                    level=3, write_content_size=False, write_dict_id=False, write_checksum=False,
                    dict_data=zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                ).compress
                for sample in (self.good, self.bad))
        return self._tools

    def sizes(self, text: str | None) -> tuple[float, float]:
        """The normalised size difference and the log of the compressed share."""
        data = (text or "").encode("utf-8", "replace")
        as_good, as_bad = self._compressors()
        good = bad = 0
        for at in range(0, len(data) or 1, STRETCH):
            part = data[at:at + STRETCH]
            good += len(as_good(part))
            bad += len(as_bad(part))
        return (bad - good) / (bad + good), math.log(good / (len(data) + 20))

    def _terms(self, sizes: np.ndarray) -> np.ndarray:
        z = np.clip((sizes - self.centre) / self.spread, -4, 4)
        return np.column_stack((np.ones(len(z)), z, z ** 2, z[:, 0] * z[:, 1]))

    def calibrate(self, sizes: np.ndarray, y: np.ndarray) -> None:
        self.centre, self.spread = sizes.mean(0), sizes.std(0) + 1e-9
        self.weights = fit_logistic(self._terms(sizes), y, 1e-4)

    def score(self, text: str | None) -> float:
        if self.weights is None:
            return 0.5
        return sigmoid((self._terms(np.array([self.sizes(text)])) @ self.weights)[0])


def fit(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = SAMPLE) -> SizeModel:
    """Build the dictionaries from one half of the labelled sample and calibrate on the other.

    Only short excerpts and two figures a document reach the driver, for
    ``limit`` documents at most. Without both good and bad documents the model
    scores everything 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", usable, limit)

    def excerpt(text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        start = zlib.crc32(data) % max(1, len(data) - EXCERPT)
        return data[start:start + EXCERPT]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pa.array([excerpt(text.as_py()) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("y"), parts], ["place", "y", "part"])

    half = F.pmod("place", F.lit(2))
    rows = sorted(sample.where(half == 0).mapInArrow(cut, "place long, y int, part binary").collect())
    model = SizeModel(*(b"".join(bytes(r.part) for r in rows if (r.y == 1) == good)[:DICTIONARY] for good in (True, False)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.sizes(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("y"), *columns], ["place", "y", "d", "share"])

    if min(len(model.good), len(model.bad)) < 64:  # too little text to resemble anything
        return model
    rows = sorted(sample.where(half == 1).mapInArrow(measure, "place long, y int, d double, share double").collect())
    y = np.array([r.y == 1 for r in rows], float)
    if 0 < y.sum() < len(y):
        model.calibrate(np.array([(r.d, r.share) for r in rows]), y)
    return model


def score(docs: DataFrame, model: SizeModel) -> DataFrame:
    """``doc_id, score`` for every row; the likelier label 1, the higher. Null and empty texts are scored too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
