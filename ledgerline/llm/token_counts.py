"""Token counts of texts, with every distinct pre-token encoded once in the whole corpus.

A byte-level tokenizer never merges across a blank that stands between a word
and the next one, so a text's token count is the sum over its blank-led
pre-tokens. We gather the distinct pre-tokens, count the pieces of each, and
join these numbers to the pre-token frequencies of every document. No token ids
are kept.

Frequencies follow a steep law: a bounded table of the commonest pre-tokens
covers most of a text and goes to every task. Only the others are joined by a
shuffle, in which no key is frequent.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.tables import stored

#: Pre-tokens that every task holds, at most; the others are joined.
COMMON = 1 << 18
#: Longer pre-tokens are cut further by the tokenizer's own rules, so that text without blanks repeats too.
LONG = 48
#: Distinct pre-tokens that a task gathers before it passes them on.
GATHERED = 1 << 20

#: A place where a part begins, and a blank that white space or the end follows, which isn't one.
_CUT, _RUN = re.compile(r"(?= \S)"), re.compile(r" (?!\S)")


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names where the task runs."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _name(part: str) -> str:
    """The name a pre-token goes by: a word stands for itself with the blank before it; others get a blank in front."""
    return part[1:] if part[:1] == " " and not part[1:2].isspace() and len(part) > 1 else " " + part


def _written(name: str) -> str:
    """The text that a name stands for."""
    return name[1:] if name[0] == " " else " " + name


class PreTokens:
    """Cuts texts where a byte-level BPE vocabulary never merges, and counts the tokens of each part."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self._tokenizer = Tokenizer.from_file(path)
        self._rules = self._tokenizer.pre_tokenizer
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        if any(" " in token for token in self._added):
            raise ValueError(f"{path}: added tokens with blanks can't be counted by pre-token")

    def split(self, text: str) -> list[str]:
        """The names of a text's pre-tokens, in order."""
        if not text:
            return []
        if _RUN.search(text):  # runs of white space stay whole
            names = [_name(part) for part in _CUT.split(text) if part]
        else:
            names = text.split(" ")
            if names[0]:
                names[0] = " " + names[0]
            else:
                del names[0]
        if len(max(names, key=len)) > LONG:
            names = [short for name in names for short in (self._shorter(name) if len(name) > LONG else (name,))]
        return names

    def _shorter(self, name: str) -> list[str]:
        part = _written(name)
        if any(token in part for token in self._added):
            return [name]
        return [_name(part[start:end]) for _, (start, end) in self._rules.pre_tokenize_str(part)]

    def sizes(self, names: list[str]) -> list[int]:
        """Tokens of each pre-token."""
        return [len(encoding) for encoding in self._tokenizer.encode_batch_fast([*map(_written, names)], add_special_tokens=False)]


def piece_counts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``part, uses, tokens``: the name of every distinct pre-token, how often it occurs, and its number of tokens."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, seen = PreTokens(vocabulary_file(tokenizer_file)), Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(cutter.split(text.as_py() or ""))
                if len(seen) >= GATHERED:
                    yield _columns(part=(list(seen), pa.string()), uses=(list(seen.values()), pa.int64()))
                    seen = Counter()
        yield _columns(part=(list(seen), pa.string()), uses=(list(seen.values()), pa.int64()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PreTokens(vocabulary_file(tokenizer_file))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cutter.sizes(batch.column("part").to_pylist()), pa.int32())], ["part", "uses", "tokens"])

    distinct = docs.select("text").mapInArrow(gather, "part string, uses long") \
        .groupBy("part").agg(F.sum("uses").alias("uses"))
    return distinct.mapInArrow(count, "part string, uses long, tokens int")


def commonest(pieces: DataFrame, limit: int) -> dict[str, int]:
    """Token counts of the most used pre-tokens, ``limit`` of them at most.

    Their number is known before they are fetched: it is read from a histogram of uses.
    """
    step = F.floor(F.log2("uses") * 16).cast("int")
    sizes = {row["step"]: row["parts"] for row in pieces.groupBy(step.alias("step")).agg(F.count("*").alias("parts")).collect()}
    lowest, held = math.inf, 0
    for at in sorted(sizes, reverse=True):
        held += sizes[at]
        if held > limit:
            break
        lowest = at
    table = pieces.where(step >= lowest).select("part", "tokens").toArrow()
    return dict(zip(table.column("part").to_pylist(), table.column("tokens").to_pylist()))


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, common: int = COMMON) -> DataFrame:
    """Tokens of every document under a byte-level BPE vocabulary.

    ``tokenizer_file`` must be readable by every executor; by default it is
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. ``common``
    bounds the pre-tokens that are sent to every task.

    Returns ``doc_id, n_bytes, n_tokens``, one row per input row, repeated rows
    and null doc_ids included: the bytes of the text in UTF-8 and the tokens
    that the whole text gives without special tokens at its ends. Strings of the
    vocabulary's added tokens count as one token. Null and empty texts have
    none. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = stored(piece_counts(docs, tokenizer_file), "pre-tokens")
    known = docs.sparkSession.sparkContext.broadcast(commonest(pieces, common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, sizes = PreTokens(vocabulary_file(tokenizer_file)), known.value
        for batch in batches:
            totals, parts, counts = [], [], []
            for text in batch.column("text"):
                held = Counter(cutter.split(text.as_py() or ""))
                totals.append(sum(map(mul, map(sizes.get, held, repeat(0)), held.values())))
                rare = {part: held[part] for part in held if part not in sizes}
                parts.append(list(rare))
                counts.append(list(rare.values()))
            yield _columns(doc_id=(batch.column("doc_id"), pa.int64()), n_bytes=(batch.column("n_bytes"), pa.int64()),
                           known=(totals, pa.int64()), parts=(parts, pa.list_(pa.string())), counts=(counts, pa.list_(pa.int64())))

    bytes_ = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", bytes_.alias("n_bytes")).mapInArrow(
        run, "doc_id long, n_bytes long, known long, parts array<string>, counts array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "frequencies")
    rare = found.select("row", F.explode(F.arrays_zip("parts", "counts")).alias("held")) \
        .select("row", F.col("held.parts").alias("part"), F.col("held.counts").alias("n"))
    rest = rare.join(pieces.select("part", "tokens"), "part").groupBy("row").agg(F.sum(F.col("n") * F.col("tokens")).alias("rest"))
    return found.select("row", "doc_id", "n_bytes", "known").join(rest, "row", "left") \
        .select("doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))


def _columns(**columns: tuple) -> pa.RecordBatch:
    arrays = [values if isinstance(values, pa.Array) else pa.array(values, kind) for values, kind in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, list(columns))
