"""Repair of damaged conversations at the lowest cost, worked out once for every shared ending.

A conversation is reduced to a signature, one letter for each row's role and
fault. Read from the end, signatures form an automaton in which conversations
that end alike share their nodes. For each node and each state of the turn
grammar (an optional system turn, then user and assistant turns in pairs) we
keep the cheapest cost to the end and the first edit on the way, so the edits
of a conversation can be read off from its first node on.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Rows of a conversation that are gathered at a time into a piece of its signature.
PIECE = 4096
WHITE = " \t\n\v\f\r"

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
#: What the next turn must be, where that leads, and what an end there would cost.
EXPECTED = "uuau"
AFTER = (2, 2, 3, 2)
IMPOSSIBLE = 1 << 60
END = (0, IMPOSSIBLE, IMPOSSIBLE, 0)
LEGAL = {"su", "ua", "au"}

ROLES, FAULTS = "sua?", ("sound", "truncated", "blank", "duplicate")
#: Each letter of a signature stands for a role's initial and a fault.
MEANING = {chr(65 + 4 * r + f): (ROLES[r], FAULTS[f]) for r in range(4) for f in range(4)}
ROLE_OF = str.maketrans({letter: role for letter, (role, _) in MEANING.items()})


class Audit(NamedTuple):
    """What is wrong with a signature, and its cheapest repair: edits by initial, in order."""

    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    edits: str


def _with_inserts(costs: list[int], edits: list[str]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Costs and first edits once turns may be inserted before this place; two suffice to reach every state."""
    best = []
    for state in range(4):
        one, two = AFTER[state], AFTER[AFTER[state]]
        best.append(min(costs[state], INSERT + costs[one], 2 * INSERT + costs[two]))
    first = tuple(
        min(edit for cost, edit in ((costs[s], edits[s]), (INSERT + best[AFTER[s]], "I")) if cost == best[s]) for s in range(4))
    return tuple(best), first


def extend(letter: str, costs: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """The node for a row in front of a node with the given costs. Of equally cheap edits the first by letter counts."""
    role, fault = MEANING[letter]
    extra = TRUNCATED if fault == "truncated" else 0
    found, edits = [], []
    for state in range(4):
        ways = [(DELETE + costs[state], "D")]
        if fault in ("sound", "truncated"):
            ways.append((REROLE + extra + costs[AFTER[state]], "R"))
            if role == EXPECTED[state]:
                ways.append((extra + costs[AFTER[state]], "K"))
            elif role == "s" and state == 0:
                ways.append((extra + costs[1], "K"))
        cost, edit = min(ways)
        found.append(cost)
        edits.append(edit)
    return _with_inserts(found, edits)


class Endings:
    """The automaton's nodes on the way to the latest signature. Signatures must come ordered by their reverse."""

    def __init__(self) -> None:
        self._reverse, self._nodes, self._audit = "", [_with_inserts(list(END), [""] * 4)], None

    def audit(self, reverse: str) -> Audit:
        """The audit of a signature, given from its end."""
        if self._audit is not None and reverse == self._reverse:
            return self._audit
        shared = len(os.path.commonprefix((reverse, self._reverse)))
        del self._nodes[shared + 1:]
        for letter in reverse[shared:]:
            self._nodes.append(extend(letter, self._nodes[-1][0]))
        self._reverse, self._audit = reverse, self._read(reverse)
        return self._audit

    def _read(self, reverse: str) -> Audit:
        at, state, edits = len(reverse), 0, []
        while edit := self._nodes[at][1][state]:
            edits.append(edit)
            if edit != "I":
                at -= 1
            if edit != "D":
                state = 1 if edit == "K" and MEANING[reverse[at]][0] == "s" else AFTER[state]
        counts = {fault: sum(reverse.count(letter) for letter, (_, f) in MEANING.items() if f == fault) for fault in FAULTS[1:]}
        roles = reverse[::-1].translate(ROLE_OF)
        illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
        return Audit(**counts, illegal=illegal, cost=self._nodes[-1][0][0], edits="".join(edits))


AUDITS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<step: int, place: long, role: string>>")


def _signed(rows: DataFrame) -> DataFrame:
    """``conv_id, pieces``: each conversation's signature in pieces, with the place of each piece's first row and its turns."""
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("end") == "", 2).when(again, 3).when(~F.col("end").isin(".", "!", "?"), 1).otherwise(0)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    letter = F.char(65 + 4 * role + fault)
    narrow = rows.select("conv_id", "turn", "place", "role", F.md5("text").alias("digest"), F.coalesce(end, F.lit("")).alias("end"))
    pieces = narrow.select("conv_id", "turn", "place", letter.alias("letter")).groupBy("conv_id", F.expr(f"place div {PIECE}")).agg(
        F.min("place").alias("place"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "").alias("letters"))
    return pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "letters", "turns", "low", "high"))).alias("pieces"))


def _gaps(pieces: list[dict]) -> int:
    """Turn numbers missing between a conversation's first and last one."""
    numbered = [p for p in pieces if p["turns"]]
    if not numbered:
        return 0
    repeated = sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    return numbered[-1]["high"] - numbered[0]["low"] + 1 - sum(p["turns"] for p in numbered) + repeated


def _turns(audit: Audit, reverse: str, pieces: list[dict]) -> list[dict]:
    """Where each turn of the repaired conversation comes from; inserted ones have no place."""
    places = (p["place"] + i for p in pieces for i in range(len(p["letters"])))
    letters, state, out = reversed(reverse), 0, []
    for edit in audit.edits:
        place, letter = (None, None) if edit == "I" else (next(places), next(letters))
        if edit == "D":
            continue
        given = None if edit == "K" else {"u": "user", "a": "assistant"}[EXPECTED[state]]
        out.append({"step": len(out), "place": place, "role": given})
        state = 1 if edit == "K" and MEANING[letter][0] == "s" else AFTER[state]
    return out


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit every conversation and repair it at the lowest cost.

    ``conversations`` has ``conv_id, turn, role, text``. Rows are taken in the
    order of turn, nulls first, then role and text. A row is blank without
    anything but white space, a duplicate if an earlier row has its role and
    text, truncated if it doesn't end in a full stop, exclamation or question
    mark. Blank rows and duplicates are deleted; others can be kept, given the
    role that is due, or deleted; empty user and assistant turns can be inserted.
    A repaired conversation is empty, or has user and assistant turns in pairs
    after at most one system turn. Roles are told by their initials.

    Returns two tables. The first has a row per conversation: ``conv_id``;
    ``gaps``, missing turn numbers; ``blank, duplicate, truncated``, rows by
    their first fault; ``illegal``, neighbours whose roles can't follow each
    other; ``cost``; ``audit``, the initials of Keep, Rerole, Delete and Insert
    in order. The second holds the repaired turns: ``conv_id, step, role, text``.
    Null texts are blank, a null role has to be replaced, rows with a null
    conv_id are one conversation, and an empty table gives two empty ones. Other
    columns are ignored.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    order = ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.md5("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "conversations")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            out = []
            for conv_id, pieces, reverse in zip(*(column.to_pylist() for column in batch.columns)):
                found = endings.audit(reverse)
                out.append((conv_id, _gaps(pieces), *found, _turns(found, reverse, pieces)))
            kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.struct([("step", pa.int32()), ("place", pa.int64()), ("role", pa.string())]))]
            names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    reverse = F.reverse(F.array_join(F.col("pieces.letters"), ""))
    signed = _signed(ordered).select("conv_id", "pieces", reverse.alias("reverse")) \
        .repartitionByRange(F.left("reverse", F.lit(PIECE)), "conv_id").sortWithinPartitions("reverse")
    audits = stored(signed.mapInArrow(run, AUDITS), "audits")
    turns = audits.select("conv_id", F.inline("turns")).withColumnRenamed("role", "given")
    kept = turns.where("place is not null").join(ordered.select("place", "role", "text"), "place").select(
        "conv_id", "step", F.coalesce("given", "role").alias("role"), "text")
    inserted = turns.where("place is null").select("conv_id", "step", F.col("given").alias("role"), F.lit("").alias("text"))
    return audits.drop("turns"), kept.union(inserted)


def fingerprints(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's turns, written as ``role:text`` and joined by newlines.

    A digest has to be taken in order, so a conversation passes through one
    task, row by row; only the digest's state is held.
    """
    ordered = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "step")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, held = None, None
        for batch in batches:
            done = []
            for conv_id, _, line in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conv_id != held:
                    if digest is not None:
                        done.append((held, digest.hexdigest()))
                    digest, held = hashlib.sha256(line.encode()), conv_id
                else:
                    digest.update(b"\n" + line.encode())
            yield _digests(done)
        if digest is not None:
            yield _digests([(held, digest.hexdigest())])

    return ordered.mapInArrow(run, "conv_id long, sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])
