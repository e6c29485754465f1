"""Repairs against a search over all edit sequences, on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from ledgerline.llm import conversation_repair

GRAMMAR = re.compile(r"(s?(ua)+)?")


def faults(rows):
    """The first fault of each ``(role, text)`` row, or an empty string."""
    seen, out = set(), []
    for role, text in rows:
        bare = (text or "").rstrip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, edits and repaired rows, by trying edit sequences in the order of cost, then letters."""
    found = faults(rows)
    waiting = [(0, "", 0, "", ())]
    seen = set()
    while waiting:
        cost, edits, at, initials, turns = heapq.heappop(waiting)
        if at == len(rows) and GRAMMAR.fullmatch(initials):
            return cost, edits, list(turns)
        if not any(GRAMMAR.fullmatch(initials + rest) for rest in ("", "a", "ua")) or (at, initials[-1:], len(initials) == 0) in seen:
            continue
        # Equal states with a later turn can't do better than the first one to leave the queue.
        seen.add((at, initials[-1:], len(initials) == 0))
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 3, edits + "I", at, initials + role[0], (*turns, (role, ""))))
        if at < len(rows):
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, initials, turns))
            if found[at] in ("", "truncated"):
                extra, (role, text) = 3 * (found[at] == "truncated"), rows[at]
                heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, initials + ((role or "?")[:1] or "?"), (*turns, (role, text))))
                for given in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + extra + 3, edits + "R", at + 1, initials + given[0], (*turns, (given, text))))


def _expected(rows):
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    pairs = [(role, text) for _, role, text in rows]
    cost, edits, turns = cheapest(pairs)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    found = faults(pairs)
    initials = [(role or "?")[:1] or "?" for role, _ in pairs]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest() if turns else None
    return gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest


def _repaired(conversations):
    audits, turns = conversation_repair.repair(conversations)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_repair.fingerprints(turns).collect()}
    return {r["conv_id"]: (*r[1:], digests.get(r["conv_id"])) for r in audits.collect()}


def test_equals_a_search_over_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE", 3)
    random.seed(3)
    texts = ["One.", "Two!", "Three?", "cut off", "", " \n", None, "Four. "]
    roles = ["user", "assistant", "system", "tool", None, "", "user", "assistant"]
    rows = [(conv, random.choice([None, *range(9)]), random.choice(roles), random.choice(texts) if random.random() < .6 else f"{conv}{i}.")
            for conv in range(250) for i in range(random.randint(1, 8))]
    rows += [(None, 0, "user", "Hello."), (None, 1, "assistant", "Hello.")]
    got = _repaired(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(5))
    held = {}
    for conv, *row in rows:
        held.setdefault(conv, []).append(tuple(row))
    assert got == {conv: _expected(part) for conv, part in held.items()}


def test_long_conversation(spark):
    """Ten thousand turns with one missing reply: one insertion, all else kept."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(10_000) if i != 5001]
    audit = _repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))[1]
    assert audit[:6] == (1, 0, 0, 0, 1, 3) and audit[6] == "K" * 5001 + "I" + "K" * 4998


def test_empty_table(spark):
    audits, turns = conversation_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.collect() == [] and turns.collect() == [] and conversation_repair.fingerprints(turns).collect() == []
