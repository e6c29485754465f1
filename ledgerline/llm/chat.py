"""Chat transcripts: roles recovered by a hidden Markov model, turns rendered in one canonical form.

The hidden states are the roles. Each line is an observation: the role that its
row names, a speaker marker at its start, and traits such as a question mark or
a list. Within a row the speaker rarely changes unless a marker says so; from
row to row speakers mostly take turns. The Viterbi path gives every line its
role, and lines of one role in a row make a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that speakers go by.
NAMES = {
    "system": "system instruction instructions context",
    "user": "user human customer client question q me you prompter",
    "assistant": "assistant ai bot gpt chatbot model agent answer a response",
}
#: Names that are as often the first word of ordinary text.
DOUBTFUL = set("instruction instructions context customer client question q me you model agent answer a response".split())
ROLE_OF = {name: i for i, role in enumerate(ROLES) for name in NAMES[role].split()}
MARKER = re.compile(r"^\s*(?:<\|(?:im_start\|>)?|\[|#{1,4}\s*|\*\*)?\s*(" + "|".join(sorted(ROLE_OF, key=len, reverse=True))
                    + r")\s*(?:\*\*)?\s*(?:\|>|\]|:(?:\*\*)?|>)\s*", re.I)

#: Log-probabilities of the first role, of the next row's role, and of the next line's in the same row.
START = np.log([0.25, 0.65, 0.10])
NEXT_ROW = np.log([[0.05, 0.90, 0.05], [0.02, 0.13, 0.85], [0.02, 0.85, 0.13]])
NEXT_LINE = np.log([[0.98, 0.01, 0.01], [0.001, 0.989, 0.01], [0.001, 0.01, 0.989]])
#: How traits of a line speak for each role.
TRAITS = (
    (re.compile(r"\?\s*$"), np.log([0.05, 0.60, 0.35])),
    (re.compile(r"^\s*(?:[-*•]|\d+[.)]|```)"), np.log([0.20, 0.20, 0.60])),
    (re.compile(r"(?i)\byou are an? \w+|\balways answer\b|\byour task is\b"), np.log([0.80, 0.15, 0.05])),
    (re.compile(r"(?i)\b(?:sure|certainly|of course|here is|here are|i'm sorry|as an ai)\b"), np.log([0.05, 0.15, 0.80])),
)
#: How surely a marker and a row's role tell the speaker.
MARKED, NAMED = 0.9995, 0.995
#: Turns decoded together; the next stretch of a longer conversation starts anew.
STRETCH = 4096

TURNS = "conv_id long, turn long, part int, role string, text string, rendered string"


def _towards(role: int, certainty: float) -> np.ndarray:
    return np.log([certainty if i == role else (1 - certainty) / 2 for i in range(len(ROLES))])


def observe(line: str, named: str | None) -> tuple[np.ndarray, int | None, str]:
    """What a line says about its role, the role of its speaker marker, and the line without that marker.

    A doubtful marker counts only in rows that name no role of their own.
    """
    seen, spoken = np.zeros(len(ROLES)), None
    role, marker = ROLE_OF.get((named or "").strip().lower()), MARKER.match(line)
    if marker and (role is None or marker[1].lower() not in DOUBTFUL):
        spoken = ROLE_OF[marker[1].lower()]
        seen += _towards(spoken, MARKED)
        line = line[marker.end():]
    if role is not None:
        seen += _towards(role, NAMED)
    for trait, weights in TRAITS:
        if trait.search(line):
            seen += weights
    return seen, spoken, line


def viterbi(observations: np.ndarray, new_row: np.ndarray, marked: np.ndarray) -> list[int]:
    """The likeliest roles of a conversation's lines."""
    score, back = START + observations[0], []
    for seen, starts, speaks in zip(observations[1:], new_row[1:], marked[1:]):
        ways = score[:, None] + (NEXT_ROW if starts or speaks else NEXT_LINE)
        back.append(ways.argmax(0))
        score = ways.max(0) + seen
    path = [int(score.argmax())]
    for choices in reversed(back):
        path.append(int(choices[path[-1]]))
    return path[::-1]


def parse(rows: list[tuple[int | None, str | None, str | None]]) -> list[tuple]:
    """Turns of a conversation given as ``(turn, role, text)`` rows in order: ``(turn, part, role, text)``."""
    seen, lines, owner, spoken = [], [], [], []
    for i, (_, role, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            weights, speaker, rest = observe(line, role)
            seen.append(weights)
            lines.append((line, rest))
            owner.append(i)
            spoken.append(speaker)
    path = viterbi(np.array(seen), np.diff(owner, prepend=-1) > 0, np.array([speaker is not None for speaker in spoken]))
    turns: list[list] = []
    for i, role, speaker, (line, rest) in zip(owner, path, spoken, lines):
        line = rest if speaker == role else line  # a marker that the path doesn't follow is text
        if turns and turns[-1][0] == i and turns[-1][1] == role:
            turns[-1][2].append(line)
        else:
            turns.append([i, role, [line]])
    parts, out = {}, []
    for i, role, text in turns:
        parts[i] = parts.get(i, -1) + 1
        out.append((rows[i][0], parts[i], ROLES[role], "\n".join(text).strip()))
    return out


def render(role: str, text: str) -> str:
    """One turn in canonical form."""
    return f"<|{role}|>\n{text}\n<|end|>\n"


def format_chats(conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Recover the role of every turn and render it.

    Returns ``conv_id, turn, part, role, text, rendered``: one row per input
    row, or several, numbered by ``part``, where a row's text holds turns of
    several speakers. Joined in the order of turn and part, ``rendered`` gives
    the conversation. Rows that repeat exactly count once; rows that share a
    turn number follow each other in the order of role and text. Null or unknown
    roles are inferred; null texts are empty turns; rows with a null conv_id form one
    conversation for each stretch. A conversation is decoded in stretches of
    ``stretch`` turns, so even an endless one is spread over tasks. Other
    columns are ignored.
    """
    rows = conversations.select("conv_id", "turn", "role", "text", F.floor(F.col("turn") / stretch).alias("stretch"))
    dealt = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, out = None, [], []
        for batch in batches:
            for conv_id, turn, role, text, part in zip(*(column.to_pylist() for column in batch.columns)):
                if key != (conv_id, part):
                    out += [(key[0], *turn_, render(*turn_[2:])) for turn_ in parse(rows)] if rows else []
                    key, rows = (conv_id, part), []
                if not rows or rows[-1] != (turn, role, text):
                    rows.append((turn, role, text))
            yield _batch(out)
            out = []
        out += [(key[0], *turn_, render(*turn_[2:])) for turn_ in parse(rows)] if rows else []
        yield _batch(out)

    return dealt.mapInArrow(run, TURNS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string())
    columns = list(zip(*rows)) or [()] * len(kinds)
    names = [field.split()[0] for field in TURNS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
