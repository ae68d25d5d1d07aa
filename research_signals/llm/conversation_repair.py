"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A repaired conversation may open with one system turn; after that, user and assistant turns
alternate and an assistant turn comes last. Every turn is kept, given another role or deleted,
and empty turns are inserted where one is missing, at the least total cost:

    K keep       0, and 1 more if the text breaks off
    R rerole     2, and 1 more if the text breaks off
    D delete     3, the only choice for blank and duplicate turns
    I insert     2

Among edits of equal cost the alphabetically first are taken. They are found by Hirschberg's
method: costs from the start to the middle of the conversation and from there to its end, one
number for each of the four states that a conversation can be in, show in which state the
cheapest edits pass the middle; either half is then solved alone. So it takes no table of all
turns, and what is kept of a conversation until its edits are known is nine bytes a turn.

A conversation's turns arrive sorted, first without their texts and then with them. The texts
are passed on one by one, and no conversation is ever held as a whole.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
OTHER, SYSTEM, USER, ASSISTANT = range(4)  # first letters of roles; also the states after such a turn, 0 at the start
LETTERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEEDED = (USER, USER, ASSISTANT, USER)  # the role to insert or to give, by state
FOLLOWS = {(0, SYSTEM), (0, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
INSERTED_AT_END = (0, 2, 1, 0)
BROKEN_OFF, UNUSABLE = 4, 8  # added to the letter of a turn
_NEVER = float("inf")
_Moves = list[list[tuple[float, str]]]


def _moves(turn: int) -> _Moves:
    """Cost and edits of the cheapest way from each state to each state over one turn: up to
    two insertions, then what is done to the turn itself."""
    best = [[(_NEVER, "")] * 4 for _ in range(4)]
    extra = 1 if turn & BROKEN_OFF else 0
    for before in range(4):
        state = before
        for inserted in range(3):
            ways = [(state, 3, "D")]
            if not turn & UNUSABLE:
                ways.append((NEEDED[state], 2 + extra, "R"))
                if (state, turn & 3) in FOLLOWS:
                    ways.append((turn & 3, extra, "K"))
            for after, cost, edit in ways:
                way = (2 * inserted + cost, "I" * inserted + edit)
                best[before][after] = min(best[before][after], way)
            state = NEEDED[state]
    return best


MOVES = [_moves(turn) for turn in range(16)]


def _forward(turns: bytes, state: int) -> tuple[list[float], list[int]]:
    """Least cost from `state` to each state over all turns, and the alphabetical order of the
    edits that reach them. No edits of this kind begin with those of another state."""
    costs, order = [_NEVER] * 4, [0] * 4
    costs[state] = 0
    for turn in turns:
        moves = MOVES[turn]
        ways = [min((costs[a] + moves[a][b][0], order[a], moves[a][b][1]) for a in range(4)) for b in range(4)]
        places = sorted(range(4), key=lambda b: ways[b][1:])
        costs = [way[0] for way in ways]
        order = [places.index(b) for b in range(4)]
    return costs, order


def _backward(turns: bytes, ends: list[float]) -> list[float]:
    """Least cost from each state over all turns, given the cost of ending in each state."""
    for turn in reversed(turns):
        ends = [min(cost + end for (cost, _), end in zip(row, ends, strict=True)) for row in MOVES[turn]]
    return ends


def _solve(turns: bytes, state: int, ends: list[float]) -> str:
    if len(turns) == 1:
        ways = zip(MOVES[turns[0]][state], ends, strict=True)
        return min((cost + end, edits) for (cost, edits), end in ways)[1]
    middle = len(turns) // 2
    costs, order = _forward(turns[:middle], state)
    rest = _backward(turns[middle:], ends)
    crossing = min(range(4), key=lambda s: (costs[s] + rest[s], order[s]))
    return _solve(turns[:middle], state, [0 if s == crossing else _NEVER for s in range(4)]) + _solve(
        turns[middle:], crossing, ends)


def _audit(turns: bytes) -> tuple[int, str]:
    ends = [2.0 * n for n in INSERTED_AT_END]
    if not turns:
        return 0, ""
    edits, state, at = _solve(turns, 0, ends), 0, 0
    for edit in edits:
        state = _after(state, edit, turns[at] & 3)
        at += edit != "I"
    return int(_backward(turns, ends)[0]), edits + "I" * INSERTED_AT_END[state]


_short_audit = lru_cache(100_000)(_audit)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Total cost and the edits in order, for turns given as the number of their role's first
    letter plus BROKEN_OFF or UNUSABLE."""
    return _short_audit(turns) if len(turns) <= 16 else _audit(turns)


def _after(state: int, edit: str, letter: int) -> int:
    return state if edit == "D" else letter if edit == "K" else NEEDED[state]


def _repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every edit; deleted turns are told with what they held."""
    state = 0
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        state = _after(state, edit, LETTERS.get(role[:1], OTHER))
        yield edit, (("", "system", "user", "assistant")[state] if edit in "IR" else role), text


class Conversation:
    """One conversation's faults and cheapest edits; `turns` yields the repaired turns once."""

    def __init__(self, conv_id: int, rows: Iterator[tuple]):
        """`rows`: (conv_id, with_text, turn, role, text, content, fault), all rows without texts
        first."""
        self.conv_id = conv_id
        parts = groupby(rows, itemgetter(1))
        letters, faults, contents = bytearray(), bytearray(), array("q")
        low = high = None
        distinct = 0
        for _, _, turn, role, _, content, fault in next(parts)[1]:
            letters.append(LETTERS.get(role[:1], OTHER))
            faults.append(fault)
            contents.append(content)
            if turn is not None and turn != high:  # turns rise
                low, high, distinct = turn if low is None else low, turn, distinct + 1
        self.gaps = high - low + 1 - distinct if distinct else 0
        letter, fault = np.frombuffer(letters, np.uint8), np.frombuffer(faults, np.uint8)
        repeated = np.ones(len(letter), bool)
        repeated[np.unique(np.frombuffer(contents, np.int64), return_index=True)[1]] = False
        blank = fault == UNUSABLE
        broken = (fault == BROKEN_OFF) & ~repeated
        self.blank, self.duplicate, self.truncated = (int(x.sum()) for x in (blank, repeated & ~blank, broken))
        pairs = letter[:-1].astype(int) * 4 + letter[1:]
        legal = [a * 4 + b for a, b in FOLLOWS if a]
        self.illegal = int((~np.isin(pairs, legal)).sum())
        turns = letter + BROKEN_OFF * broken + UNUSABLE * (blank | repeated)
        self.cost, self.audit = cheapest_edits(turns.astype(np.uint8).tobytes())
        self.turns = _repaired(self.audit, ((row[3], row[4]) for row in next(parts)[1]))


def _over_conversations(conversations: DataFrame, describe: Callable[[Conversation], Iterator[tuple]],
                        columns: str) -> DataFrame:
    """The rows that `describe` yields for each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.substring(F.rtrim(text, F.lit(SPACES)), -1, 1)
    fault = F.when(last == "", UNUSABLE).when(~last.isin(".", "!", "?"), BROKEN_OFF).otherwise(0)
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text"), "turn", "role", "text",
        F.xxhash64("role", "text").alias("content"), fault.cast("int").alias("fault"))
    rows = rows.withColumn("text", F.when(F.col("with_text"), F.col("text")))
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "with_text", F.asc_nulls_first("turn"), "role", "content")
    kinds = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                       for name, kind in (part.split() for part in columns.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = (row for conv_id, own in groupby(rows, itemgetter(0)) for row in describe(Conversation(conv_id, own)))
        while part := list(islice(found, 200)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*part, strict=True), kinds.types, strict=True)], schema=kinds)

    return ordered.mapInArrow(read, columns)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): every edit of every conversation of `conversations`
    (conv_id, turn, role, text), numbered from 0. Rows other than those with edit D, in order, are
    the repaired conversation.

    Turns are ordered by `turn`, nulls first; those that share a number by role and then by a
    hash. A null role or text counts as an empty one, an empty role as none that may be kept.
    A repeated row is a duplicate turn. Other columns are ignored.
    """
    return _over_conversations(
        conversations, lambda own: ((own.conv_id, place, *turn) for place, turn in enumerate(own.turns)),
        "conv_id long, place long, edit string, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation, read as `repair_conversations` does: missing turn numbers
    (gaps), blank, duplicate and truncated turns, neighbours in an order that the rules don't
    allow (illegal), the least cost, its edits in order (audit), and the SHA-256 of the repaired
    `role:text` lines."""

    def describe(own: Conversation) -> Iterator[tuple]:
        digest, between = hashlib.sha256(), b""
        for edit, role, text in own.turns:
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                between = b"\n"
        yield (own.conv_id, own.gaps, own.blank, own.duplicate, own.truncated, own.illegal, own.cost, own.audit,
               digest.hexdigest())

    return _over_conversations(
        conversations, describe, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string, repaired_sha256 string")
