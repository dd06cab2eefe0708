"""Repair the order of roles in damaged conversations with the cheapest edits.

A sound conversation is an optional system message followed by pairs of a user's
and an assistant's message.  The ways to reach one form a lattice: its nodes are a
number of rows read and the role written last, its steps are edits.  Two searches,
from the start and from the end, each take the cheapest open node first and meet
in between.

Conversations are read as a sorted stream, a section at a time.  For each role that
a section can end with, only the best edits so far are kept, so a conversation of
any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SECTION_ROWS = 64
WHITE = " \t\n\x0b\x0c\r"

# What was written last.  A conversation may end with nothing at all or an assistant's message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WRITTEN = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


class Message(NamedTuple):
    role: str
    text: str
    fault: str | None

    @property
    def kind(self) -> tuple[str, bool, bool]:
        return self.role[:1], self.fault in ("blank", "duplicate"), self.fault == "truncated"


@lru_cache(maxsize=4096)
def _steps(kind: tuple[str, bool, bool] | None) -> tuple[list, list]:
    """Edits of one row (of no row: insertions) as (letter, cost, state), by the state before them and by the one after."""
    if kind is None:
        edits = [("I", INSERT, s, WRITTEN[s]) for s in WRITTEN]
    else:
        initial, unusable, truncated = kind
        edits = [("D", DELETE, s, s) for s in WRITTEN]
        if not unusable:
            edits += [("K", TRUNCATED * truncated, s, FOLLOWS[s, initial]) for s in WRITTEN if (s, initial) in FOLLOWS]
            edits += [("R", REROLE + TRUNCATED * truncated, s, WRITTEN[s]) for s in WRITTEN]
    return tuple([[(letter, cost, e[1 - side]) for letter, cost, *e in edits if e[side] == s] for s in WRITTEN] for side in (0, 1))


def cheapest_edits(rows: Sequence[tuple[str, bool, bool]], start: int, ends: Sequence[int]) -> tuple[int, str] | None:
    """Least cost, and of the edits at that cost the alphabetically first, that lead from state ``start`` to one of ``ends``.

    Each row is (first letter of its role, must be deleted, is truncated).
    """
    n = len(rows)
    # Without cost, steps only lead from row to row. So of nodes at equal cost, those with fewer rows behind them come first.
    heaps: tuple[list, list] = ([(0, 0, start)], [(0, -n, end) for end in sorted(ends)])
    labels: tuple[dict, dict] = ({(0, start): (0, "")}, {(n, end): (0, "") for end in ends})
    done: tuple[dict, dict] = ({}, {})
    best = None

    def join(side: int, label: tuple[int, str], other: tuple[int, str]) -> tuple[int, str]:
        return label[0] + other[0], label[1] + other[1] if side == 0 else other[1] + label[1]

    while heaps[0] or heaps[1]:
        reached = [h[0][0] if h else 0 for h in heaps]
        if best is not None and sum(reached) > best[0]:
            break  # all crossings at the least cost have been seen
        side = 0 if heaps[0] and (not heaps[1] or reached[0] <= reached[1]) else 1
        _, at, state = heappop(heaps[side])
        at = abs(at)
        if (at, state) in done[side]:
            continue
        label = done[side][at, state] = labels[side][at, state]
        crossings = [join(side, label, done[1 - side][at, state])] if (at, state) in done[1 - side] else []
        row = at if side == 0 else at - 1
        steps = [(at, s) for s in _steps(None)[side][state]]
        if 0 <= row < n:
            steps += [(at + 1 - 2 * side, s) for s in _steps(rows[row])[side][state]]
        for to, (letter, cost, after) in steps:
            longer = label[0] + cost, label[1] + letter if side == 0 else letter + label[1]
            if (to, after) in done[1 - side]:
                crossings.append(join(side, longer, done[1 - side][to, after]))
            known = labels[side].get((to, after))
            if known is None or longer < known:
                labels[side][to, after] = longer
                if known is None or longer[0] < known[0]:
                    heappush(heaps[side], (longer[0], to if side == 0 else -to, after))
        best = min(crossings + ([best] if best else []), default=None)
    return best


def edited(messages: Iterable[Message], audit: str, state: int = NOTHING) -> Iterator[tuple[str, str]]:
    """Role and text of each message after the edits."""
    rows = iter(messages)
    for letter in audit:
        message = None if letter == "I" else next(rows)
        if letter == "D":
            continue
        state = FOLLOWS[state, message.role[:1]] if letter == "K" else WRITTEN[state]
        yield message.role if letter == "K" else ROLES[state], message.text if message else ""


class _Repair:
    """Best edits of the conversation read so far."""

    def __init__(self):
        # By what was written last: cost, audit, digest of the repaired text, whether that has a message.
        self.best = {NOTHING: (0, "", hashlib.sha256(), False)}
        self.section: list[Message] = []
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.last: tuple | None = None
        self.first_turn = self.last_turn = None
        self.turns = 0

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        """Take the next row; ``repeated`` says that an earlier turn has the same role and text."""
        if len(self.section) == SECTION_ROWS:
            self.close((NOTHING, SYSTEM, USER, ASSISTANT))
        bare = text.rstrip(WHITE)
        same = self.last == (turn, role, text)
        fault = "blank" if not bare else "duplicate" if repeated or same else "truncated" if bare[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += self.last is not None and self.last[1][:1] + role[:1] not in ("su", "ua", "au")
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        self.last = turn, role, text
        self.section.append(Message(role, text, fault))

    def close(self, ends: Sequence[int]) -> None:
        """Extend the best edits over the section, once for each state that it may end in."""
        kinds, after = [m.kind for m in self.section], {}
        for end in ends:
            ways = []
            for start, (cost, audit, *_) in self.best.items():
                if found := cheapest_edits(kinds, start, (end,)):
                    ways.append((cost + found[0], audit + found[1], start, found[1]))
            if ways:
                cost, audit, start, new = min(ways)
                digest, begun = self.best[start][2].copy(), self.best[start][3]
                for role, text in edited(self.section, new, start):
                    digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                    begun = True
                after[end] = cost, audit, digest, begun
        self.best, self.section = after, []

    def report(self) -> list:
        self.close(COMPLETE)
        cost, audit, digest, _ = min(self.best.values(), key=lambda b: b[:2])
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return [gaps, *self.counts.values(), cost, audit, digest.hexdigest()]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *(c.split()[0] for c in REPORT.split(", "))]
    key, repair, found, types = None, None, [], None

    def packed() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
        for conv_id, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "repeated"))):
            if repair is None or conv_id != key:
                if repair:
                    found.append([key, *repair.report()])
                key, repair = conv_id, _Repair()
            repair.read(*row)
        if found:
            yield packed()
            found = []
    if repair:
        found.append([key, *repair.report()])
        yield packed()


def _ordered(conversations: DataFrame) -> DataFrame:
    """Rows with ``repeated``: whether an earlier turn of the conversation has the same role and text."""
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("message", F.md5(F.concat_ws(":", F.md5("role"), "text")))
    # A struct with a missing turn comes before all others, as such rows do in a conversation.
    turn = F.struct("turn")
    again = rows.groupBy(F.col("conv_id").alias("same_conv"), F.col("message").alias("same_message"))
    again = again.agg(F.min(turn).alias("first"), F.max(turn).alias("last")).where("first != last")
    rows = rows.join(again, F.col("conv_id").eqNullSafe(F.col("same_conv")) & (F.col("message") == F.col("same_message")), "left")
    return rows.select("conv_id", "turn", "role", "text", F.coalesce(F.col("first") < turn, F.lit(False)).alias("repeated"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, and the cheapest edits that repair it.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; a missing
    role or text counts as one space.  Rows are taken by turn, those without one
    first; rows of the same turn by role and text.  A row's first fault counts:
    blank, duplicate (an earlier row has its role and text), truncated (no full stop,
    exclamation or question mark at the end).

    Returns per conversation: conv_id; gaps, turns absent between the first and the
    last; blank, duplicate, truncated; illegal, neighbours whose roles can't follow
    each other; cost; audit, one letter per edit: (K)eep, (R)ename the role, (D)elete,
    (I)nsert an empty message; repaired_sha256 of the repaired ``role:text`` lines.
    Blank and duplicate rows are always deleted.  Of equally cheap audits the
    alphabetically first is taken.  An empty table gives an empty result; rows
    without a conv_id are one conversation.

    The digest of a conversation is made in one pass by one task, from a sorted
    stream: a very long one takes that task time, but no memory.
    """
    schema = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    rows = _ordered(conversations).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").mapInArrow(_reports, schema)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, state, position = "", 0, NOTHING, 0
    for batch in batches:
        out = []
        for conv_id, own, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if own is not None:
                audit, at, state, position = own, 0, NOTHING, 0
            # Insertions before the next row go with the row before them.
            stop = at + (own is None)
            while stop < len(audit) and audit[stop] == "I":
                stop += 1
            for new_role, new_text in edited([] if own is not None else [Message(role, text, None)], audit[at:stop], state):
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[new_role[0]]
                out.append((conv_id, position, new_role, new_text))
                position += 1
            at = stop
        if out:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["conv_id", "turn", "role", "text"])


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0, without gaps), role and text.

    ``plans`` is the result of ``plan_repairs`` for the same rows.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    audits = plans.select("conv_id", "audit", F.lit(0).alias("part"))
    stream = audits.unionByName(rows.withColumn("part", F.lit(1)), allowMissingColumns=True).repartition("conv_id")
    stream = stream.sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "text")
    schema = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, turn bigint, role string, text string"
    return stream.mapInArrow(_replay, schema)
