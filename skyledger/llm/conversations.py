"""Repair of the structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in
pairs. Keeping a turn is free, giving it the role of user or assistant costs 2,
adding an empty turn 2 and deleting a turn 3; a kept turn whose text breaks off adds
1, and blank and repeated turns must go. Four states say which role may follow, so
the cheapest repair is a path through them. It is found by divide and conquer: the
costs from the front and from the back meet in the middle of the conversation, the
best crossing is fixed, and both halves are solved alone. No table of all turns and
states is kept.

Every turn passes through a task twice, first without and then with its text. The
repair is decided after the first pass, so a conversation of any length takes memory
for a mark and a digest per turn, never for its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_ADDED = ("u", "u", "a", "u")
_NAMES = {"u": "user", "a": "assistant"}
_SOUND_PAIRS = {"su", "ua", "au"}
# What is left to add after the last turn, by state.
_ENDS = {0: (0, ""), 1: (4, "II"), 2: (2, "I"), 3: (0, "")}
_PRICES = {"K": 0, "R": 2, "I": 2, "D": 3}
# A turn's mark: the place of its initial in _INITIALS, plus _CUT if its text breaks off; _LOST must be deleted.
_INITIALS = "sua"
_CUT, _LOST = 4, 8


def _steps(mark: int) -> list[list[tuple[int, int, str]]]:
    """For each state before a turn, the states after it with the least cost and edits of getting there."""
    role, cut = _INITIALS[mark % 4 : mark % 4 + 1], int(mark & _CUT > 0)
    steps = []
    for state in range(4):
        found: dict[int, tuple[int, str]] = {}
        for added in range(3):
            other = _ADDED[state]
            options = [(state, 3, "D")]
            if mark != _LOST:
                options.append((_NEXT[state, other], 2 + cut, "R"))
                if (state, role) in _NEXT:
                    options.append((_NEXT[state, role], cut, "K"))
            for end, cost, edit in options:
                path = (cost + 2 * added, "I" * added + edit)
                found[end] = min(found.get(end, path), path)
            state = _NEXT[state, other]
        steps.append([(end, *path) for end, path in found.items()])
    return steps


_STEPS = [_steps(mark) for mark in range(_LOST + 1)]


def _from_front(marks: memoryview, start: int) -> dict[int, tuple[int, int]]:
    """For each state that can be reached, the least cost and the rank of its least audit among the states.

    Audits of the same turns end with an edit of the last turn, so none begins
    another one and their order never changes later.
    """
    reached = {start: (0, 0)}
    for mark in marks:
        best: dict[int, tuple[int, int, str]] = {}
        for state, (cost, rank) in reached.items():
            for end, price, edits in _STEPS[mark][state]:
                path = (cost + price, rank, edits)
                if end not in best or path < best[end]:
                    best[end] = path
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return reached


def _from_back(marks: memoryview, ends: dict[int, tuple[int, str]]) -> list[int | None]:
    """For each state, the least cost of all turns from there to one of `ends`; None if none can be reached."""
    costs = [ends[state][0] if state in ends else None for state in range(4)]
    for mark in reversed(marks):
        costs = [min((p + costs[end] for end, p, _ in steps if costs[end] is not None), default=None) for steps in _STEPS[mark]]
    return costs


def cheapest_audit(marks: bytes | bytearray) -> str:
    """The edits of the cheapest repair, by initial: K keeps a turn, R changes its role, D deletes it, I adds one.

    Of several cheapest repairs, the one whose audit comes first in ASCII order.
    """
    audit = []
    todo = [(memoryview(marks), 0, _ENDS)] if marks else []
    while todo:
        turns, start, ends = todo.pop()
        if len(turns) == 1:
            paths = ((cost + ends[end][0], edits + ends[end][1]) for end, cost, edits in _STEPS[turns[0]][start] if end in ends)
            audit.append(min(paths)[1])
            continue
        half = len(turns) // 2
        rest = _from_back(turns[half:], ends)
        front = _from_front(turns[:half], start)
        _, _, crossing = min((cost + rest[state], rank, state) for state, (cost, rank) in front.items() if rest[state] is not None)
        todo += [(turns[half:], crossing, ends), (turns[:half], start, {crossing: (0, "")})]
    return "".join(audit)


class Edit(NamedTuple):
    """One edit of a conversation; an added turn has no turn number, fault or old role."""

    conv_id: int | None
    place: int
    edit: str
    fault: str | None
    turn: int | None
    old_role: str | None
    role: str
    text: str


class Report(NamedTuple):
    """What was wrong with a conversation and how it was repaired."""

    conv_id: int | None
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    repaired_sha256: str


_EDIT_SCHEMA = "conv_id long, place long, edit string, fault string, turn long, old_role string, role string, text string"
_REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_ROWS_PER_BATCH = 1024


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[Edit]:
    """The edits of all conversations, from rows in the order that `_twice` gives them."""
    current = None
    for batch in batches:
        for conv_id, full, turn, role, digest, fault, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current != (conv_id, full):
                if not full:
                    marks, faults, seen = bytearray(), bytearray(), set()
                else:
                    edits, state, place, row = iter(cheapest_audit(marks)), 0, 0, 0
                current = (conv_id, full)
            if not full:
                if fault != "blank" and digest in seen:
                    fault = "duplicate"
                seen.add(digest)
                mark = _INITIALS.find(role[:1]) if role else -1
                mark = 3 if mark < 0 else mark
                marks.append(_LOST if fault in ("blank", "duplicate") else mark + _CUT * (fault == "truncated"))
                faults.append(_FAULTS.index(fault))
                continue
            # The edits up to this turn, then those that follow the last turn.
            for edit in edits:
                new_role = _NAMES[_ADDED[state]]
                if edit == "I":
                    yield Edit(conv_id, place, edit, None, None, None, new_role, "")
                else:
                    new_role = role if edit in "KD" else new_role
                    yield Edit(conv_id, place, edit, _FAULTS[faults[row]], turn, role, new_role, text)
                place += 1
                state = state if edit == "D" else _NEXT[state, new_role[0]]
                if edit != "I" and row < len(marks) - 1:
                    break
            row += 1


_FAULTS = (None, "blank", "duplicate", "truncated")


def _reports(edits: Iterable[Edit]) -> Iterator[Report]:
    """One report per conversation, from its edits in order."""
    report, last = None, None
    for e in edits:
        if e.place == 0:
            if report:
                yield _finished(report, turns, audit, repaired)
            report = dict.fromkeys(Report._fields, 0) | {"conv_id": e.conv_id}
            turns, audit, repaired, last = [None, None, 0], [], None, None
        audit.append(e.edit)
        report["cost"] += _PRICES[e.edit] + (e.fault == "truncated" and e.edit != "D")
        if e.fault:
            report[e.fault] += 1
        if e.edit != "I":
            report["illegal"] += last is not None and last + e.old_role[:1] not in _SOUND_PAIRS
            last = e.old_role[:1]
            if e.turn is not None and e.turn != turns[1]:
                turns = [e.turn if turns[0] is None else turns[0], e.turn, turns[2] + 1]
        if e.edit != "D":
            line = f"{e.role}:{e.text}".encode()
            if repaired is None:
                repaired = hashlib.sha256(line)
            else:
                repaired.update(b"\n" + line)
    if report:
        yield _finished(report, turns, audit, repaired)


def _finished(report: dict, turns: list, audit: list[str], repaired) -> Report:
    first, last, distinct = turns
    gaps = last - first + 1 - distinct if distinct else 0
    digest = (repaired or hashlib.sha256()).hexdigest()
    return Report(**report | {"gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest})


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _ROWS_PER_BATCH)):
        columns = [pa.array(values, kind) for values, kind in zip(zip(*some, strict=True), schema.types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _arrow_schema(row: type, text: str) -> pa.Schema:
    return pa.schema([(name, pa.int64() if f"{name} long" in text else pa.string()) for name in row._fields])


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(_edits(batches), _arrow_schema(Edit, _EDIT_SCHEMA))


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(_reports(_edits(batches)), _arrow_schema(Report, _REPORT_SCHEMA))


def _twice(turns: DataFrame) -> DataFrame:
    """Every turn without and with its text, each conversation in one task: all turns without, then all with text."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    fault = F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    digest = F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text)))
    marked = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("full"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        digest.alias("digest"),
        fault.alias("fault"),
        text.alias("text"),
    ).withColumn("text", F.when(F.col("full"), F.col("text")))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "full", "turn", "role", "digest")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of each conversation; those with an edit other than D, by place, are the repaired conversation.

    `turns` needs conv_id, turn, role and text; other columns are ignored. Turns are
    taken by number, those without one first; equal numbers by role and a digest of
    the text. A null role or text counts as one space, so the turn is blank or has no
    known role. Turns without conv_id form one conversation. An empty table gives no rows.
    """
    return _twice(turns).mapInArrow(_repair, _EDIT_SCHEMA)


def report_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, the audit and a digest of its repair.

    gaps counts the missing turn numbers between the first and the last, illegal the
    neighbouring turns whose roles may not follow each other. The repaired text that
    the digest stands for has a line `role:text` for each turn. Odd rows are treated
    as in `repair_conversations`.
    """
    return _twice(turns).mapInArrow(_report, _REPORT_SCHEMA)
