"""The repair of conversations against a search over all repairs. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def faults_of(turns):
    """The first fault of each (role, text), in order."""
    found, seen = [], set()
    for role, text in turns:
        visible = text.strip(" \t\n\r\x0b\x0c")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Least cost, then least audit, over all repairs: (cost, audit, repaired turns). Searched by cost, so it ends."""
    faults = faults_of(turns)
    todo = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, kept = heapq.heappop(todo)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, kept
        if not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(todo, (cost + 2, audit + "I", at, roles + role[0], (*kept, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(todo, (cost + 3, audit + "D", at + 1, roles, kept))
            if fault in (None, "truncated"):
                more = fault == "truncated"
                heapq.heappush(todo, (cost + more, audit + "K", at + 1, roles + (role[:1] or "?"), (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(todo, (cost + 2 + more, audit + "R", at + 1, roles + new[0], (*kept, (new, text))))


def expected(rows):
    """The report of one conversation, from (turn, role, text) in order."""
    turns = [(role, text) for _, role, text in rows]
    faults = faults_of(turns)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, kept = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


ROLES = st.sampled_from(["user", "assistant", "system", "tool"])
TURNS = st.lists(st.tuples(ROLES, st.sampled_from(["Yes.", "No!", "why", " ", "So.\n"])), min_size=1, max_size=6)


@settings(max_examples=150, deadline=None)
@given(TURNS)
def test_audit_is_the_least_of_the_cheapest(turns):
    marks = bytearray()
    for (role, _), fault in zip(turns, faults_of(turns), strict=True):
        mark = "sua".find(role[0]) if role[0] in "sua" else 3
        marks.append(8 if fault in ("blank", "duplicate") else mark + 4 * (fault == "truncated"))
    assert conversations.cheapest_audit(marks) == cheapest(turns)[1]


def test_reports_follow_the_turns(spark):
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello.")],
        2: [(0, "user", "One."), (0, "user", "One."), (3, "user", "Two"), (4, "assistant", "\t")],
        3: [(None, "assistant", "Hm."), (None, "user", "Hm."), (3, "user", "")],
        4: [(7, "", "No role."), (9, "system", "Late.")],
        5: [(5, "system", "Alone.")],
        None: [(1, "user", "Whose?"), (2, "assistant", "Nobody's.")],
    }
    rows = [(conv, *row, "x") for conv, talk in talks.items() for row in talk]
    frame = spark.createDataFrame(rows[::-1], SCHEMA)
    found = {r.conv_id: tuple(r[1:]) for r in conversations.report_conversations(frame).collect()}
    assert found == {conv: expected(talk) for conv, talk in talks.items()}
    assert found[1][:7] == (0, 0, 0, 0, 0, 0, "KKK")
    edits = conversations.repair_conversations(frame).collect()
    assert [(r.role, r.text) for r in sorted(edits, key=lambda r: r.place) if r.conv_id == 2 and r.edit != "D"] == list(cheapest([t[1:] for t in talks[2]])[2])


def test_nulls_and_empty_tables(spark):
    rows = [(1, 0, None, "Hello."), (1, 1, "user", None), (2, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversations.report_conversations(frame).collect()}
    assert (found[1].blank, found[2].blank, found[2].audit, found[2].cost) == (1, 1, "D", 3)
    assert conversations.report_conversations(frame.where("false")).count() == 0
    assert conversations.repair_conversations(frame.where("false")).count() == 0


def test_a_long_conversation_is_repaired_in_pieces(spark):
    # Sound but for one turn in a hundred, which has the wrong role.
    rows = [(1, k, "user" if k % 2 == 0 or k % 100 == 51 else "assistant", f"Turn {k}.") for k in range(20_000)]
    report = conversations.report_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (report.cost, report.illegal, len(report.audit), report.audit.count("R")) == (400, 400, 20_000, 200)
