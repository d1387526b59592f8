"""Repair of conversations against a search of all edits."""

from __future__ import annotations

import functools
import hashlib
import random

import pytest

from granary.llm.conversation_repair import audit_turns, block_tables, conversation_digests, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string, nth int"


def cheapest(turns: bytes) -> tuple[int, str]:
    """Least cost and first edits in ASCII order, by trying every edit."""
    due = {0: 2, 1: 2, 2: 3, 3: 2}

    @functools.cache
    def best(at: int, state: int, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(turns) and state in (0, 3) else []
        if inserted < 3:
            found.append(after(5, "I", best(at, due[state], inserted + 1)))
        if at < len(turns):
            found.append(after(2, "D", best(at + 1, state, 0)))
            if turns[at]:
                role, extra = (turns[at] - 1) // 2, 5 * ((turns[at] - 1) % 2)
                found.append(after(1 + extra, "R", best(at + 1, due[state], 0)))
                if role == due[state] or (role, state) == (1, 0):
                    found.append(after(extra, "K", best(at + 1, role, 0)))
        return min(found, default=(10**9, ""))

    def after(cost: int, letter: str, rest: tuple[int, str]) -> tuple[int, str]:
        return cost + rest[0], letter + rest[1]

    return best(0, 0, 0)


def test_edits_are_the_cheapest_and_first_of_equals():
    rng = random.Random(1)
    for n in [*range(12), *[17] * 300, 41]:
        turns = bytes(rng.choices(range(9), k=n))
        assert block_tables().repair(turns) == cheapest(turns)


@pytest.fixture(scope="module")
def repaired(spark):
    # Conversations made up for the test; two columns have names that clash with the operator's own.
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", "And"),
        (2, None, None, None), (2, None, "user", " \n"), (2, 3, "system", "Be kind. "), (2, 4, "assistant", "Yes!"),
        (3, 0, "system", "Only this."),
        (None, 0, "user", "A?"), (None, 1, "user", "B."),
    ]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA).repartition(3)
    audits = audit_turns(turns)
    return audits, repair_turns(turns, audits)


def test_each_conversation_is_audited(repaired):
    found = {r.conv_id: tuple(r)[1:] for r in repaired[0].collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDD"),
        2: (0, 2, 0, 0, 3, 5, "DDRK"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
    }


def test_turns_are_repaired_in_order(repaired):
    rows = repaired[1].collect()
    by_conversation = {c: [(r.role, r.text) for r in sorted((r for r in rows if r.conv_id == c), key=lambda r: r.place)] for c in {r.conv_id for r in rows}}
    expected = {1: [("user", "Hello?"), ("assistant", "Hi.")], None: [("user", "A?"), ("assistant", "B.")]}
    assert {c: by_conversation.get(c) for c in expected} == expected
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired[1]).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest() for c, turns in by_conversation.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_turns(empty).count() == 0
    assert conversation_digests(repair_turns(empty, audit_turns(empty))).count() == 0
