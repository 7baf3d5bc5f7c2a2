"""Conversation repair against a plain search, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from starloom.llm.conversations import Edits, Repair, conversation_reports, parting, repaired_turns

FAULTS = (None, None, None, "truncated", "duplicate", "blank")


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best repair, trying every edit at every turn."""

    @cache
    def rest(i: int, ends: str, inserts: int) -> tuple[int, str]:
        found = []
        nexts = {"": "su", "s": "u", "u": "a", "a": "u"}[ends]

        def go(cost, letter, j, end, k=0):
            tail = rest(j, end, k)
            found.append((cost + tail[0], letter + tail[1]))

        if inserts < 2:
            for role in nexts.replace("s", ""):
                go(3, "I", i, role, inserts + 1)
        if i == len(turns):
            return min([*found, (0, "")] if ends in ("", "a") else found or [(10**6, "")])
        initial, fault = turns[i]
        go(4, "D", i + 1, ends)
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            if initial in nexts:
                go(extra, "K", i + 1, initial)
            for role in nexts.replace("s", ""):
                go(3 + extra, "R", i + 1, role)
        return min(found)

    return rest(0, "", 0)


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(1)
    for n in [0, 1, 2, 3] * 50 + [rng.randint(4, 150) for _ in range(300)]:
        common = rng.choice(["ua", "uas", "sx", "uax "])
        turns = [(rng.choice(common), rng.choice(FAULTS)) for _ in range(n)]
        repair, letters = Repair(), ""
        for i, turn in enumerate(turns):
            repair.add(*turn)
            if i % 7 == 6:
                letters += repair.settle()
        cost, last = repair.finish()
        assert (cost, letters + last) == cheapest(turns), turns


def test_long_conversations_leave_little_unsettled():
    repair = Repair()
    for i in range(5000):
        repair.add("ua"[i % 2], FAULTS[i % 6])
        if i % 64 == 63:
            repair.settle()
            assert max(n.depth for _, n in repair.best.values()) < 10


def test_lists_part_where_their_letters_differ():
    a = b = Edits()
    for i in range(100):
        a, b = Edits(a, "K"), Edits(b, "D" if i == 41 else "K")
    x, y = parting(a, b)
    assert (x.depth, x.letter, y.letter) == (42, "K", "D")


TURNS = "conv_id long, turn long, role string, text string, fault int, step int"


def test_reports(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 3, "user", "Hi!"), (2, 3, "user", "Hi!"), (2, 9, "assistant", "cut of"), (2, None, "user", " \n"),
        (3, 1, None, None), (4, 1, "assistant", "Alone? \t"), (5, None, "user", "Né."), (5, None, "assistant", "So. "), (None, 1, "user", "x"),
    ]
    turns = spark.createDataFrame([(*r, 7, 8) for r in rows], TURNS).repartition(4)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_reports(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (5, 1, 1, 1, 2, 11, "DKDK", digest("user:Hi!", "assistant:cut of")),
        3: (0, 1, 0, 0, 0, 4, "D", digest()),
        4: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Alone? \t")),
        5: (0, 0, 0, 0, 0, 6, "IKKI", digest("user:", "assistant:So. ", "user:Né.", "assistant:")),
        6: (0, 0, 0, 0, 0, 0, "", digest()),
    }
    edits = repaired_turns(turns).where("conv_id = 4").orderBy("step").collect()
    assert [(e.edit, e.role, e.new_role, e.text) for e in edits] == [("I", None, "user", ""), ("K", "assistant", "assistant", "Alone? \t")]
    assert conversation_reports(turns.limit(0)).count() == 0


def test_one_long_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)] + [(1, 3000, "user", "Turn 4.")]
    got = conversation_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.duplicate, r.cost, r.audit) for r in got] == [(1, 4, "K" * 3000 + "D")]
