"""Conversation repair against all repairs that there are, on turns made up here."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from fleetspark.llm import conversations
from fleetspark.llm.conversations import repair, repair_conversations, repair_report

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def best_repair(initials: str, faults: str) -> tuple[int, str]:
    """The least (cost, edits) of all ways on from every turn and last role."""
    @lru_cache(None)
    def rest(k, last, inserted):
        found = [(0, "")] if k == len(initials) and last in ("", "a") else []
        steps = [(2, "I", k, NEXT[last], inserted + 1)] if inserted < 3 else []
        if k < len(initials):
            steps.append((3, "D", k + 1, last, 0))
            if faults[k] not in "bd":
                late = int(faults[k] == "t")
                steps.append((2 + late, "R", k + 1, NEXT[last], 0))
                if initials[k] == NEXT[last] or initials[k] == "s" and last == "":
                    steps.append((late, "K", k + 1, initials[k], 0))
        for cost, edit, *then in steps:
            more, edits = rest(*then)
            found.append((cost + more, edit + edits))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


@pytest.mark.parametrize("piece", [1, 3, 256])
def test_repairs_are_the_cheapest_and_first(piece, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece)
    rnd = random.Random(piece)
    for _ in range(800):
        n = rnd.randint(1, 12)
        initials, faults = "".join(rnd.choices("suauat", k=n)), "".join(rnd.choices("    bdt", k=n))
        steps = list(repair([{"role": i, "text": "", "turn": k, "fault": f} for k, (i, f) in enumerate(zip(initials, faults))]))
        assert (sum(s[1] for s in steps), "".join(s[0] for s in steps)) == best_repair(initials, faults), (initials, faults)
        assert re.fullmatch("(s?(ua)+)?", "".join(s[2][0] for s in steps if s[2] is not None))


def expected_report(turns) -> tuple:
    """The report of one conversation in plain Python; ``turns`` are (turn, role, text)."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), ""
    for _, role, text in turns:
        marks = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults += "b" if not marks else "d" if (role, text) in seen else " " if marks[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    cost, edits = best_repair("".join(i or " " for i in initials), faults)
    lines, rest, last = [], iter(turns), ""
    for edit in edits:
        _, role, text = (None, None, "") if edit == "I" else next(rest)
        if edit != "D":
            role = role if edit == "K" else {"u": "user", "a": "assistant"}[NEXT[last]]
            lines.append(f"{role}:{text}")
            last = role[0]
    numbers = {t for t, _, _ in turns if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


# Turns made up for the test, with every kind of fault.
TURNS = {
    1: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So.")],
    2: [(5, "user", "Why?"), (2, "user", "Why?"), (3, None, "what"), (None, "assistant", None), (9, "assistant", "cut off")],
    3: [(1, "user", "One."), (1, "user", "One."), (1, "user", "Another. \n")],
    4: [(None, "tool", "1"), (None, "", "x."), (-4, "system", "Late.")],
    None: [(0, "assistant", "Ünï. " * 3000)],
}


def test_reports(spark):
    turns = spark.createDataFrame([(c, *t, 1) for c, rows in TURNS.items() for t in rows],
                                  "conv_id long, turn long, role string, text string, copy int")
    known = spark.createDataFrame([(c,) for c in (*TURNS, 8, 8)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns.repartition(5), known).collect()}
    assert got == {**{c: expected_report(rows) for c, rows in TURNS.items()}, 8: expected_report([])}


def test_steps_hold_the_repaired_turns(spark):
    turns = spark.createDataFrame([(7, 1, "user", "Why?"), (7, 2, "user", "How?"), (7, 2, "user", " ")],
                                  "conv_id int, turn int, role string, text string")
    got = [tuple(r) for r in repair_conversations(turns).select("step", "edit", "role", "text", "old_role", "fault").collect()]
    assert got == [(1, "K", "user", "Why?", "user", None), (2, "D", None, None, "user", "blank"),
                   (3, "R", "assistant", "How?", "user", None)]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none, none).count() == 0
