"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Turns can be kept, given another role or
deleted, and empty ones inserted.  Of the cheapest repairs, the one whose edits
(D, I, K, R) come first in ASCII order is taken.

The repair is found by depth-first branch and bound.  A node is the number of
turns dealt with and the role that may follow.  Bounds of the cost still to come
cut off branches that can't beat the best repair known, and a table holds for
every node the best way to it, so worse ways to it end there.

Conversations are dealt to tasks whole and read in order, a piece of their
turns at a time: for every state in which a piece can end, the best way there
goes on into the next piece.  What all of these have in common is written out
at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}

# What may follow: at the start, after a system turn, after a user's and after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Cost and edits that end a conversation in each state.
ENDINGS = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}

#: Turns searched together.  Shorter conversations are searched as a whole.
PIECE_TURNS = 256

FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}


def costs_to_come(initials: str, faults: str) -> list[tuple[int, int]]:
    """For every turn on, at least what the rest costs if a user's or an assistant's turn has to follow.

    It leaves out that a conversation may open with a system turn and that it
    mustn't end in one.
    """
    user = assistant = 0
    found = [(user, assistant)]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault in "bd":
            user, assistant = user + DELETE, assistant + DELETE
        else:
            late = TRUNCATED if fault == "t" else 0
            next_user = min(user + DELETE, assistant + late + (0 if initial == "u" else REROLE))
            next_assistant = min(assistant + DELETE, user + late + (0 if initial == "a" else REROLE))
            user, assistant = next_user, next_assistant
        user, assistant = min(user, assistant + INSERT), min(assistant, user + INSERT)
        found.append((user, assistant))
    return found[::-1]


def cheapest_edits(initials: str, faults: str, start: int, endings: dict[int, tuple[int, str]]) -> tuple[int, str] | None:
    """Cost and edits of the best repair of some turns that begins in ``start``; None if none ends as asked.

    ``initials`` has the first letter of every turn's role and ``faults`` the
    first letter of its fault or a space.  ``endings`` has the states to end
    in, with the cost and edits that each adds.
    """
    to_come = costs_to_come(initials, faults)
    last_system = initials.rfind("s")
    best, reached = None, {}
    stack = [(0, start, 0, "")]
    while stack:
        done, state, cost, edits = stack.pop()
        # A system turn may still open the conversation, which the costs to come leave out.
        spare = DELETE if state == START and done <= last_system else 0
        bound = cost + max(0, to_come[done][state == USER] - spare)
        if best and (bound > best[0] or bound == best[0] and edits > best[1][:len(edits)]):
            continue
        if (done, state) in reached and reached[done, state] <= (cost, edits):
            continue
        reached[done, state] = cost, edits
        if done == len(initials):
            if state in endings:
                found = cost + endings[state][0], edits + endings[state][1]
                best = min(best, found) if best else found
            continue
        initial, expected = initials[done], EXPECTED[state]
        ways = [(done + 1, state, cost + DELETE, edits + "D"), (done, AFTER[expected], cost + INSERT, edits + "I")]
        if faults[done] not in "bd":
            late = cost + (TRUNCATED if faults[done] == "t" else 0)
            if initial == expected or initial == "s" and state == START:
                ways.append((done + 1, AFTER[initial], late, edits + "K"))
            ways.append((done + 1, AFTER[expected], late + REROLE, edits + "R"))
        # The way that looks cheapest is followed first.
        stack.extend(sorted(ways, key=lambda way: (way[2] + to_come[way[0]][way[1] == USER], way[3]), reverse=True))
    return best


def _apply(edits: str, turns: list[dict], state: int) -> tuple[list[tuple], int]:
    """The steps that ``edits`` make of the first turns, and the state after them."""
    steps, place = [], 0
    for edit in edits:
        if edit == "I":
            role = ROLES[EXPECTED[state]]
            steps.append((edit, INSERT, role, "", None, None, None))
            state = AFTER[role[0]]
            continue
        turn = turns[place]
        place += 1
        old, fault = turn["role"], turn["fault"]
        if edit == "D":
            steps.append((edit, DELETE, None, None, turn["turn"], old, FAULTS.get(fault)))
            continue
        role = old if edit == "K" else ROLES[EXPECTED[state]]
        cost = (REROLE if edit == "R" else 0) + (TRUNCATED if fault == "t" else 0)
        steps.append((edit, cost, role, turn["text"], turn["turn"], old, FAULTS.get(fault)))
        state = AFTER[role[0]]
    return steps, state


def repair(turns: Iterable[dict]) -> Iterator[tuple]:
    """The steps that repair one conversation, in order, from its turns in order.

    Turns are held back only while it is open what becomes of them.
    """
    turns = iter(turns)
    piece, held, state = list(islice(turns, PIECE_TURNS)), [], START
    ways = {START: (0, "")}
    while piece:
        following = list(islice(turns, PIECE_TURNS))
        initials = "".join(t["role"][:1] or " " for t in piece)
        faults = "".join(t["fault"] for t in piece)
        held += piece
        ends = {}
        for goal, endings in ({s: {s: (0, "")} for s in EXPECTED} if following else {START: ENDINGS}).items():
            found = [(cost + more[0], edits + more[1]) for start, (cost, edits) in ways.items()
                     if (more := cheapest_edits(initials, faults, start, endings))]
            if found:
                ends[goal] = min(found)
        # Two inserted turns lead from one state to any that matters, and a system turn kept saves one deletion.
        most = min(cost for cost, _ in ends.values()) + 2 * INSERT + DELETE
        ends = {s: way for s, way in ends.items() if way[0] <= most}
        settled = commonprefix([edits for _, edits in ends.values()])
        steps, state = _apply(settled, held, state)
        yield from steps
        held = held[len(settled) - settled.count("I"):]
        ways = {s: (cost, edits[len(settled):]) for s, (cost, edits) in ends.items()}
        piece = following


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), PIECE_TURNS):
            yield from batch.slice(start, PIECE_TURNS).to_pylist()


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 1024)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _with_faults(turns: DataFrame) -> DataFrame:
    """Whole conversations in every task, their turns in order and marked with their first fault."""
    text = F.coalesce("text", F.lit(""))
    dealt = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         text.alias("text")).repartition("conv_id")
    # Runs where the turns are, as conversations lie in one task already.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("copy") > 1, "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise(" "))
    return dealt.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", "copy").drop("copy")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for every step that repairs the conversations of ``turns`` (conv_id, turn, role, text).

    A step has its number, edit (D, I, K or R) and cost, the role and text
    that the repaired conversation has there (null if deleted), and turn, old
    role and fault of the turn dealt with (null if inserted).  A turn's first
    fault counts: blank, duplicate of an earlier one's role and text, or
    truncated, without a closing mark at its end.  Blank turns and duplicates
    have to go.  Turns stand by number, nulls first, equal numbers by role and
    text.  Null roles and texts count as empty, a null conv_id as a
    conversation; other columns are left out.
    """
    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()),
                        ("fault", pa.string())])

    def steps(batches):
        found = ((name, number, *step) for name, rows in groupby(_rows(batches), itemgetter("conv_id"))
                 for number, step in enumerate(repair(rows), 1))
        return _in_batches(found, schema)

    return _with_faults(turns).mapInArrow(
        steps, f"conv_id {kind.simpleString()}, step long, edit string, cost long, role string, text string, "
               "turn long, old_role string, fault string")


def _report(steps: Iterable[dict]) -> tuple:
    """Counts, cost, edits and the repaired text's hash of one conversation."""
    faults, edits, digest = Counter(), [], sha256()
    cost = illegal = numbers = 0
    first = last = before = None
    separator = b""
    for step in steps:
        cost += step["cost"]
        edits.append(step["edit"])
        if step["role"] is not None:
            digest.update(separator + f"{step['role']}:{step['text']}".encode("utf-8", "replace"))
            separator = b"\n"
        if step["edit"] == "I":
            continue
        faults[step["fault"]] += 1
        initial = step["old_role"][:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if step["turn"] is not None and step["turn"] != last:
            first, last, numbers = step["turn"] if first is None else first, step["turn"], numbers + 1
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *(faults[f] for f in FAULTS.values()), illegal, cost, "".join(edits), digest.hexdigest()


REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
          "audit": "string", "repaired_sha256": "string"}


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``: what was wrong with its ``turns``, and their repair.

    gaps counts missing turn numbers, illegal the neighbours whose roles can't
    follow each other; audit has the edits in order, and repaired_sha256 the
    hash of the repaired turns as lines of role:text.  Conversations without
    turns have zeros, no edits and the hash of an empty text.
    """
    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)),
                        *((name, pa.int64() if t == "long" else pa.string()) for name, t in REPORT.items())])

    def reports(batches):
        return _in_batches(((name, *_report(steps)) for name, steps in groupby(_rows(batches), itemgetter("conv_id"))), schema)

    # Steps come in order from the task that repairs, so the reports are made there too.
    found = repair_conversations(turns).mapInArrow(
        reports, ", ".join([f"conv_id {kind.simpleString()}", *(f"{name} {t}" for name, t in REPORT.items())]))
    names = conversations.select(F.col("conv_id").alias("name")).distinct()
    missing = {"audit": "", "repaired_sha256": sha256().hexdigest()}
    return names.join(found, F.col("name").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("name").alias("conv_id"), *[F.coalesce(c, F.lit(missing.get(c, 0))).alias(c) for c in REPORT])
