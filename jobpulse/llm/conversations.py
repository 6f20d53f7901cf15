"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn. The repair takes the cheapest edits that make it one: keep, reassign or
delete a turn, or insert an empty one. They are found by iterative-deepening A*: depth-first
search under a rising bound on the cost, which never holds more than one path and a table of
the states that failed.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space is what separates words: the space and the controls from tab to carriage return.
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
SENTENCE_END = ".!?"

#: What an edit costs. Leaving a truncated turn in costs one more.
REASSIGN, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: How far a conversation has come, by its last role: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
#: Whose turn may be inserted or reassigned next.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}

#: Turns searched at once. Longer conversations are searched from their end, block by block.
BLOCK = 32


def fault(role: str, text: str, seen: set) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated. Adds the turn to seen."""
    visible = VISIBLE.findall(text[-100:]) or VISIBLE.findall(text)
    repeated = (role, text) in seen
    seen.add((role, text))
    if not visible:
        return "blank"
    if repeated:
        return "duplicate"
    return None if visible[-1] in SENTENCE_END else "truncated"


def search(turns: list[tuple[int | None, str | None]], state: int, to_go: dict[int, int]) -> tuple[int, str, int]:
    """The cheapest edits of some turns (role, fault): their cost with what follows, initials, last state.

    to_go says what the turns after these cost from each state. Edits are tried in the order
    of their initials (D, I, K, R), so of equally cheap ones the alphabetically first are found.
    """
    least = [min(to_go.values())]  # what the turns from each on cost at least
    for _, wrong in reversed(turns):
        least.append(least[-1] + (DELETE if wrong in ("blank", "duplicate") else TRUNCATED if wrong else 0))
    least.reverse()
    last = to_go.keys() == set(COMPLETE)  # nothing follows: turns may be inserted at the end
    bound = least[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        beyond = []

        def visit(i: int, state: int, left: int) -> tuple[str, int] | None:
            if i == len(turns) and state in to_go and to_go[state] <= left:
                return "", state
            if i == len(turns) and not last:
                beyond.append(to_go[state] - left)
                return None
            if least[i] > left:
                beyond.append(least[i] - left)
                return None
            if failed.get((i, state), -1) >= left:
                return None
            failed[i, state] = left
            steps = []
            role, wrong = turns[i] if i < len(turns) else (None, None)
            if i < len(turns):
                steps.append(("D", DELETE, i + 1, state))
            steps.append(("I", INSERT, i, NEXT[state]))
            if i < len(turns) and wrong not in ("blank", "duplicate"):
                extra = TRUNCATED if wrong else 0
                if role == NEXT[state] or (role, state) == (SYSTEM, START):
                    steps.append(("K", extra, i + 1, role))
                steps.append(("R", REASSIGN + extra, i + 1, NEXT[state]))
            for initial, cost, j, new in steps:
                if cost > left:
                    beyond.append(cost - left)
                elif found := visit(j, new, left - cost):
                    return initial + found[0], found[1]
            return None

        if found := visit(0, state, bound):
            return bound, *found
        bound += min(beyond)


def edits(turns: list[tuple[int | None, str | None]]) -> tuple[int, str]:
    """The cost and initials of the cheapest edits of a whole conversation.

    The last block is searched from every state it may start in, then the one before it
    with those costs, and so on, so time grows with the number of turns, not its square.
    """
    starts = range(0, len(turns), BLOCK) or [0]
    to_go, paths = dict.fromkeys(COMPLETE, 0), []
    for start in reversed(starts):
        block = turns[start : start + BLOCK]
        found = {state: search(block, state, to_go) for state in ((START,) if start == 0 else NEXT)}
        to_go = {state: cost for state, (cost, _, _) in found.items()}
        paths.append(found)
    state, audit = START, ""
    for found in reversed(paths):
        _, some, state = found[state]
        audit += some
    return to_go[START], audit


def apply(turns: list[dict], audit: str) -> list[dict]:
    """The turns (role, text) after the edits with these initials."""
    out, state, rest = [], START, iter(turns)
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(rest)
        if edit != "D":
            role = turn["role"] if edit == "K" else NAMES[NEXT[state]]
            out.append({"role": role, "text": turn["text"]})
            state = INITIALS[role[0]]
    return out


def repair_one(turns: list[dict]) -> dict:
    numbers = {turn["turn"] for turn in turns} - {None}
    seen: set = set()
    faults = [fault(turn["role"], turn["text"], seen) for turn in turns]
    roles = [INITIALS.get(turn["role"][:1]) for turn in turns]
    cost, audit = edits(list(zip(roles, faults)))
    allowed = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in allowed for pair in zip(roles, roles[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": apply(turns, audit),
    }


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_TYPES = [*[pa.int64()] * 6, pa.string(), _TURNS]


def repair(rows: DataFrame) -> DataFrame:
    """One row per conversation of rows (conv_id, turn, role, text), with its faults and repair.

    - gaps: numbers missing between the first turn and the last
    - blank, duplicate, truncated: turns by their first fault: nothing visible in them; role
      and text seen earlier; no full stop, exclamation or question mark at the end
    - illegal: neighbours whose roles can't follow each other
    - cost, audit: what the cheapest edits cost, and their initials: K keeps a turn, R gives
      it to the role that is due, D deletes it, I inserts an empty one. Blank and duplicate
      turns are always deleted. Of equally cheap edits the alphabetically first are taken.
    - repaired: the turns (role, text) after the edits

    Turns are taken in the order of turn, nulls first, then of role and text. A null role or
    text counts as one space; other columns are ignored. A conversation is repaired as a
    whole, so a task must be able to hold its longest one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                found = [repair_one(turns) for turns in some.column("turns").to_pylist()]
                columns = [pa.array([row[name] for row in found], kind) for name, kind in zip(found[0], _TYPES)]
                yield pa.RecordBatch.from_arrays([some.column(0), *columns], ["conv_id", *found[0]])

    conv_id = rows.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(repaired, f"conv_id {conv_id}, {RESULT}")
