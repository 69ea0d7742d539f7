"""Repair the order of roles in conversations at the least cost, and render them.

Legal conversations are an automaton: an optional system turn, then user and
assistant turns in alternation. Every turn is kept, merged into the one before
it, or relabelled, and empty turns may be inserted; each choice moves the
automaton on and has a cost. Dynamic programming over the four states finds
the cheapest repair of the whole conversation.

The turns of one conversation may lie in several partitions. Each partition
sums its part up as the cheapest way from every state to every other one; from
these small tables follow the states at the borders, and every partition
repairs its own part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.session import reliable_checkpoint

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {number: name for name, number in ROLES.items()}
# States that may follow each state.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5  # NAME: give a turn without a known role one
NEVER = float("inf")


def _moves(role: int | None) -> dict[tuple[int, int], tuple[float, str]]:
    """The cheapest way for a turn of a role to move the automaton from one state to another: cost and action."""
    moves = {}

    def offer(a, b, cost, action):
        if cost < moves.get((a, b), (NEVER,))[0]:
            moves[a, b] = cost, action

    for a in NEXT:
        for b in NAMES:
            label = 0.0 if b == role else NAME if role is None else RELABEL
            kept = "keep" if b == role else "relabel"
            if b in NEXT[a]:
                offer(a, b, label, kept)
            if a == b:
                offer(a, b, label + MERGE, "merge" if b == role else "relabel and merge")
            for between in NEXT[a]:
                if b in NEXT[between] and between != SYSTEM:
                    offer(a, b, label + INSERT, f"insert and {kept}")
    return moves


MOVES = {role: _moves(role) for role in (None, *NAMES)}


def _table(role: int | None) -> np.ndarray:
    costs = np.full((4, 4), NEVER)
    for (a, b), (cost, _) in MOVES[role].items():
        costs[a, b] = cost
    return costs


COSTS = {role: _table(role) for role in MOVES}


def _roles(part: pd.DataFrame) -> list[int | None]:
    return [ROLES.get(r.strip().lower()) if isinstance(r, str) else None for r in part["role"]]


def repair(roles: list[int | None], enter: np.ndarray, leave: np.ndarray) -> tuple[int, list[int]]:
    """Cheapest states of a run of turns, given the cost to enter in and to leave from each state; the first is the entry state."""
    reach, back = enter, []
    for role in roles:
        ways = reach[:, None] + COSTS[role]
        back.append(ways.argmin(axis=0))
        reach = ways.min(axis=0)
    states = [int((reach + leave).argmin())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    states.reverse()
    return states[0], states[1:]


def _whole_parts(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Each conversation's rows in this partition, with the running number of the conversation."""
    held, number = None, 0
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if not len(frame):
            continue
        ends = np.flatnonzero(frame["conv_id"].to_numpy()[1:] != frame["conv_id"].to_numpy()[:-1]) + 1
        for a, b in zip([0, *ends[:-1]], ends):
            yield number, frame.iloc[a:b]
            number += 1
        held = frame.iloc[ends[-1] if len(ends) else 0 :]
    if held is not None and len(held):
        yield number, held


def _sum_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first and the last conversation of a partition, with the costs from state to state over its part."""
    first, last = None, None
    for number, part in _whole_parts(frames):
        last = part
        first = part if number == 0 else first
    for place, part in ((0, first), (1, last)):
        if part is not None and (place == 0 or part is not first):
            costs = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
            for role in _roles(part):
                costs = (costs[:, :, None] + COSTS[role][None]).min(axis=1)
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "place": [place],
                                "conv_id": [part["conv_id"].iloc[0]], "costs": [costs.ravel()]})


def _borders(parts: list) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """The state to enter and the state to leave, as costs, of each conversation part at a partition's border."""
    found, at = {}, 0
    while at < len(parts):
        stop = at + 1
        while stop < len(parts) and parts[stop]["conv_id"] == parts[at]["conv_id"]:
            stop += 1
        run = [np.array(p["costs"]).reshape(4, 4) for p in parts[at:stop]]
        # Cheapest way from each state behind a part to the end of the conversation.
        ahead = [np.zeros(4)]
        for costs in reversed(run[1:]):
            ahead.insert(0, (costs + ahead[0]).min(axis=1))
        state = START
        for part, costs, rest in zip(parts[at:stop], run, ahead):
            after = int((costs[state] + rest).argmin())
            found[part["part"], part["place"]] = _only(state), _only(after)
            state = after
        at = stop
    return found


def _only(state: int) -> np.ndarray:
    return np.where(np.arange(4) == state, 0.0, NEVER)


def _render(previous: int, state: int, action: str, text: str) -> str:
    """A turn as it stands in the rendered conversation, with any empty turn before it."""
    if "merge" in action:
        return f"\n\n{text}"
    lines = "" if previous == START else "\n"
    if action.startswith("insert"):
        between = next(b for b in NEXT[previous] if b != SYSTEM and state in NEXT[b])
        lines += f"<|{NAMES[between]}|>\n\n"
    return f"{lines}<|{NAMES[state]}|>\n{text}"


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations: one row per turn, in order.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, and
    so are rows without a conv_id. Turns are ordered by turn (null first), then
    role and text; exact repeats of a row are dropped. Role names may differ in
    case and spaces; other roles and null get the role that costs least. Null
    text is empty. Returns conv_id, position (grows within a conversation),
    turn, role, action (keep, merge, relabel, or with an inserted empty turn)
    and rendered; the rendered parts of a conversation, joined in order of
    position, are its text.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).where("conv_id is not null").distinct()
    order = ["conv_id", "turn", "role", "text"]
    placed = reliable_checkpoint(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    sums = placed.select("conv_id", "role").mapInPandas(_sum_up, "part int, place int, conv_id long, costs array<double>")
    # Two small rows for each partition.
    borders = _borders(sums.orderBy("part", "place").collect())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, waiting, count = TaskContext.get().partitionId(), [], 0

        def repaired(number, rows, last):
            place = (part, 0) if number == 0 else (part, 1)
            enter, leave = borders[place] if number == 0 or last else (_only(START), np.zeros(4))
            roles = _roles(rows)
            previous, states = repair(roles, enter, leave)
            actions, texts = [], []
            for role, state, text in zip(roles, states, rows["text"]):
                actions.append(MOVES[role][previous, state][1])
                texts.append(_render(previous, state, actions[-1], text))
                previous = state
            return pd.DataFrame({
                "conv_id": rows["conv_id"], "position": (part << 33) + count + np.arange(len(rows)), "turn": rows["turn"],
                "role": [NAMES[s] for s in states], "action": actions, "rendered": texts,
            })

        before = None
        for item in _whole_parts(frames):
            if before:
                waiting.append(repaired(*before, False))
                count += len(before[1])
            before = item
            if len(waiting) >= 500:
                yield pd.concat(waiting)
                waiting = []
        if before:
            waiting.append(repaired(*before, True))
        if waiting:
            yield pd.concat(waiting)

    return placed.mapInPandas(
        run, "conv_id long, position long, turn long, role string, action string, rendered string"
    )
