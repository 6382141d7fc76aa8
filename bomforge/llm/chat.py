"""Repair the order of roles in conversations at the least cost, and render them.

A legal conversation is an optional system turn, then user and assistant turns in
alternation, an assistant turn last. Each turn may keep its role or get another,
join the turn before it, or come after an inserted empty turn. Dynamic
programming over the states of that automaton finds the cheapest repair.

What a stretch of turns costs between any two states is a small matrix, and
matrices of adjoining stretches combine. So a conversation may span any number
of partitions: only the matrices at their borders meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bomforge.llm.storage import checkpointed

ROLES = ("system", "user", "assistant")
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
# States: nothing yet, or the role of the last turn. What must be inserted to
# continue with a role, by state and role; pairs not listed are illegal.
START = 0
INSERTED = {
    (0, 0): (), (0, 1): (), (0, 2): (1,), (1, 1): (), (1, 2): (1,),
    (2, 2): (), (2, 1): (2,), (3, 1): (), (3, 2): (1,),
}
CLOSING = {0: (), 1: (1, 2), 2: (2,), 3: ()}
TURN_START, TURN_END = "<|{}|>\n", "<|end|>\n"


def steps(role: str | None) -> dict[tuple[int, int], tuple[float, bool, tuple[int, ...]]]:
    """For each pair of states before and after a turn: cost, whether it joins the last turn, and insertions."""
    found: dict[tuple[int, int], tuple[float, bool, tuple[int, ...]]] = {}
    for new in range(3):
        relabel = 0.0 if ROLES[new] == role else RELABEL
        for state in range(4):
            options = []
            if (state, new) in INSERTED:
                inserted = INSERTED[state, new]
                options.append((relabel + INSERT * len(inserted), False, inserted))
            if state == new + 1:
                options.append((relabel + MERGE, True, ()))
            if options:
                found[state, new + 1] = min(options)
    return found


STEPS = {role: steps(role) for role in (*ROLES, None)}


def matrix_of(role: str | None) -> np.ndarray:
    cost = np.full((4, 4), np.inf)
    for pair, (price, _, _) in STEPS[role].items():
        cost[pair] = price
    return cost


MATRICES = {role: matrix_of(role) for role in STEPS}
END_COST = np.array([INSERT * len(CLOSING[s]) for s in range(4)])


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest way through two stretches, between any two states."""
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


def known(role: str | None) -> str | None:
    return role if role in ROLES else None


def stretch_cost(roles: list[str | None]) -> np.ndarray:
    total = np.where(np.eye(4) > 0, 0.0, np.inf)
    for role in roles:
        total = combined(total, MATRICES[known(role)])
    return total


def cheapest_path(roles: list[str | None], start: int, end: int) -> list[int]:
    """The states after each turn on the cheapest way from ``start`` to ``end``."""
    cost = np.full(4, np.inf)
    cost[start] = 0
    came_from = []
    for role in roles:
        through = cost[:, None] + MATRICES[known(role)]
        came_from.append(through.argmin(axis=0))
        cost = through.min(axis=0)
    path = [end]
    for before in reversed(came_from):
        path.append(int(before[path[-1]]))
    return path[-2::-1] if len(path) > 1 else []


def border_states(stretches: list[tuple[int, object, np.ndarray]]) -> dict[tuple[int, object], tuple[int, int, bool, bool]]:
    """Start and end state of each stretch (partition, conversation, cost) of conversations cut by partitions.

    Also tells whether the conversation starts and ends there.
    """
    found, k = {}, 0
    while k < len(stretches):
        end = k + 1
        while end < len(stretches) and stretches[end][1] == stretches[k][1]:
            end += 1
        chain = stretches[k:end]
        cost, before = np.where(np.arange(4) == START, 0.0, np.inf), []
        for _, _, matrix in chain:
            through = cost[:, None] + matrix
            before.append(through.argmin(axis=0))
            cost = through.min(axis=0)
        state = int((cost + END_COST).argmin())
        for at in range(len(chain) - 1, -1, -1):
            start = int(before[at][state])
            found[chain[at][0], chain[at][1]] = start, state, at == 0, at == len(chain) - 1
            state = start
        k = end
    return found


def stretches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """The turns (turn, role, text) of each conversation in a sorted partition."""
    here, turns, first = None, [], True
    for batch in batches:
        for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conversation != here and not first:
                yield here, turns
                turns = []
            here, first = conversation, False
            turns.append(tuple(turn))
    if turns:
        yield here, turns


def repaired(turns: list[tuple], start: int, end: int, opens: bool, closes: bool) -> Iterator[tuple]:
    """Rows (turn, role, action, text, rendered) of a stretch between two states."""
    rows, state = [], start
    for (turn, role, text), after in zip(turns, cheapest_path([t[1] for t in turns], start, end), strict=True):
        _, joins, inserted = STEPS[known(role)][state, after]
        rows.extend((None, ROLES[new], "insert", "") for new in inserted)
        action = "merge" if joins else "keep" if ROLES[after - 1] == role else "relabel"
        rows.append((turn, ROLES[after - 1], action, text or ""))
        state = after
    if closes:
        rows.extend((None, ROLES[new], "insert", "") for new in CLOSING[state])
    for k, (turn, role, action, text) in enumerate(rows):
        before = "\n" if action == "merge" else ("" if opens and not k else TURN_END) + TURN_START.format(role)
        # A blank keeps what looks like a marker in a text from being one.
        yield turn, role, action, text, before + text.replace("<|", "< |") + (TURN_END if closes and k == len(rows) - 1 else "")


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Every conversation with legal roles, one row for each turn.

    Returns id, position (ascending within a conversation), turn (null where
    inserted), role, action (keep, relabel, merge or insert), text and rendered;
    the latter, put together in order, is the whole conversation as text, in
    which ``<|`` occurs in turn markers only. Turns
    are taken in order, equal ones by role and text; an unknown or null role costs
    as much to change as any other. Rows with a null id are one conversation.
    """
    columns = [id_col, turn_col, role_col, text_col]
    rows = turns.select(*columns)
    # Stored in order, so that both passes find the same turns in each partition.
    ordered = checkpointed(rows.repartitionByRange(*columns).sortWithinPartitions(*columns))
    id_type, turn_type = (rows.schema[c].dataType.simpleString() for c in (id_col, turn_col))

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conversation, its in stretches_of(batches):
            # Only the first and the last can go on in another partition.
            found = [*found[:1], (conversation, stretch_cost([t[1] for t in its]).ravel().tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()] * len(found), pa.int32()),
             pa.array([c for c, _ in found], kinds[0]), pa.array([m for _, m in found], pa.list_(pa.float64()))],
            names=["partition", "conversation", "cost"])

    kinds = [f.type for f in ordered.limit(0).toArrow().schema]
    cut = ordered.mapInArrow(borders, f"partition int, conversation {id_type}, cost array<double>").collect()
    states = border_states([(r.partition, r.conversation, np.array(r.cost).reshape(4, 4))
                            for r in sorted(cut, key=lambda r: r.partition)])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, position = TaskContext.get().partitionId(), 0
        for conversation, its in stretches_of(batches):
            at = states.get((partition, conversation))
            if at is None:
                whole = stretch_cost([t[1] for t in its])[START] + END_COST
                at = START, int(whole.argmin()), True, True
            found = list(repaired(its, *at))
            turn, role, action, text, rendered = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation] * len(found), kinds[0]),
                 pa.array((partition << 33) + position + np.arange(len(found))), pa.array(turn, kinds[1]),
                 *(pa.array(c, pa.string()) for c in (role, action, text, rendered))],
                names=[id_col, "position", "turn", "role", "action", "text", "rendered"])
            position += len(found)

    return ordered.mapInArrow(repair, f"`{id_col}` {id_type}, position long, turn {turn_type}, role string, action string, "
                                      "text string, rendered string")
