"""Chat transcripts with legal turns, repaired at the least cost.

A legal conversation has at most one system message, at its start, and then a
user and an assistant in turn, the user first. Where a transcript breaks this,
a turn can join the message before it, count as another role's, or have an
empty message put before it. Dynamic programming finds the cheapest repair of
a whole conversation.

The cost of a run of turns is a matrix: from each role before it to each role
at its end. Matrices of neighbouring runs combine, so a conversation may lie in
any number of partitions: each sums up the runs at its edges, and the driver
chains these few matrices to find the role at every edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.llm.tables import map_batches, shuffle_partitions, stored

ROLES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)

MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0

# For each role before a turn and each role it may take: the cost, the action, and a role inserted between.
_STEPS = {
    (START, SYSTEM): (0.0, "keep", None),
    (START, USER): (0.0, "keep", None),
    (START, ASSISTANT): (INSERT, "insert", USER),
    (SYSTEM, SYSTEM): (MERGE, "merge", None),
    (SYSTEM, USER): (0.0, "keep", None),
    (SYSTEM, ASSISTANT): (INSERT, "insert", USER),
    (USER, USER): (MERGE, "merge", None),
    (USER, ASSISTANT): (0.0, "keep", None),
    (ASSISTANT, USER): (0.0, "keep", None),
    (ASSISTANT, ASSISTANT): (MERGE, "merge", None),
}


def _step_costs(role: int) -> np.ndarray:
    """The cost of a turn of this role, by the role before it and the role it takes; START stands for an unknown role."""
    costs = np.full((4, 4), np.inf)
    for (before, taken), (cost, _, _) in _STEPS.items():
        costs[before, taken] = cost + (RELABEL if taken != role else 0.0)
    return costs


_COSTS = np.array([_step_costs(role) for role in range(4)])


def run_costs(roles: list[int]) -> np.ndarray:
    """The least cost of repairing a run of turns, by the role before it and the role at its end."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _COSTS[role][None]).min(axis=1)
    return total


def repair(roles: list[int], before: int = START, end: int | None = None) -> list[int]:
    """The role each turn takes in the cheapest repair, from the role before the run to that at its end, if given."""
    costs, choices = np.where(np.arange(4) == before, 0.0, np.inf), []
    for role in roles:
        reached = costs[:, None] + _COSTS[role]
        choices.append(reached.argmin(axis=0))
        costs = reached.min(axis=0)
    taken = int(costs.argmin()) if end is None else end
    path = []
    for choice in reversed(choices):
        path.append(taken)
        taken = int(choice[taken])
    return path[::-1]


def _edge_roles(edges: list) -> dict[int, tuple[int, int, int | None]]:
    """For each partition: the role before its first turn, and at the end of its first and its last run (None: free)."""
    found = {edge["part"]: [START, None, None] for edge in edges}
    runs = [(e["part"], conv, np.array(m).reshape(4, 4), last) for e in edges for conv, m, last in e["runs"]]
    for _, chain in groupby(runs, key=lambda run: (run[1] is None, run[1])):
        chain = list(chain)
        costs, back = np.where(np.arange(4) == START, 0.0, np.inf), []
        for _, _, matrix, _ in chain:
            reached = costs[:, None] + matrix
            back.append(reached.argmin(axis=0))
            costs = reached.min(axis=0)
        role = int(costs.argmin())
        for (part, _, _, last), choice in zip(reversed(chain), reversed(back)):
            before = int(choice[role])
            found[part][2 if last else 1] = role
            if last != 1:
                found[part][0] = before
            role = before
    return {part: tuple(roles) for part, roles in found.items()}


def _conversations(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, list[tuple]]:
    """A partition's turns, and its runs of turns of one conversation: (conv_id, first row, roles)."""
    batches = list(batches)
    if not sum(map(len, batches)):
        return None, []
    turns = pa.Table.from_batches(batches)
    numbers = {name: number for number, name in enumerate(ROLES) if number}
    roles = [numbers.get((role or "").strip().lower(), START) for role in turns.column("role").to_pylist()]
    runs, first = [], 0
    for conv, rows in groupby(turns.column("conv_id").to_pylist()):
        size = sum(1 for _ in rows)
        runs.append((conv, first, roles[first : first + size]))
        first += size
    return turns, runs


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair the roles of every conversation and render its turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns these
    with ``repaired_role``, ``action`` (keep, merge or insert) and
    ``rendered``: in order of ``position``, a conversation's rendered turns
    make up its text. Each message begins with a line like ``<|user|>``.

    Turns are ordered by number, then role and text; repeated rows are turns
    of their own. Null and unknown roles take any role at the same cost. Null
    texts count as empty. Turns without a conversation id form one
    conversation. Other columns are dropped.
    """
    spark = turns.sparkSession
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*order).repartitionByRange(shuffle_partitions(spark), "conv_id", "turn").sortWithinPartitions(*order)
    # Stored, so that all steps see the same partitions.
    placed = stored(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position")), "turns")
    by_part = placed.repartition("part").sortWithinPartitions("part", "position")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        """The turns of each part, of which a task may get several."""
        held, current = [], None
        for batch in batches:
            numbers = batch.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    if held and numbers[a] != current:
                        yield held
                        held = []
                    current = numbers[a]
                    held.append(batch.slice(a, b - a))
        if held:
            yield held

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in parts(batches):
            turns, runs = _conversations(own)
            edges = [runs[0]] if len(runs) == 1 else [runs[0], runs[-1]]
            rows = [{"conv_id": conv, "costs": run_costs(roles).ravel().tolist(), "last": i} for i, (conv, _, roles) in enumerate(edges)]
            yield pa.RecordBatch.from_pylist(
                [{"part": turns.column("part")[0].as_py(), "runs": rows}],
                pa.schema([("part", pa.int32()), ("runs", pa.list_(pa.struct([("conv_id", pa.int64()), ("costs", pa.list_(pa.float64())), ("last", pa.int32())])))]),
            )

    # Two small matrices for each partition.
    edges = map_batches(by_part, sum_up, "part INT, runs ARRAY<STRUCT<conv_id: BIGINT, costs: ARRAY<DOUBLE>, last: INT>>").orderBy("part").collect()
    known = _edge_roles(edges)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in parts(batches):
            turns, runs = _conversations(own)
            before, first_end, last_end = known[turns.column("part")[0].as_py()]
            taken, actions, rendered = [], [], []
            texts = turns.column("text").to_pylist()
            for number, (_, first, roles) in enumerate(runs):
                role = before if number == 0 else START
                end = first_end if number == 0 else last_end if number == len(runs) - 1 else None
                for row, new in enumerate(repair(roles, role, end), first):
                    _, action, inserted = _STEPS[role, new]
                    heads = [inserted, new] if action == "insert" else [] if action == "merge" else [new]
                    taken.append(ROLES[new])
                    actions.append(action)
                    rendered.append("".join(f"<|{ROLES[head]}|>\n" for head in heads) + (texts[row] or "") + "\n")
                    role = new
            table = turns.drop_columns(["part"])
            for name, values in (("repaired_role", taken), ("action", actions), ("rendered", rendered)):
                table = table.append_column(name, pa.array(values, pa.string()))
            yield from table.to_batches()

    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, position BIGINT, repaired_role STRING, action STRING, rendered STRING"
    return map_batches(by_part, render, schema)
