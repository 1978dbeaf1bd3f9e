"""Repair of conversations whose turns were lost, emptied, cut, repeated or given the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Iterative-deepening A* finds the cheapest edits
that make it so: a depth-first search tries the edits of each turn in the
order of their letters under a cost bound that rises until a way is found, so
the first way found is the cheapest, and the first of those in the alphabet.
What the turns ahead must cost at least steers the search, and places where it
failed are remembered with the budget that didn't suffice.

A conversation is searched in blocks of a few turns. Each block is solved once
for each state it can start and end in, and its edits are written as soon as
all cheapest ways agree on them, so a task never holds a long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16
WHITE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
EDIT_COST = {"D": 3, "I": 2, "K": 0, "R": 2}
ROLES = {"u": "user", "a": "assistant"}

# What was last written: nothing yet, or a turn with this initial.
START, SYSTEM, USER, ASSISTANT = "-sua"
COMPLETE = START + ASSISTANT


def wanted(state: str) -> str:
    """The initial that a turn written next must have; at the start, a system turn may be kept instead."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, state: str, ends: str, last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from ``state`` to one of ``ends``; None if there are none.

    ``turns`` has two characters per turn: the role's initial, and "x" if the
    turn must go, "t" if it is truncated or "-". Turns may be inserted before
    each turn and, in the ``last`` block, at the end.
    """
    n = len(turns) // 2
    ahead = [0] * (n + 1)  # the least that the turns from here on cost
    for i in reversed(range(n)):
        ahead[i] = ahead[i + 1] + {"x": EDIT_COST["D"], "t": 1, "-": 0}[turns[2 * i + 1]]
    failed: dict[tuple[int, str], int] = {}

    def visit(i: int, state: str, budget: int) -> str | None:
        if ahead[i] > budget or failed.get((i, state), -1) >= budget:
            return None
        if i == n and state in ends:
            return ""
        steps = []
        if i < n:
            initial, fault = turns[2 * i], turns[2 * i + 1]
            steps.append(("D", i + 1, state, 0))
        if i < n or last:
            steps.append(("I", i, wanted(state), 0))
        if i < n and fault != "x":
            if initial == wanted(state) or (initial == SYSTEM and state == START):
                steps.append(("K", i + 1, initial, fault == "t"))
            steps.append(("R", i + 1, wanted(state), fault == "t"))
        for edit, j, after, more in steps:
            rest = visit(j, after, budget - EDIT_COST[edit] - more)
            if rest is not None:
                return edit + rest
        failed[i, state] = budget
        return None

    # Deleting all turns and inserting two leads everywhere that can be reached at all.
    for bound in range(ahead[0], EDIT_COST["D"] * n + 2 * EDIT_COST["I"] + 1):
        if (found := visit(0, state, bound)) is not None:
            return bound, found
    return None


class Conversation:
    """One conversation as its turns stream by. ``undecided`` holds the blocks whose edits are still open."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.block: list[dict] = []
        self.costs = {START: 0}
        self.undecided: list[tuple[list[dict], dict[str, tuple[str, str]]]] = []
        self.state, self.place = START, 0

    def add(self, turn: dict) -> Iterator[tuple]:
        if len(self.block) == BLOCK:
            yield from self._solve(last=False)
        self.block.append(turn)

    def finish(self) -> Iterator[tuple]:
        yield from self._solve(last=True)

    def _solve(self, last: bool) -> Iterator[tuple]:
        signs = {BLANK: "x", DUPLICATE: "x", TRUNCATED: "t", SOUND: "-"}
        turns = "".join((t["role"][:1] or "?") + signs[t["fault"]] for t in self.block)
        ways: dict[str, tuple[int, str, str]] = {}
        history = {s: self._edits_up_to(s) for s in self.costs} if len(self.costs) > 1 else dict.fromkeys(self.costs, "")
        for start, cost in self.costs.items():
            for ends in [COMPLETE] if last else [START, SYSTEM, USER, ASSISTANT]:
                if found := cheapest_edits(turns, start, ends, last):
                    way = (cost + found[0], history[start] + found[1], start)
                    ways[ends] = min(way, ways.get(ends, way))
        # Whatever follows a system turn or the start can follow an assistant turn, with one more deletion at most.
        if ASSISTANT in ways:
            for state, extra in ((START, EDIT_COST["D"]), (SYSTEM, 0)):
                if state in ways and ways[state][0] > ways[ASSISTANT][0] + extra:
                    del ways[state]
        self.undecided.append((self.block, {end: (start, edits[len(history[start]) :]) for end, (_, edits, start) in ways.items()}))
        self.costs, self.block = {end: way[0] for end, way in ways.items()}, []
        yield from self._write_decided()

    def _edits_up_to(self, state: str) -> str:
        parts = []
        for _, ways in reversed(self.undecided):
            state, edits = ways[state]
            parts.append(edits)
        return "".join(reversed(parts))

    def _write_decided(self) -> Iterator[tuple]:
        """Write the blocks before which all cheapest ways still open were in one state."""
        through = [set(self.costs)]
        for _, ways in reversed(self.undecided):
            through.append({ways[end][0] for end in through[-1]})
        through.reverse()
        decided = max(k for k, states in enumerate(through) if len(states) == 1)
        chosen, (state,) = [], through[decided]
        for turns, ways in reversed(self.undecided[:decided]):
            state, edits = ways[state]
            chosen.append((turns, edits))
        self.undecided = self.undecided[decided:]
        for turns, edits in reversed(chosen):
            yield from self._write(turns, edits)

    def _write(self, turns: list[dict], edits: str) -> Iterator[tuple]:
        rest = iter(turns)
        for edit in edits:
            turn = {"turn": None, "role": None, "text": "", "fault": None} if edit == "I" else next(rest)
            role = turn["role"]
            if edit != "D":
                self.state = role[:1] if edit == "K" else wanted(self.state)
                role = role if edit == "K" else ROLES[self.state]
            yield self.conv_id, self.place, edit, role, turn["text"], turn["turn"], turn["role"], turn["fault"]
            self.place += 1


EDITED = pa.schema(
    [
        ("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
        ("text", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string()),
    ]
)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        rows = []
        for turn in batch.to_pylist():
            if now is None or turn["conv_id"] != now.conv_id:
                if now:
                    rows.extend(now.finish())
                now = Conversation(turn["conv_id"])
            rows.extend(now.add(turn))
        yield _batch(rows, EDITED)
    if now:
        yield _batch(list(now.finish()), EDITED)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. The result has one row per turn and per inserted turn:
    ``edit`` (K keep, R new role, D delete, I insert), ``role`` and ``text``
    after it, ``turn``, ``old_role`` and ``fault`` of the original, and
    ``place``, which counts the edits of a conversation. The rows without D
    are the repaired conversation.

    Turns are taken by ``turn`` (null first), then role and text. A null role
    or text counts as empty, and rows without a conversation id form one
    conversation. A turn is blank if its text has only white space, else a
    duplicate if role and text came before, else truncated if its text doesn't
    end in a full stop, exclamation or question mark. An empty table gives no
    rows. A conversation passes through one task, but is never held there.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    rows = rows.repartition("conv_id").withColumn("same", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))
    return _in_task_order(rows, order).mapInArrow(_edit, _ddl(EDITED))


def _in_task_order(rows: DataFrame, order: list) -> DataFrame:
    """Rows with their ``fault``, sorted by conversation inside the partitions that they are in."""
    # Both sorts work on the partitions by conversation, so no row moves again.
    before = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy(*order))
    end = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(end == "", BLANK)
        .when(before > 1, DUPLICATE)
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    return rows.withColumn("fault", fault).drop("same").sortWithinPartitions("conv_id", *order)


REPORT = pa.schema(
    [
        ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
        ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string()),
    ]
)


class Report:
    """Sums up the edits of one conversation as they stream by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.edits, self.cost, self.illegal = conv_id, [], 0, 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, SOUND: 0}
        self.first_turn = self.turn = self.initial = None
        self.turns, self.digest, self.written = 0, hashlib.sha256(), False

    def add(self, row: dict) -> None:
        edit = row["edit"]
        self.edits.append(edit)
        self.cost += EDIT_COST[edit] + (edit != "D" and row["fault"] == TRUNCATED)
        if edit != "I":
            self.faults[row["fault"]] += 1
            initial = row["old_role"][:1]
            if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = initial
            if row["turn"] is not None and row["turn"] != self.turn:
                self.turn, self.turns = row["turn"], self.turns + 1
                self.first_turn = self.turn if self.first_turn is None else self.first_turn
        if edit != "D":
            line = f"{row['role']}:{row['text']}"
            self.digest.update((("\n" if self.written else "") + line).encode("utf-8", "surrogatepass"))
            self.written = True

    def row(self) -> tuple:
        gaps = self.turn - self.first_turn + 1 - self.turns if self.turns else 0
        faults = (self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED))
        return self.conv_id, gaps, *faults, self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now.conv_id:
                if now:
                    rows.append(now.row())
                now = Report(row["conv_id"])
            now.add(row)
        yield _batch(rows, REPORT)
    if now:
        yield _batch([now.row()], REPORT)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what repairing it took.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault, ``illegal`` the neighbours whose
    roles can't follow each other; ``audit`` has the letters of all edits and
    ``cost`` their price; ``repaired_sha256`` is the digest of the repaired
    lines ``role:text``. Takes the same rows as :func:`repair_turns`.
    """
    # The edits leave the task in order, so they are summed up right there.
    return repair_turns(turns).mapInArrow(_sum_up, _ddl(REPORT))
