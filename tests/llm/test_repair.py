"""Repaired conversations against a plain search. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from tickwatch.llm import repair

TURNS = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """Cheapest edits by Dijkstra's search over (cost, letters), on whole conversations."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        end = text.rstrip(repair.WHITE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "sound")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, initials, out = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            lines = "\n".join(f"{r}:{t}" for r, t in out)
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            return (*counts, cost, audit, hashlib.sha256(lines.encode()).hexdigest())
        if (i, initials[-1:]) in done:
            continue
        done.add((i, initials[-1:]))
        steps = [("I", 2, i, r, "") for r in ("user", "assistant")]
        if i < len(rows):
            role, text, late = rows[i][2], rows[i][3], faults[i] == "truncated"
            steps.append(("D", 3, i + 1, None, None))
            if faults[i] in ("sound", "truncated"):
                steps += [("K", late, i + 1, role, text)] + [("R", 2 + late, i + 1, r, text) for r in ("user", "assistant")]
        for edit, price, j, role, text in steps:
            now = initials + (role[:1] or "?") if role is not None else initials
            if role is None or re.fullmatch("s|s?(ua)*u?", now):
                heapq.heappush(queue, (cost + price, audit + edit, j, now, out if role is None else (*out, (role, text))))


def random_conversation(conv_id, size):
    roles = ["user", "assistant"] * 3 + ["system", "tool", None]
    texts = ["Yes.", "No", "Why?", " ", "", None, "Well!\n", "So\t"]
    rows = []
    for turn in range(size):
        role = ("user", "assistant")[turn % 2] if random.random() < 0.7 else random.choice(roles)
        text = f"Text {turn}." if random.random() < 0.7 else random.choice(texts)
        rows.append((conv_id, None if random.random() < 0.03 else turn + (turn > 5), role, text))
        if random.random() < 0.1:
            rows.append(rows[-1])
    return rows


def test_cheapest_edits_equal_a_plain_search(spark):
    random.seed(3)
    made = {i: random_conversation(i, 1 + i % 9) for i in range(150)} | {i: random_conversation(i, 40 + i % 50) for i in range(150, 180)}
    made[None] = random_conversation(None, 20)
    made[200] = [(200, t, "user", f"Same role {t}.") for t in range(50)]
    made[201] = [(201, t, "system", "") for t in range(50)]
    rows = [row for rows in made.values() for row in rows]
    random.shuffle(rows)
    turns = spark.createDataFrame([(*r, 1) for r in rows], TURNS + ", cost int").repartition(7)
    found = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) for r in repair.repair_report(turns).collect()}
    assert found.keys() == made.keys()
    for conv_id, rows in made.items():
        assert found[conv_id] == plain_repair(rows), conv_id


def test_gaps_and_neighbours(spark):
    rows = [(1, 5, "user", "A."), (1, 5, "user", "B."), (1, 9, "system", "C."), (1, None, "assistant", "D."), (2, None, "user", "A.")]
    found = {r.conv_id: (r.gaps, r.illegal) for r in repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {1: (3, 2), 2: (0, 0)}
    edits = repair.repair_turns(spark.createDataFrame(rows[4:], TURNS)).orderBy("place").collect()
    assert [(e.edit, e.role, e.text, e.turn, e.fault) for e in edits] == [("K", "user", "A.", None, "sound"), ("I", "assistant", "", None, None)]


def test_no_turns_give_no_edits(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair.repair_turns(none).count() == 0
    assert repair.repair_report(none).count() == 0
