"""Repair of conversations against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from cuenca.llm import conversations

SOUND_ROLES = re.compile("(s?(ua)+)?")


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(turns):
    """(cost, edits, repaired turns) by a search through all edits, the cheapest and then least edits first."""
    faults, queue = faults_of(turns), [(0, "", 0, ())]
    while queue:
        cost, edits, i, out = heapq.heappop(queue)
        roles = "".join(r[0] for r, _ in out)
        if not SOUND_ROLES.fullmatch(roles) and not any(SOUND_ROLES.fullmatch(roles + more) for more in ("a", "ua")):
            continue
        if i == len(turns) and SOUND_ROLES.fullmatch(roles):
            return cost, edits, out
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, edits + "I", i, (*out, (role, ""))))
        if i < len(turns):
            heapq.heappush(queue, (cost + 4, edits + "D", i + 1, out))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                heapq.heappush(queue, (cost + more, edits + "K", i + 1, (*out, turns[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, edits + "R", i + 1, (*out, (role, turns[i][1]))))


def test_repairs_equal_exhaustive_search(spark):
    pick = random.Random(5)
    made = {i: [(pick.choice(["system", "user", "assistant", "user", "assistant", "tool"]), pick.choice(["Yes.", "No!", "cut", " ", "Why? ", "So."])) for _ in range(pick.randint(1, 6))] for i in range(150)}
    rows = [(i, t, *turn, "other") for i, turns in made.items() for t, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(7)
    plan = conversations.repair_plan(table).checkpoint()
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversations.repaired_digests(table, plan).collect()}
    repaired = {}
    for r in sorted(conversations.repaired_turns(table, plan).collect()):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    found = {r["conv_id"]: r for r in plan.collect()}
    assert found.keys() == made.keys()
    for i, turns in made.items():
        cost, edits, out = cheapest(turns)
        assert (found[i]["cost"], found[i]["audit"]) == (cost, edits), turns
        assert repaired.get(i, []) == list(out)
        assert digests[i] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        faults, roles = faults_of(turns), "".join(r[0] for r, _ in turns)
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[i]["illegal"] == sum(roles[k : k + 2] not in ("su", "ua", "au") for k in range(len(roles) - 1))


def test_odd_conversations_have_a_defined_repair(spark):
    rows = [
        (1, None, None, None), (1, 3, "user", "Hi."), (1, 7, "assistant", "Hello."),  # nulls come first and count as one space
        (2, None, "user", "x" * 100_000 + "."), (None, 1, "assistant", "Yes."), (3, 4, "user", "A"), (3, 4, "user", "A"),  # broken off once, then repeated
        *((4, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(5000)),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversations.repair_plan(table).collect()}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["audit"]) == (3, 1, "DKK")
    assert (found[2]["gaps"], found[2]["audit"]) == (0, "KI")
    assert (found[None]["audit"], found[None]["cost"]) == ("IK", 3)
    assert (found[3]["gaps"], found[3]["truncated"], found[3]["duplicate"]) == (0, 1, 1)
    assert (found[4]["cost"], found[4]["audit"]) == (0, "K" * 5000)
    empty = table.filter("conv_id > 9")
    assert conversations.repaired_turns(empty, conversations.repair_plan(empty)).count() == 0
