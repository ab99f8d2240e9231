"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Blank and repeated turns must go; others may stay, change role
or go, and empty turns may be inserted. Every step has a price (``DELETE``, ``REROLE``, ``INSERT``,
``TRUNCATED`` for a turn that breaks off and stays).

What a conversation's repair costs depends on its signature only: one letter per turn for role
and fault. All signatures together form an automaton that shares endings: a node stands
for one ending, whichever conversations have it. Sorted by their reversed
signatures, conversations walk it depth first, so each node is priced once, for all
four states that the grammar may be in before it, and only the nodes of the current
signature are kept. The best edits are then read off node by node, from the front.

Turns of one conversation are ordered by turn, then role and a hash of the text; a missing turn
comes first. Null roles and texts count as one space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from cuenca.llm.batches import schema_of
from cuenca.session import shared_dir

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3

#: Letters of a signature: the role's own initial where it is one of s, u and a, else x; then one of these.
SOUND, BLANK, DUPLICATE, BROKEN = "-bdt"
#: Edits in the order that settles ties.
EDITS = "DIKR"
_D, _I, _K, _R = range(4)

# States of the grammar: at the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the user or assistant turn that each state calls for.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: States in which a turn may stay, by its role's initial.
STAYS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}

# A price is 4 * cost + edit, so that the least one is also the first among equals.
END = (_K, 4 * 2 * INSERT + _I, 4 * INSERT + _I, _K)


def price(role: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The best price from this turn to the end, by the state before it; ``after`` holds those of the rest."""
    kept = 4 * TRUNCATED if fault == BROKEN else 0
    best = []
    for state in range(4):
        cost = 4 * DELETE + (after[state] & ~3) + _D
        if fault in (SOUND, BROKEN):
            cost = min(cost, 4 * REROLE + kept + (after[NEXT[state]] & ~3) + _R)
            if state in STAYS[role]:
                cost = min(cost, kept + (after[STAYS[role][state]] & ~3) + _K)
        best.append(cost)
    # insertions only lead to these two states, and from one back to itself they never pay
    best[USER], best[ASSISTANT] = (min(best[s], 4 * INSERT + (best[NEXT[s]] & ~3) + _I) for s in (USER, ASSISTANT))
    for state in (START, SYSTEM):
        best[state] = min(best[state], 4 * INSERT + (best[USER] & ~3) + _I)
    return tuple(best)


class Automaton:
    """Prices the endings of signatures that arrive sorted by their reversed form."""

    def __init__(self) -> None:
        self.ending, self.nodes = "", [END]

    def repair(self, ending: str) -> tuple[int, str]:
        """(cost, edits) for a signature, given reversed: last turn first, fault before role."""
        shared = len(commonprefix([self.ending, ending])) // 2
        del self.nodes[shared + 1 :]
        for i in range(2 * shared, len(ending), 2):
            self.nodes.append(price(ending[i + 1], ending[i], self.nodes[-1]))
        self.ending = ending
        state, depth, edits = START, len(self.nodes) - 1, []
        while depth or state in (SYSTEM, USER):
            edit = self.nodes[depth][state] & 3
            edits.append(EDITS[edit])
            if edit == _K:
                state = STAYS[ending[2 * depth - 1]][state]
            elif edit != _D:
                state = NEXT[state]
            depth -= edit != _I
        return self.nodes[-1][START] >> 2, "".join(edits)


def _initial(role: str) -> str:
    return role[0] if role[:1] in ("s", "u", "a") else "x"


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns used, without null roles and texts, and a hash that settles the order of turns with one number."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("mark"))


def signatures(turns: DataFrame, block: int = 1024) -> DataFrame:
    """(conv_id, gaps, ending) of every conversation.

    gaps counts the turn numbers missing between the least and the greatest, ending is the
    signature in reverse. Long conversations are put together from blocks of ``block`` turn numbers.
    """
    body = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    before = Window.partitionBy("conv_id", "mark").orderBy("turn")
    initial = F.left("role", F.lit(1))
    letters = _ordered(turns).select(
        "conv_id", "turn", "role", "mark", F.row_number().over(before).alias("copy"), F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(body == "", BLANK).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), BROKEN).otherwise(SOUND).alias("fault"),
    ).withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    pieces = letters.groupBy("conv_id", F.floor(F.col("turn") / block).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(0)).alias("turn"), "role", "mark", "copy", F.concat("initial", "fault").alias("letters")))).alias("turns"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.count("turn").alias("numbered"),
    )
    pieces = pieces.select(
        "conv_id", "first", "last", F.when(F.col("numbered") > 0, F.size(F.array_distinct("turns.turn"))).alias("n"),
        F.struct(F.coalesce("block", F.lit(-(1 << 62))).alias("block"), F.array_join("turns.letters", "").alias("letters")).alias("piece"),
    )
    return pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("n"), F.lit(0)).cast("long").alias("gaps"),
        F.reverse(F.array_join(F.array_sort(F.collect_list("piece"))["letters"], "")).alias("ending"),
    )


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_plan(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    blank, duplicate and truncated count turns by their first fault, illegal the
    neighbours whose roles may not follow each other, gaps the missing turn numbers.
    audit holds the initials of the edits Delete, Insert, Keep and Rerole in order; among
    equally cheap repairs the least in ASCII order is taken. An empty table gives no rows.
    """
    shared_dir(turns.sparkSession)
    found = signatures(turns).checkpoint()
    out = StructType([found.schema["conv_id"], *schema_of(PLAN).fields])
    target = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for batch in batches:
            rows = []
            for gaps, ending in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                roles = ending[::-1][::2]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                rows.append((gaps, *(ending.count(f) for f in (BLANK, DUPLICATE, BROKEN)), illegal, *automaton.repair(ending)))
            columns = list(zip(*rows, strict=True)) or [()] * (len(target) - 1)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(target)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(target.field(0).type), *arrays], schema=target)

    # equal signatures may be many; the id lets them be split between tasks
    return found.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending").mapInArrow(run, out)


def replay(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conversation, role, text) of every repaired turn, after (conversation, None, None) for its start.

    ``rows`` are (conversation, whether it is a turn, role, text). The first row of each conversation is
    no turn: its text holds the edits.
    """
    conversation, edits, at, state = None, "", 0, START
    for conv_id, is_turn, role, text in rows:
        if is_turn:
            edit, at = edits[at], at + 1
            if edit == "K":
                state = STAYS[_initial(role)][state]
                yield conversation, role, text
            elif edit == "R":
                state = NEXT[state]
                yield conversation, ROLES[state], text
        else:
            conversation, edits, at, state = conv_id, text, 0, START
            yield conversation, None, None
        while edits[at : at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield conversation, ROLES[state], ""


def _with_plan(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns in order, each conversation after a row with its edits; whole conversations in one partition."""
    rows = _ordered(turns).withColumn("is_turn", F.lit(True))
    heads = plan.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    return (
        rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
        .sortWithinPartitions("conv_id", "is_turn", "turn", "role", "mark").select("conv_id", "is_turn", "role", "text")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the conversations of ``turns`` after the edits of their ``repair_plan``."""
    rows = _with_plan(turns, plan)
    out = StructType([rows.schema["conv_id"], *schema_of("place long, role string, text string").fields])
    target = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, place = [], 0
        for conv_id, role, text in replay(_rows(batches)):
            place = 0 if role is None else place + 1
            if role is not None:
                ready.append((conv_id, place, role, text))
            if len(ready) == 500:
                yield pa.RecordBatch.from_pylist([dict(zip(target.names, r)) for r in ready], schema=target)
                ready = []
        yield pa.RecordBatch.from_pylist([dict(zip(target.names, r)) for r in ready], schema=target)

    return rows.mapInArrow(run, out)


def repaired_digests(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of the repaired ``role:text``, joined by new lines.

    The digest is taken turn by turn, so a conversation of any length needs no more memory than its edits.
    """
    rows = _with_plan(turns, plan)
    out = StructType([rows.schema["conv_id"], *schema_of("repaired_sha256 string").fields])
    target = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, joint = [], [], b""
        for conv_id, role, text in replay(_rows(batches)):
            if role is None:
                ids.append(conv_id)
                digests.append(hashlib.sha256())
                joint = b""
            else:
                digests[-1].update(joint + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                joint = b"\n"
        yield pa.RecordBatch.from_arrays([pa.array(ids, target.field(0).type), pa.array([d.hexdigest() for d in digests], pa.string())], schema=target)

    return rows.mapInArrow(run, out)
