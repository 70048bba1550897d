"""Repair of the order of roles in conversations, by branch and bound.

Chat data must alternate between user and assistant, after at most one system turn. Turns may
be kept, given another role, deleted or inserted, each at a cost. The cheapest repair is
searched depth first: every node is a number of turns done and the last role written, a table
per node drops prefixes worse than one seen there before, and a prefix is cut off as soon as
its cost and the least cost of what is left exceed the best repair found.

The search needs one letter per turn, so it never sees a text. Texts are then streamed in
order past the finished edits.
"""

from __future__ import annotations

import hashlib
import io
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5
# What has been written: nothing, a system turn, a user turn, or an assistant turn that may end it.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
WANTED = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SEGMENT = 16


def _least(turn: str) -> int:
    """What the turn costs at least, whatever comes before it."""
    if turn == "x" or turn.isupper():
        return COSTS[DELETE]
    return 0 if turn in "sua" else COSTS[REROLE]


def search(turns: str, starts: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest (cost, edits) with which each state can be left after ``turns``, from those of ``starts``.

    Of equal costs the least string of edits wins. If these are the ``last`` turns, only the best
    whole repair is returned.
    """
    n = len(turns)
    rest = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + _least(turns[i])
    best: dict[int, tuple[int, str]] = {}
    seen: dict[tuple[int, int], tuple[int, str]] = {}
    stack = sorted(((0, state, *found) for state, found in starts.items()), key=lambda node: node[2:], reverse=True)
    goals = 1 if last else 4
    while stack:
        i, state, cost, edits = stack.pop()
        if seen.get((i, state), (cost + 1,)) <= (cost, edits):
            continue
        if len(best) == goals and (cost + rest[i], edits) > max(best.values()):
            continue
        seen[i, state] = (cost, edits)
        if i == n and (not last or state in (EMPTY, ASSISTANT)):
            goal = 0 if last else state
            best[goal] = min(best.get(goal, (cost, edits)), (cost, edits))
        steps = []
        if i < n or last:
            steps.append((i, WANTED[state], cost + COSTS[INSERT], edits + INSERT))
        if i < n:
            turn = turns[i]
            steps.append((i + 1, state, cost + COSTS[DELETE], edits + DELETE))
            if turn != "x":
                extra = TRUNCATED if turn.isupper() else 0
                steps.append((i + 1, WANTED[state], cost + COSTS[REROLE] + extra, edits + REROLE))
                if (state, turn.lower()) in NEXT:
                    steps.append((i + 1, NEXT[state, turn.lower()], cost + extra, edits + KEEP))
        stack += steps
    return best


@lru_cache(100_000)
def _short_repair(turns: str) -> tuple[int, str]:
    return search(turns, {EMPTY: (0, "")}, last=True)[0]


def repair(turns: str) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair, one letter for each turn kept, changed, deleted or inserted.

    A turn is the first letter of its role (``o`` for one that is none of s, u and a), a capital if its
    text is truncated, or ``x`` if it must go. Long conversations are searched in segments, which hand on
    the best prefix for each state; what all of these have in common is settled.
    """
    if len(turns) <= SEGMENT:
        return _short_repair(turns)
    settled, states = [], {EMPTY: (0, "")}
    for at in range(0, len(turns), SEGMENT):
        states = search(turns[at:at + SEGMENT], states, last=at + SEGMENT >= len(turns))
        common = os.path.commonprefix([edits for _, edits in states.values()])
        settled.append(common)
        states = {state: (cost, edits[len(common):]) for state, (cost, edits) in states.items()}
    (cost, edits), = states.values()
    return cost, "".join(settled) + edits


def _prepared(rows: DataFrame) -> DataFrame:
    """Turns with what their order and their faults need; a null role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                       digest.alias("digest"), end.alias("end"))


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows together in one partition, in order; nulls come first."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, its rows) for each run of rows of one conversation, however many batches it spans."""
    return groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), itemgetter(0))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def find_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts the turn numbers missing between the first and the last. ``blank``, ``duplicate``
    (role and text came earlier) and ``truncated`` (doesn't end in a full stop, question or exclamation
    mark) count turns by their first fault, and ``illegal`` the neighbours whose roles don't alternate.
    A repair may keep a turn, make it a user or assistant turn for 1, delete it for 2, which blank and
    duplicate turns need, or insert an empty one for 5; a truncated turn that stays costs 5 more.
    What is left is empty, or pairs of user and assistant turns after at most one system turn.
    ``cost`` is the least possible, and ``audit`` names the edits in order: K, R, D and I.

    Roles count by their first letter. Turns without a number come first, and those that share one are
    ordered by role. Rows without a conv_id are one conversation. Of a conversation, no more than a
    letter per turn is in memory.
    """
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn"))
    fault = (F.when(F.col("end") == "", "b").when(F.col("again") > 1, "d")
             .when(~F.col("end").isin(".", "!", "?"), "t").otherwise(""))
    initial = F.left("role", F.lit(1))
    facts = (_prepared(rows).select("conv_id", "turn", "role", "digest", "end").withColumn("again", again)
             .select("conv_id", "turn", "role", "digest", "again", fault.alias("fault"),
                     F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial")))
    ordered = _in_order(facts, "turn", "role", "digest", "again").select("conv_id", "turn", "fault", "initial")
    schema = T.StructType([ordered.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), T.StructField("audit", T.StringType())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conv_id, turns in _grouped(batches):
                letters, counts = io.StringIO(), dict.fromkeys("bdt", 0)
                illegal, numbers, first, before, role = 0, 0, None, None, None
                for _, turn, fault, initial in turns:
                    if fault:
                        counts[fault] += 1
                    letters.write("x" if fault in ("b", "d") else initial.upper() if fault else initial)
                    illegal += role is not None and role + initial not in ("su", "ua", "au")
                    role = initial
                    if turn is not None and turn != before:
                        first, before, numbers = turn if first is None else first, turn, numbers + 1
                cost, audit = repair(letters.getvalue())
                yield conv_id, before - first + 1 - numbers if numbers else 0, *counts.values(), illegal, cost, audit

        return _in_batches(found(), to_arrow_schema(schema))

    return ordered.mapInArrow(repaired, schema)


def apply_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of ``rows`` after the edits of ``find_repairs``: (conv_id, turn, role, text, edit).

    The turns of a conversation lie in one partition, in order. Inserted ones have no number
    and an empty text. A conversation may be left without any turn.
    """
    turns = _prepared(rows).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "digest")
    edits = repairs.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                           F.lit(None).cast("string").alias("text"), F.lit(None).cast("binary").alias("digest"))
    # The edits have no role, so they come before all turns.
    ordered = _in_order(edits.union(turns), "turn", "role", "digest").select("conv_id", "audit", "turn", "role", "text")
    schema = T.StructType([*(ordered.schema[n] for n in ("conv_id", "turn", "role", "text")), T.StructField("edit", T.StringType())])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def left() -> Iterator[tuple]:
            for conv_id, found in _grouped(batches):
                state, audit = EMPTY, next(found)[1]
                for edit in audit:
                    _, _, turn, role, text = (None, None, None, None, "") if edit == INSERT else next(found)
                    if edit == DELETE:
                        continue
                    state = NEXT[state, role[0]] if edit == KEEP else WANTED[state]
                    yield conv_id, turn, role if edit == KEEP else NAMES[state], text, edit

        return _in_batches(left(), to_arrow_schema(schema), 500)

    return ordered.mapInArrow(edited, schema)


def text_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, from turns laid out as ``apply_repairs`` does."""
    schema = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, found in _grouped(batches):
                digest, gap = hashlib.sha256(), ""
                for _, role, text in found:
                    digest.update(f"{gap}{role}:{text}".encode())
                    gap = "\n"
                yield conv_id, digest.hexdigest()

        return _in_batches(digests(), to_arrow_schema(schema))

    return turns.select("conv_id", "role", "text").mapInArrow(digested, schema)
