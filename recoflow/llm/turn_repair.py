"""Repair the order of speakers in conversations with the cheapest edits.

A conversation is sound when its roles are, by their first letters, an optional
``s`` (system) and then pairs of ``u`` (user) and ``a`` (assistant), or nothing
at all. Every turn is kept, gets the role that fits, or is deleted; empty turns
can be inserted. The edits are found by iterative-deepening A*: a depth-first
search in the alphabetical order of the edits' letters under a rising bound of
cost, which remembers the states that failed. The first path it accepts is the
answer, so of equally cheap repairs the alphabetically first one wins.

The search reads two bytes a turn, never the texts, so the longest conversation
sets the memory of a task: about 50 bytes a turn. Texts pass through in order.

Null role or text counts as empty. Turns are ordered by number, null first,
then by role and content. A turn that repeats an earlier one is a duplicate.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoflow.operators.tables import materialize

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Faults of a turn. Blank and duplicate turns must be deleted.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
ROLES = {"u": "user", "a": "assistant"}
PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, position long, role string, text string"


def remaining_costs(roles: str, faults: bytes) -> tuple[array, array, array]:
    """Least cost of the turns from each place on, if the conversation may end anywhere.

    One array for each of: nothing said yet, a user turn is due, an assistant turn is due.
    """
    n = len(roles)
    fresh, user, assistant = (array("q", bytes(8 * (n + 1))) for _ in range(3))
    for i in range(n - 1, -1, -1):
        f, u, a = (DELETE_COST + rest[i + 1] for rest in (fresh, user, assistant))
        if faults[i] in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if faults[i] == TRUNCATED else 0
            role = roles[i]
            u = min(u, extra + (0 if role == "u" else REROLE_COST) + assistant[i + 1])
            a = min(a, extra + (0 if role == "a" else REROLE_COST) + user[i + 1])
            if role == "s":
                f = min(f, extra + user[i + 1])
        user[i], assistant[i] = min(u, INSERT_COST + a), min(a, INSERT_COST + u)
        fresh[i] = min(f, user[i])
    return fresh, user, assistant


def steps(state: int, role: str, fault: int | None) -> Iterator[tuple[str, int, int, int]]:
    """(edit, turns used, next state, cost) of all edits at a turn, or at the end (no fault), in alphabetical order."""
    spoken = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    if fault is not None:
        yield "D", 1, state, DELETE_COST
    yield "I", 0, spoken, INSERT_COST
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role == "s" and state == START:
            yield "K", 1, AFTER_SYSTEM, extra
        elif role == ("a" if state == AFTER_USER else "u"):
            yield "K", 1, spoken, extra
        yield "R", 1, spoken, extra + REROLE_COST


def cheapest_edits(roles: str, faults: bytes) -> tuple[int, str]:
    """(cost, edits) for the turns' role letters and faults; edits as letters D, I, K and R."""
    n = len(roles)
    fresh, user, assistant = remaining_costs(roles, faults)
    rest = {START: fresh, AFTER_SYSTEM: user, AFTER_USER: assistant, AFTER_ASSISTANT: user}
    # The largest budget with which each state has failed.
    failed = {state: array("q", [-1]) * (n + 1) for state in rest}
    bound = fresh[0]
    while True:
        path = bytearray()
        stack = [(0, START, bound, iter(steps(START, roles[0], faults[0]) if n else steps(START, "", None)))]
        while stack:
            at, state, budget, edits = stack[-1]
            if at == n and state in (START, AFTER_ASSISTANT):
                return bound - budget, path.decode()
            for edit, used, then, cost in edits:
                place, left = at + used, budget - cost
                if left >= rest[then][place] and left > failed[then][place]:
                    path += edit.encode()
                    following = steps(then, roles[place], faults[place]) if place < n else steps(then, "", None)
                    stack.append((place, then, left, following))
                    break
            else:
                failed[state][at] = max(failed[state][at], budget)
                stack.pop()
                del path[-1:]
        bound += 1


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _plan(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
    """One row of ``PLAN`` from the marked turns of a conversation in order."""
    roles, faults = [], bytearray()
    numbers, first, last, illegal = 0, None, None, 0
    for _, turn, role, fault in turns:
        if role is None:
            continue
        if turn is not None and turn != last:
            numbers, first, last = numbers + 1, turn if first is None else first, turn
        illegal += len(roles) > 0 and roles[-1] + role not in ("su", "ua", "au")
        roles.append(role)
        faults.append(fault)
    cost, audit = cheapest_edits("".join(role or " " for role in roles), bytes(faults))
    return (conv_id, last - first + 1 - numbers if numbers else 0, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)),
            illegal, cost, audit)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.record_batch([pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), fields)],
                           names=[name for name, _ in fields])


# Turns of one number are ordered by role and text, of which these characters are compared first.
_START_OF_TEXT = 64


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Turns without nulls in role and text, and the columns that order them within a conversation."""
    clean = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    content = F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    return (clean.withColumns({"start": F.substring("text", 1, _START_OF_TEXT), "content": content}),
            [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("content")])


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that make it sound.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    further conv_ids, which have no turns. gaps: turn numbers missing between
    the first and the last. blank, duplicate, truncated: turns by their first
    fault; a truncated text doesn't end in ``.``, ``!`` or ``?``. illegal:
    neighbours whose roles may not follow each other. cost, audit: those of the
    edits, whose letters are Delete, Insert, Keep and Rerole. A conversation
    without turns needs no edits. An empty table has no rows.
    """
    rows, order = _ordered(turns)
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    marked = rows.select(
        "conv_id", "turn", "role", "start", "content",
        F.when(text == "", BLANK).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND).alias("fault"))
    if conversations is not None:
        nothing = {name: F.lit(None) for name in ("turn", "role", "start", "content", "fault")}
        marked = marked.unionByName(conversations.select("conv_id").distinct().withColumns(nothing))
    repeats = Window.partitionBy("conv_id", "content").orderBy(F.col("turn").asc_nulls_first())
    marked = (marked.repartition("conv_id").withColumn("copy", F.row_number().over(repeats))
              .withColumn("fault", F.when((F.col("fault") != BLANK) & (F.col("copy") > 1), DUPLICATE)
                          .otherwise(F.col("fault"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = (_plan(conv_id, rows) for conv_id, rows in groupby(_records(batches), itemgetter(0)))
        while some := list(islice(plans, 1000)):
            yield _batch(some, PLAN)

    return (marked.sortWithinPartitions("conv_id", *order, "copy")
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault").mapInArrow(run, PLAN))


def _edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """(role, text) of a conversation's turns after the edits."""
    due = "u"
    for edit in audit:
        role, text = next(turns)[2:4] if edit != "I" else ("", "")
        if edit == "D":
            continue
        role = role if edit == "K" else ROLES[due]
        due = "a" if role[0] == "u" else "u"
        yield role, text


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of every turn after the edits of ``plan_repairs``.

    Rows of a conversation come together and in order.
    """
    rows, order = _ordered(turns)
    heads = plans.select("conv_id", "audit").withColumns(
        {name: F.lit(None) for name in ("turn", "role", "text", "start", "content")})
    both = heads.unionByName(rows.withColumn("audit", F.lit(None)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edited = ((conv_id, position, *turn)
                  for conv_id, rows in groupby(_records(batches), itemgetter(0))
                  for position, turn in enumerate(_edited(next(rows)[1], rows)))
        while some := list(islice(edited, 1000)):
            yield _batch(some, REPAIRED)

    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
            .select("conv_id", "audit", "role", "text").mapInArrow(run, REPAIRED))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, from rows in the order of ``repaired_turns``."""
    def digest(rows: Iterator[tuple]) -> str:
        total, between = hashlib.sha256(), ""
        for _, _, role, text in rows:
            total.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return total.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = ((conv_id, digest(rows)) for conv_id, rows in groupby(_records(batches), itemgetter(0)))
        while some := list(islice(digests, 1000)):
            yield _batch(some, "conv_id long, sha256 string")

    return turns.mapInArrow(run, "conv_id long, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with the SHA-256 of every repaired conversation (of nothing, if no turn is left)."""
    plans = materialize(plan_repairs(turns, conversations))
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "of")
    return plans.join(digests, plans["conv_id"].eqNullSafe(F.col("of")), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
