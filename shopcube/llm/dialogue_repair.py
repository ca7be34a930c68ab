"""Repairing the structure of dialogues at the least cost.

A sound dialogue has one system turn at most, at its start, and then user and assistant in turn.
Repairs are deductions in a weighted hypergraph.  An item says that the first turns of a dialogue
are repaired and which role came last; keeping, rerolling or deleting the next turn, or inserting
one, derives further items.  The agenda pops the lightest item by (cost, audit), where the audit is
the string of edits so far.  Every edit makes both larger, and of two audits of one item with equal
costs none is the beginning of the other, so an item popped once is final.  Long dialogues are
parsed in stretches, and the lightest derivations of neighbouring stretches are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.llm.storage import saved
from shopcube.operators.ranking import distributed_row_number

#: What may follow: from nothing, from a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = (START, ASSISTANT)
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
CUT_OFF = 3  # added for a turn that breaks off and isn't deleted
ROLES = {"u": "user", "a": "assistant"}
#: A turn is one character: its role's initial (x: another role); a capital must be deleted, and a digit
#: stands for a turn that breaks off.
CUT_OFF_CODES = dict(zip("1234", "suax"))
STRETCH, EDITS_AT_ONCE = 500, 10_000


@lru_cache(maxsize=4096)
def lightest(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """The lightest repair of a stretch of turns for each role it can end with."""
    agenda, final, ends = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, audit, done, role = heappop(agenda)
        if (done, role) in final:
            continue
        final.add((done, role))

        def derive(edit: str, initial: str | None, taken: int, extra: int = 0) -> None:
            after = role if initial is None else FOLLOWS.get((role, initial))
            if after is not None:
                heappush(agenda, (cost + COSTS[edit] + extra, audit + edit, done + taken, after))

        for initial in ROLES:
            derive("I", initial, 0)
        if done == len(turns):
            ends[role] = cost, audit
            continue
        code = turns[done]
        derive("D", None, 1)
        if not code.isupper():
            extra = CUT_OFF if code in CUT_OFF_CODES else 0
            derive("K", CUT_OFF_CODES.get(code, code), 1, extra)
            for initial in ROLES:
                derive("R", initial, 1, extra)
    return ends


def repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the lightest repair of a whole dialogue; of equal costs, the first in ASCII order."""
    best = {START: (0, "")}
    for at in range(0, len(turns), STRETCH):
        found = {}
        for role, (cost, audit) in best.items():
            for end, (more, edits) in lightest(turns[at:at + STRETCH], role).items():
                found[end] = min(found.get(end, (1 << 62, "")), (cost + more, audit + edits))
        best = found
    return min(best[end] for end in SOUND_ENDS if end in best)


def edits_of(turns: str) -> Iterator[tuple[int | None, str, str | None, int, bool]]:
    """Each edit with the number of its turn, the new role, its cost, and whether the turn's own role
    can't follow the one before."""
    initials = [CUT_OFF_CODES.get(c, c.lower()) for c in turns]
    number, role = 0, START
    for edit in repair(turns)[1]:
        cost, turn, misplaced, new = COSTS[edit], None, False, None
        if edit != "I":
            turn, code = number + 1, turns[number]
            misplaced = number > 0 and initials[number - 1] + initials[number] not in ("su", "ua", "au")
            cost += CUT_OFF if code in CUT_OFF_CODES and edit != "D" else 0
            number += 1
        if edit != "D":
            initial = initials[number - 1] if edit == "K" else "a" if role == USER else "u"
            role = FOLLOWS[role, initial]
            new = None if edit == "K" else ROLES[initial]
        yield turn, edit, new, cost, misplaced


def repair_dialogues(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> DataFrame:
    """The edits that make each dialogue sound, one row each, in order of ``place``.

    ``edit`` is K (keep), R (give the turn another role), D (delete) or I (insert an empty turn).  ``role``
    and ``text`` are those after the edit, so the rows without D are the repaired dialogue.  ``fault`` is
    the first that applies to the turn: ``blank``, ``duplicate`` (role and text came earlier; both must go)
    or ``truncated`` (no full stop, question or exclamation mark at the end).  ``misplaced`` tells whether the
    turn's role can't follow the one before.

    Turns are taken by number, those without one first and equal numbers by role and text.  Null
    roles and texts are empty.  Rows without a dialogue id take no part; other columns are ignored.
    Texts are never gathered: of a whole dialogue, one task holds a character for each turn.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("_id"), F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = saved(distributed_row_number(rows, ["_id"], [F.col("turn").asc_nulls_first(), "role", "text"], "number"), "turns")
    first = rows.groupBy("_id", "role", "text").agg(F.min("number").alias("_first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    judged = saved(rows.join(first, ["_id", "role", "text"]).withColumn(
        "fault", F.when(last == "", "blank").when(F.col("number") > F.col("_first"), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")).select("_id", "number", "role", "text", "fault"), "judged-turns")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), F.upper(initial)).when(
        F.col("fault") == "truncated", F.translate(initial, "suax", "1234")).otherwise(initial)
    coded = judged.groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("number", code.alias("code")))).alias("_turns"))
    coded = coded.select("_id", F.array_join(F.transform("_turns", lambda t: t["code"]), "").alias("_turns"))

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for batch in batches:
            for i, codes in enumerate(batch.column(1).to_pylist()):
                for place, edit in enumerate(edits_of(codes)):
                    out.append((i, place, *edit))
                    if len(out) == EDITS_AT_ONCE:
                        yield table(batch, out)
                        out = []
            if out:
                yield table(batch, out)
                out = []

    def table(batch: pa.RecordBatch, out: list[tuple]) -> pa.RecordBatch:
        at, *columns = zip(*out)
        return pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(at, pa.int64())), *map(pa.array, columns, (
                pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.bool_()))],
            names=["_id", "place", "number", "edit", "new_role", "cost", "misplaced"])

    kind = rows.schema["_id"].dataType.simpleString()
    edits = coded.mapInArrow(derive, f"_id {kind}, place bigint, number int, edit string, new_role string, cost bigint, misplaced boolean")
    return edits.join(judged, ["_id", "number"], "left").select(
        F.col("_id").alias(conversation), "place", "edit", F.coalesce("new_role", "role").alias(role),
        F.coalesce("text", F.lit("")).alias(text), "fault", "misplaced", "cost")
