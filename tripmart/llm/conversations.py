"""Repairs the structure of conversations at the least cost.

A conversation is well formed when it is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Turns may be deleted, given another role or
inserted, each at a cost. All ways to parse a damaged conversation are followed at
once, as a generalised LR parser does: its stacks share what they have in common, and
stacks with the same top are merged, of which the one with the cheapest edits stays
(of equally cheap ones, that whose edits come first in the alphabet). As a pair is
reduced as soon as it is complete, four stack tops are all that can occur.

Turns are read from the last to the first, so that each top knows the cheapest way to
go on from it; a second reading from the first turn then takes the edits. Either
reading needs one row at a time, whatever the length of the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stack tops: nothing yet, a system turn, an open pair, complete pairs.
START, SYSTEM, OPEN, PAIRS = range(4)
# The top that a role's initial leads to.
SHIFT = {START: {"s": SYSTEM, "u": OPEN}, SYSTEM: {"u": OPEN}, OPEN: {"a": PAIRS}, PAIRS: {"u": OPEN}}
# The role that an edit gives to a turn after each top.
GIVEN = {START: "user", SYSTEM: "user", OPEN: "assistant", PAIRS: "user"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
# Insertions that complete a conversation after its last turn, by top.
CLOSING = {START: 0, SYSTEM: 2, OPEN: 1, PAIRS: 0}
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\v\f\r"

Batches = Iterator[pa.RecordBatch]
Costs = tuple[int, int, int, int]
AT_END: Costs = tuple(INSERT * CLOSING[top] for top in range(4))


@cache
def cheapest_edits(after: Costs, initial: str, fault: int) -> tuple[Costs, str]:
    """For a turn and the costs of going on after it from each stack top: the costs
    of going on before it, less the smallest of them, and each top's next edit (D, I,
    K or R)."""
    kept = TRUNCATED * (fault == CUT_OFF)
    options = []
    for top in range(4):
        found = {"D": DELETE + after[top]}
        if fault not in (BLANK, DUPLICATE):
            if initial in SHIFT[top]:
                found["K"] = kept + after[SHIFT[top][initial]]
            found["R"] = REROLE + kept + after[SHIFT[top][GIVEN[top][0]]]
        options.append(found)
    for _ in range(4):  # an insertion leads to another top before the same turn
        for top, found in enumerate(options):
            found["I"] = INSERT + min(options[SHIFT[top][GIVEN[top][0]]].values())
    best = [min((cost, edit) for edit, cost in found.items()) for found in options]
    least = min(cost for cost, _ in best)
    return tuple(cost - least for cost, _ in best), "".join(edit for _, edit in best)


def _plan(batches: Batches) -> Batches:
    """Reads each conversation backwards and adds the next edit for every stack top;
    `illegal` tells if the turn and the one after it clash, `last` if no later row
    has its turn number."""
    conv, costs, later, later_turn = object(), AT_END, None, None
    for batch in batches:
        edits, illegal, last = [], [], []
        for own, turn, role, fault in zip(*(batch.column(x).to_pylist() for x in ("conv", "turn", "role", "fault"))):
            if own != conv:
                conv, costs, later, later_turn = own, AT_END, None, None
            initial = role[:1]
            costs, edit = cheapest_edits(costs, initial, fault)
            edits.append(edit)
            illegal.append(later is not None and initial + later not in LEGAL)
            last.append(turn is not None and turn != later_turn)
            later, later_turn = initial, turn
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.string()), pa.array(illegal, pa.bool_()), pa.array(last, pa.bool_())], [*batch.schema.names, "edits", "illegal", "last"])


_KEPT = ["turn", "fault", "illegal", "last"]
_EDITS = "conv long, turn long, fault int, illegal boolean, last boolean, text string, edit string, cost int, role string"


def _apply(batches: Batches) -> Batches:
    """Reads each conversation forwards and takes the planned edits: one row for each,
    in order. Inserted turns have no text and no turn number."""
    conv, top, batch = object(), PAIRS, None

    def insert() -> None:
        nonlocal top
        found.append((None, conv, "I", INSERT, GIVEN[top]))
        top = SHIFT[top][GIVEN[top][0]]

    for more in chain(batches, [None]):
        found: list[tuple] = []
        if more is None:  # all is read: only the last conversation is to be closed
            if batch is None:
                return
            more = batch.slice(0, 0)
            rows = [(0, object(), "", SOUND, "DDDD")]
        else:
            rows = zip(range(more.num_rows), *(more.column(x).to_pylist() for x in ("conv", "role", "fault", "edits")))
        batch = more
        for place, own, role, fault, edits in rows:
            if own != conv:
                for _ in range(CLOSING[top]):
                    insert()
                conv, top = own, START
            while edits[top] == "I":
                insert()
            edit = edits[top]
            if edit == "D":
                found.append((place, conv, edit, DELETE, role))
            else:
                role = role if edit == "K" else GIVEN[top]
                found.append((place, conv, edit, REROLE * (edit == "R") + TRUNCATED * (fault == CUT_OFF), role))
                top = SHIFT[top][role[0]]
        if not batch.num_rows:
            found.pop()
        place, of, edit, cost, role = zip(*found) if found else [()] * 5
        kept = [batch.column(x).take(pa.array(place, pa.int64())) for x in [*_KEPT, "text"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(of, pa.int64()), *kept, pa.array(edit, pa.string()), pa.array(cost, pa.int32()), pa.array(role, pa.string())],
            ["conv", *_KEPT, "text", "edit", "cost", "role"],
        )


_REPORT = {
    "conv": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
    "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
}


def _summarize(batches: Batches) -> Batches:
    """One row for each conversation, from its edits in order."""
    conv, report = object(), None
    for batch in chain(batches, [None]):
        done = []

        def finish() -> None:
            if report:
                gaps = report["max"] - report["min"] + 1 - report["turns"] if report["turns"] else 0
                faults = report["faults"]
                done.append((conv, gaps, faults[BLANK], faults[DUPLICATE], faults[CUT_OFF], report["illegal"], report["cost"], "".join(report["audit"]), report["text"].hexdigest()))

        names = ["conv", *_KEPT, "text", "edit", "cost", "role"]
        for own, turn, fault, illegal, last, text, edit, cost, role in zip(*(batch.column(x).to_pylist() for x in names)) if batch else ():
            if own != conv:
                finish()
                conv = own
                report = {"min": None, "max": None, "turns": 0, "faults": [0] * 4, "illegal": 0, "cost": 0, "audit": [], "text": hashlib.sha256(), "begun": False}
            if turn is not None:
                report["min"] = turn if report["min"] is None else report["min"]
                report["max"] = turn
            if fault is not None:
                report["faults"][fault] += 1
                report["turns"] += last
                report["illegal"] += illegal
            report["cost"] += cost
            report["audit"].append(edit)
            if edit != "D":
                report["text"].update(f"{chr(10) * report['begun']}{role}:{text or ''}".encode())
                report["begun"] = True
        if batch is None:
            finish()
        columns = zip(*done) if done else [()] * len(_REPORT)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, _REPORT.values())], list(_REPORT))


def _edits(turns: DataFrame, id_column: str) -> DataFrame:
    """All edits, with each conversation's in order and in one partition."""
    named = turns.select(
        F.col(id_column).cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(x), F.lit("")).alias(x) for x in ("role", "text")],
    )
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(trimmed == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND)
    )
    # The window and the sorts below work within the partitions of this one exchange.
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn")))
    marked = named.repartition("conv").withColumn("copy", earlier).withColumn("fault", fault.cast("int"))
    order = ["turn", "role", "text", "copy"]
    planned = marked.sortWithinPartitions("conv", *[F.desc_nulls_last(x) for x in order]).mapInArrow(
        _plan, "conv long, turn long, role string, text string, copy int, fault int, edits string, illegal boolean, last boolean"
    )
    return planned.sortWithinPartitions("conv", *[F.asc_nulls_first(x) for x in order]).mapInArrow(_apply, _EDITS)


def repaired_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, step, edit, cost, turn, role, text): the edits of every conversation, from
    step 0 on. Without the rows of edit D they are the repaired conversation.

    `turns` has the id, turn, role and text; its rows are taken by turn (NULL first),
    then role and text. Edits are K (keep), R (make it a user's or an assistant's
    turn, cost 1), D (delete, 2) and I (insert an empty turn, 5). Turns without
    anything but white space and repeats of an earlier role and text must go; turns
    that do not end in '.', '!' or '?' add 5 where they stay. NULL role or text counts
    as empty, a NULL id is a conversation of its own, and other columns are not read.
    """
    def number(batches: Batches) -> Batches:
        conv, step = object(), 0
        for batch in batches:
            steps = []
            for own in batch.column("conv").to_pylist():
                conv, step = own, step + 1 if own == conv else 0
                steps.append(step)
            columns = [batch.column(x) for x in ("edit", "cost", "turn", "role", "text")]
            yield pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(steps, pa.int64()), *columns], ["conv", "step", "edit", "cost", "turn", "role", "text"])

    return _edits(turns, id_column).mapInArrow(number, "conv long, step long, edit string, cost int, turn long, role string, text string").withColumnRenamed("conv", id_column)


def repair_report(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)
    for every conversation with turns, by the rules of `repaired_turns`.

    gaps counts the turn numbers missing between the smallest and the largest; of
    blank, duplicate and truncated turns each counts for the first that holds; illegal
    counts neighbours whose roles may not follow each other. cost and audit are the
    edits' costs and letters; the fingerprint is that of the repaired turns as
    'role:text', joined by line feeds.
    """
    return _edits(turns, id_column).mapInArrow(_summarize, ", ".join(f"{x} {'string' if pa.types.is_string(t) else 'long'}" for x, t in _REPORT.items())).withColumnRenamed("conv", id_column)
