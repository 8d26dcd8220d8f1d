"""Find what is wrong with conversations and repair their structure with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Turns are kept, deleted or given another role, and missing ones are inserted.
What has been said so far is one of four states, so any stretch of turns is known by its costs
between states.  Reconstruction is Hirschberg's: costs from the start and costs from the end meet in
the middle, the cheapest state there splits the conversation, and both halves are solved alone.  It
needs one character per turn, whatever the texts' size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RESHAPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
FAR = 1 << 60
SPACES = " \t\n\x0b\x0c\r"

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn, by the state before it and the first letter of the turn's role.
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
GONE, END = "x", "."


class Step(NamedTuple):
    cost: int
    edits: str


def _steps(turn: str) -> list[list[Step]]:
    """The cheapest edits of one turn from each state to each state, first in ASCII order among equals.

    `turn` is the first letter of the role (`o` for other roles), in upper case if the text is cut
    off, `GONE` for a turn that must be deleted, or `END` after the last turn.  Insertions come first.
    """
    best = [[Step(FAR, "")] * 4 for _ in range(4)]
    for before in range(4):
        state = before
        for inserted in range(3):
            so_far, edits = inserted * INSERT, "I" * inserted
            options = []
            if turn == END:
                options += [(state, so_far, edits)] if state in (START, ASSISTANT) else []
            else:
                options.append((state, so_far + DELETE, edits + "D"))
                if turn != GONE:
                    kept = so_far + TRUNCATED * turn.isupper()
                    options.append((AFTER[state, NEXT_ROLE[state][0]], kept + RESHAPE, edits + "R"))
                    if (state, turn.lower()) in AFTER:
                        options.append((AFTER[state, turn.lower()], kept, edits + "K"))
            for after, cost, text in options:
                best[before][after] = min(best[before][after], Step(cost, text))
            state = AFTER[state, NEXT_ROLE[state][0]]
    return best


STEPS = {turn: _steps(turn) for turn in "suaoSUAO" + GONE + END}


def _forward(turns: str, state: int) -> tuple[list[int], list[int]]:
    """Costs of reaching each state from `state`, and the ASCII order of the edits that do so.

    Edits of two states hold equally many turns and end in one, so neither begins with the other
    and their order is settled for good.
    """
    costs, order = [FAR] * 4, [0] * 4
    costs[state] = 0
    for turn in turns:
        steps = STEPS[turn]
        found = [min((costs[q] + steps[q][r].cost, order[q], steps[q][r].edits) for q in range(4)) for r in range(4)]
        ranked = sorted(range(4), key=lambda r: found[r][1:])
        costs, order = [min(FAR, f[0]) for f in found], [ranked.index(r) for r in range(4)]
    return costs, order


def _backward(turns: str, state: int) -> list[int]:
    """Costs of getting from each state to `state`."""
    costs = [FAR] * 4
    costs[state] = 0
    for turn in reversed(turns):
        costs = [min(FAR, min(step.cost + cost for step, cost in zip(row, costs))) for row in STEPS[turn]]
    return costs


def _between(turns: str, first: int, last: int) -> Iterator[str]:
    """The least edits that lead from one state to another, turn by turn."""
    if len(turns) == 1:
        yield STEPS[turns][first][last].edits
    elif turns:
        middle = len(turns) // 2
        costs, order = _forward(turns[:middle], first)
        rest = _backward(turns[middle:], last)
        cross = min(range(4), key=lambda q: (costs[q] + rest[q], order[q]))
        yield from _between(turns[:middle], first, cross)
        yield from _between(turns[middle:], cross, last)


def cheapest_edits(turns: str) -> Step:
    """Cost and edits of a whole conversation: K(eep), R(ole changed), D(elete), I(nsert), in order."""
    costs, order = _forward(turns + END, START)
    last = min(range(4), key=lambda q: (costs[q], order[q]))
    return Step(costs[last], "".join(_between(turns + END, START, last)))


def _rows(turns: DataFrame) -> DataFrame:
    """Equal turns as one row with their number `n`; `first` tells whether role and text are new by then."""
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return rows.withColumn("first", F.row_number().over(earlier) == 1).withColumn("place", F.xxhash64("text"))


def _by_conversation(rows: DataFrame, *before: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *before, F.col("turn").asc_nulls_first(), "role", "place")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _stream(work: Callable[[Iterator[dict]], Iterator[dict]], turns: DataFrame, columns: str):
    """An Arrow function that runs `work` over all rows of a partition, and the schema of what it gives."""
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in work(_records(batches)):
            held.append(row)
            size += 64 + len(row.get("text", "")) + len(row.get("audit", ""))
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, arrow)

    return run, schema


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation:
    `conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`.

    `turns` has `conv_id, turn, role, text`; other columns are ignored.  Turns are taken by `turn`,
    nulls first, ties by role and a hash of the text.  A null role or text counts as one space.  Each
    turn has one fault at most: blank, a duplicate of an earlier role and text, or truncated (no
    `.`, `!` or `?` at its end).  `gaps` are missing turn numbers, `illegal` neighbours whose roles
    may not follow each other.  `audit` has one letter per edit.  An empty table gives no rows.
    """
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    letter = F.substring("role", 1, 1)
    coded = _rows(turns).select(
        "conv_id", "turn", "role", "place", "n", "first", letter.alias("letter"), (end == "").alias("blank"),
        (~end.isin(".", "!", "?")).alias("cut"))

    def plan(records: Iterator[dict]) -> Iterator[dict]:
        for conv_id, rows in groupby(records, lambda r: r["conv_id"]):
            counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
            codes, numbers, low, high, before = [], 0, None, None, None
            for row in rows:
                n, letter, turn = row["n"], row["letter"], row["turn"]
                if turn is not None:
                    numbers += turn != high
                    low, high = turn if low is None else low, turn
                counts["illegal"] += n - 1 + (before is not None and before + letter not in ("su", "ua", "au"))
                before = letter
                new = 0 if row["blank"] else int(row["first"])
                if row["blank"]:
                    counts["blank"] += n
                else:
                    counts["duplicate"] += n - new
                    counts["truncated"] += new * row["cut"]
                code = letter if letter and letter in "sua" else "o"
                codes.append((code.upper() if row["cut"] else code) * new + GONE * (n - new))
            repair = cheapest_edits("".join(codes))
            gaps = 0 if low is None else high - low + 1 - numbers
            yield {"conv_id": conv_id, "gaps": gaps, **counts, "cost": repair.cost, "audit": repair.edits}

    return _by_conversation(coded).mapInArrow(*_stream(
        plan, turns, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))


def apply_repairs(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired turns, `conv_id, turn, role, text`, numbered from 0; inserted turns have an empty text.

    `plan` comes from `plan_repairs` over the same turns.  Rows of a conversation lie together and in order.
    """
    told = _rows(turns).drop("first").withColumn("edits", F.lit(None).cast("string"))
    both = told.unionByName(plan.select("conv_id", F.col("audit").alias("edits")), allowMissingColumns=True)

    def repair(records: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(records, lambda r: r["conv_id"]):
            said = (row for row in group for _ in range(row["n"] or 1))
            state, number = START, 0
            for edit in next(said)["edits"]:
                row = None if edit == "I" else next(said)
                if edit == "D":
                    continue
                role = row["role"] if edit == "K" else NEXT_ROLE[state]
                state = AFTER[state, role[0]]
                yield {"conv_id": conv_id, "turn": number, "role": role, "text": row["text"] if row else ""}
                number += 1

    both = both.withColumn("told", F.col("edits").isNull())
    return _by_conversation(both, "told").mapInArrow(*_stream(repair, turns, "turn long, role string, text string"))
