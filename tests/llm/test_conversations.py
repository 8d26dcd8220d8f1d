"""The cheapest repair equals an exhaustive search; the turns are made up for the test."""

import itertools
import re

import pytest

from salescope.llm.conversations import GONE, apply_repairs, cheapest_edits, plan_repairs

GOAL = re.compile("(s?(ua)+)?")


def every_repair(turns: str, most: int):
    """All edits of cost up to `most`, as cost, letters and the roles they give."""
    if most < 0:
        return
    for role in "ua":
        for cost, edits, roles in every_repair(turns, most - 5):
            yield cost + 5, "I" + edits, role + roles
    if not turns:
        yield 0, "", ""
        return
    first, rest = turns[0], turns[1:]
    for cost, edits, roles in every_repair(rest, most - 2):
        yield cost + 2, "D" + edits, roles
    if first != GONE:
        extra = 5 * first.isupper()
        for cost, edits, roles in every_repair(rest, most - extra):
            yield cost + extra, "K" + edits, first.lower() + roles
        for role in "ua":
            for cost, edits, roles in every_repair(rest, most - extra - 1):
                yield cost + extra + 1, "R" + edits, role + roles


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits_equal_an_exhaustive_search(length):
    every = map("".join, itertools.product("suaoSUA" + GONE, repeat=length))
    for turns in itertools.islice(every, 0, None, 7 if length == 4 else 1):
        # Deleting everything is always possible.
        best = min((cost, edits) for cost, edits, roles in every_repair(turns, 2 * length) if GOAL.fullmatch(roles))
        assert tuple(cheapest_edits(turns)) == best, turns


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "assistant", " \n"), (1, 4, "user", "Yes."),
        (2, None, "user", "Why?"), (2, 3, "assistant", "So."), (2, 5, "assistant", "Because"), (3, 7, None, None),
        (None, 1, "user", "A."), (None, 2, "tool", "B.\n"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plan = plan_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plan.collect()}
    assert got == {
        1: (1, 1, 1, 0, 1, 5, "KKDDR"), 2: (1, 0, 0, 1, 1, 2, "KKD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 1, 1, "KR")}
    repaired = [tuple(r) for r in apply_repairs(turns, plan).collect()]
    assert sorted(repaired, key=str) == sorted([
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes."), (2, 0, "user", "Why?"),
        (2, 1, "assistant", "So."), (None, 0, "user", "A."), (None, 1, "assistant", "B.\n")], key=str)


def test_a_long_conversation_and_an_empty_table(spark):
    turns = spark.range(20_001).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "id || '.' as text")
    plan = plan_repairs(turns)
    row = plan.first()
    assert (row.cost, row.audit) == (2, "K" * 20_000 + "D") or row.cost == 2 and sorted(row.audit) == sorted("K" * 20_000 + "D")
    assert apply_repairs(turns, plan).count() == 20_000
    assert plan_repairs(turns.limit(0)).count() == 0
