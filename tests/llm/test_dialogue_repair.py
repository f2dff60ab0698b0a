"""Dialogue repair against trying out all edits, on made-up damaged turns."""

import itertools
import random
import re
import uuid

import pytest

from headline_analytics.llm.dialogue_repair import joined, lightest, repair, repair_dialogues, turn_segment

SOUND = re.compile(r"(s?(ua)+)?")


@pytest.fixture
def work(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


def _all_repairs(roles, faults, insertions=3):
    """(cost, edits) of every way to edit the turns into a sound conversation with few insertions."""
    choices = []
    for role, fault in zip(roles, faults):
        extra = 3 * (fault == "t")
        ways = [("D", 4, "")]
        if fault not in "bd":
            ways += [("K", extra, role), ("R", extra + 3, "u"), ("R", extra + 3, "a")]
        choices.append(ways)
    for n in range(insertions + 1):
        for places in itertools.combinations_with_replacement(range(len(roles) + 1), n):
            slots = []
            for i in range(len(roles) + 1):
                slots += [[("I", 3, "u"), ("I", 3, "a")]] * places.count(i) + choices[i:i + 1]
            for way in itertools.product(*slots):
                if SOUND.fullmatch("".join(role for _, _, role in way)):
                    yield sum(cost for _, cost, _ in way), "".join(edit for edit, _, _ in way)


def test_the_lightest_derivation_is_the_cheapest_of_all_edits():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randint(1, 4)
        roles, faults = "".join(rng.choices("suax", k=n)), "".join(rng.choices("---bdt", k=n))
        segment = joined([turn_segment(r, f) for r, f in zip(roles, faults)])
        assert repair([(roles, segment)])[:2] == min(_all_repairs(roles, faults)), (roles, faults)


def test_stretches_joined_give_the_same_as_single_turns():
    rng = random.Random(4)
    for n in (5, 60, 700):
        roles, faults = "".join(rng.choices("suuaax", k=n)), "".join(rng.choices("----bdt", k=n))
        turns = [turn_segment(r, f) for r, f in zip(roles, faults)]
        at_once = min(w for end, w in lightest(turns, "").items() if end in ("", "a"))
        size = rng.randint(2, 9)
        stretches = [(roles[i:i + size], joined(turns[i:i + size])) for i in range(0, n, size)]
        cost, edits, made = repair(stretches)
        assert (cost, edits) == at_once
        assert "".join(edit for steps in made for edit, _, _ in steps) == edits
        assert [t for steps in made for _, t, _ in steps if t is not None] == [i % size for i in range(n)]


def _repaired(rows, work, spark):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    steps, report = repair_dialogues(turns, work)
    lines = {}
    for r in steps.orderBy("conv_id", "stretch", "place").collect():
        lines.setdefault(r.conv_id, []).append((r.edit, r.turn, r.role, r.text))
    return lines, {r.conv_id: tuple(r)[1:] for r in report.collect()}


def test_faults_and_repaired_turns(spark, work):
    rows = [(1, 1, "user", "Hello?", "kept"), (1, 2, "assistant", "Yes.", None),
            (2, 1, "system", "Be kind.", None), (2, 2, "user", "Why?", None), (2, 2, "user", "Why?", None),
            (2, 5, "assistant", " \n", None), (2, 6, "user", "Because.", None),
            (3, None, None, None, None), (3, None, "user", "No end", None)]
    lines, report = _repaired(rows, work, spark)
    assert lines[1] == [("K", 1, "user", "Hello?"), ("K", 2, "assistant", "Yes.")]
    assert [line for line in lines[2] if line[0] != "D"] == [
        ("K", 1, "system", "Be kind."), ("K", 2, "user", "Why?"), ("R", 6, "assistant", "Because.")]
    assert report[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert report[2] == (2, 1, 1, 0, 1, 11, "KKDDR")
    assert report[3] == (0, 1, 0, 1, 1, 8, "DD")


def test_a_long_conversation_with_repeats_far_apart(spark, work):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(2000)]
    rows += [(1, 2000, "user", "Turn 4.", None), (1, 2001, "assistant", "Turn 5.", None)]
    lines, report = _repaired(rows, work, spark)
    assert report[1] == (0, 0, 2, 0, 0, 8, "K" * 2000 + "DD")
    assert [line[1] for line in lines[1]] == list(range(2002))


def test_no_turns_give_no_rows(spark, work):
    assert _repaired([], work, spark) == ({}, {})
