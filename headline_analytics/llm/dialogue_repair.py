"""Repairing the turns of damaged conversations by their cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, each at a cost. The
cheapest repair is the lightest derivation of a goal item in a weighted deduction system (Knuth,
1977). An item says that the first i segments can be turned into a conversation that ends in a
state. An item and a segment, or an item and an insertion, derive a further item; the weight of
what they derive is the sum of their costs and the joint list of their edits, and never less than
theirs. So items leave the agenda in order of weight, and the first to leave is final.

A segment is a single turn or a whole stretch of turns already solved for each state before and
after it. Long conversations are cut into stretches that Spark solves side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from headline_analytics.llm.stages import stored

STRETCH_BITS = 8  # a stretch has 256 turn numbers
AT_ONCE = 16  # segments joined by one agenda
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
KEPT, RELABELLED, DELETED, INSERTED = "K", "R", "D", "I"

# The state of a conversation is the initial of its last turn's role, "" before the first turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
WHITE = " \t\n\x0b\x0c\r"

# A weight is (cost, edits); a segment maps (state before, state after) to the weight of getting there.
Weight = tuple[int, str]
Segment = dict[tuple[str, str], Weight]


@lru_cache(maxsize=None)
def turn_segment(role: str, fault: str) -> Segment:
    """What can be done with one turn, from the initial of its role and of its fault ('-' for none)."""
    segment = {(state, state): (DELETE, DELETED) for state in NEXT}
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        for state, following in NEXT.items():
            for new in following:
                if new == role:
                    segment[state, new] = (extra, KEPT)
                elif new != "s":
                    segment[state, new] = (extra + RELABEL, RELABELLED)
    return segment


def lightest(segments: list[Segment], start: str) -> dict[str, Weight]:
    """The lightest way through all segments from a state to each state; ties go to the least edits."""
    moves = [{state: [(after, weight) for (before, after), weight in segment.items() if before == state] for state in NEXT}
             for segment in segments]
    agenda: list[tuple[int, str, int, str]] = [(0, "", 0, start)]
    final: dict[tuple[int, str], Weight] = {}
    ends = 0
    while agenda and ends < len(NEXT):
        cost, edits, i, state = heappop(agenda)
        if (i, state) in final:
            continue
        final[i, state] = cost, edits
        if i == len(segments):
            ends += 1
        else:
            for after, (more, done) in moves[i][state]:
                if (i + 1, after) not in final:
                    heappush(agenda, (cost + more, edits + done, i + 1, after))
        for new in NEXT[state]:
            if new != "s" and (i, new) not in final:
                heappush(agenda, (cost + INSERT, edits + INSERTED, i, new))
    return {state: weight for (i, state), weight in final.items() if i == len(segments)}


def joined(segments: list[Segment]) -> Segment:
    """One segment for a row of segments, however many; short rows of them are joined first."""
    while len(segments) > AT_ONCE:
        segments = [joined(segments[i:i + AT_ONCE]) for i in range(0, len(segments), AT_ONCE)]
    return {(start, end): weight for start in NEXT for end, weight in lightest(segments, start).items()}


@lru_cache(maxsize=50_000)
def stretch_segment(roles: str, faults: str) -> Segment:
    return joined([turn_segment(role, fault) for role, fault in zip(roles, faults)])


def steps(edits: str, roles: str) -> Iterator[tuple[str, int | None, str | None]]:
    """For each edit its letter, the turn it applies to (None: an inserted one) and the new role, if any."""
    state, turn = "", 0
    for edit in edits:
        new = None
        if edit == KEPT:
            state = roles[turn]
        elif edit != DELETED:
            state = NEXT[state][-1]
            new = {"u": "user", "a": "assistant"}[state]
        yield edit, None if edit == INSERTED else turn, new
        turn += edit != INSERTED


def repair(stretches: list[tuple[str, Segment]]) -> tuple[int, str, list[list[tuple[str, int | None, str | None]]]]:
    """The least cost, all edits, and the steps of each stretch, from its roles and its segment.

    Turns are counted within their stretch. What is inserted between two stretches counts with the
    later one, and with the last at the end.
    """
    whole = lightest([segment for _, segment in stretches], "") if len(stretches) <= AT_ONCE else {
        end: weight for (start, end), weight in joined([segment for _, segment in stretches]).items() if not start}
    cost, edits = min(whole[end] for end in SOUND_ENDS if end in whole)
    made: list[list[tuple[str, int | None, str | None]]] = [[] for _ in stretches]
    at, before, after = 0, 0, len(stretches[0][0])
    for edit, turn, role in steps(edits, "".join(roles for roles, _ in stretches)):
        while turn is not None and turn >= after:
            at += 1
            before, after = after, after + len(stretches[at][0])
        made[at].append((edit, None if turn is None else turn - before, role))
    return cost, edits, made


SEGMENT = "array<struct<before: string, after: string, cost: long, edits: string>>"
REPAIR = "cost long, edits string, illegal long, made array<array<struct<edit: string, turn: int, role: string>>>"


def _solved(roles, faults):
    return [(*states, *weight) for states, weight in stretch_segment(roles, faults).items()]


def _repaired(stretches):
    roles = "".join(s.roles for s in stretches)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, edits, made = repair([(s.roles, {(w.before, w.after): (w.cost, w.edits) for w in s.segment}) for s in stretches])
    return cost, edits, illegal, made


def _stretches(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in stretches of turn numbers, each with its first fault."""
    text = F.coalesce("text", F.lit(""))
    said = F.rtrim(text, F.lit(WHITE))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-2**63)).alias("at"), (said == "").alias("blank"),
        (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    rows = rows.withColumn("digest", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    repeated = rows.groupBy("conv_id", "digest").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    rows = rows.join(repeated.select("conv_id", "digest", "first"), ["conv_id", "digest"], "left")
    turn = F.struct("at", "role", "text", "turn", "blank", "cut", F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("repeated"))
    listed = rows.groupBy("conv_id", F.shiftright("at", STRETCH_BITS).alias("stretch")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def judged(t: Column, i: Column) -> Column:
        copy = F.coalesce(F.get("turns", i - 1) == t, F.lit(False))
        fault = F.when(t["blank"], "b").when(t["repeated"] | copy, "d").when(t["cut"], "t").otherwise("-")
        return F.struct(t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text"), fault.alias("fault"))

    return listed.select("conv_id", "stretch", F.transform("turns", judged).alias("turns"))


def repair_dialogues(turns: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and a report with one row a conversation.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are taken by their
    number, those without one first, and by role and text where numbers repeat; a NULL role or
    text counts as empty. Each turn has at most one fault: it is blank, it repeats an earlier turn
    of its conversation, or its text does not end in '.', '!' or '?'. Blank and repeated turns must
    go. No rows give no rows.

    The first result has `conv_id`, `stretch` and `place` (their order), `edit` (K kept, R given
    another role, D deleted, I inserted), `turn`, `role` and `text`; leave out deleted turns to get
    the repaired conversation. The report has `gaps` (missing turn numbers), `blank`, `duplicate`,
    `truncated`, `illegal` (neighbours whose roles cannot follow each other), `cost` and `edits`.

    A long conversation is spread over tasks by stretches of turn numbers; only its roles and
    edits, a few letters a turn, come together. Intermediate tables go to `work`.
    """
    rows = stored(_stretches(turns), f"{work}/stretches")
    initial = lambda t: F.when(F.left(t["role"], F.lit(1)).isin("s", "u", "a"), F.left(t["role"], F.lit(1))).otherwise("x")
    count = lambda fault: F.sum(F.size(F.filter("turns", lambda t: t["fault"] == fault))).cast("long")
    numbers = F.array_compact(F.transform("turns", lambda t: t["turn"]))
    outlined = rows.withColumn("roles", F.array_join(F.transform("turns", initial), "")) \
        .withColumn("faults", F.array_join(F.transform("turns", lambda t: t["fault"]), ""))
    conversations = outlined.withColumn("segment", udf(_solved, SEGMENT, useArrow=True)("roles", "faults")).groupBy("conv_id").agg(
        F.coalesce(F.max(F.array_max(numbers)) - F.min(F.array_min(numbers)) + 1 - F.sum(F.size(F.array_distinct(numbers))),
                   F.lit(0)).alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        F.sort_array(F.collect_list(F.struct("stretch", "roles", "segment"))).alias("stretches"))
    solved = stored(conversations.withColumn("repair", udf(_repaired, REPAIR, useArrow=True)("stretches")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "repair.*", "stretches.stretch"), f"{work}/repairs")
    made = solved.select("conv_id", F.inline(F.arrays_zip("stretch", "made")))
    edited = (made.join(rows, ["conv_id", "stretch"]).select("conv_id", "stretch", "turns", F.posexplode("made").alias("place", "step"))
              .withColumn("old", F.get("turns", F.col("step.turn"))))
    repaired = edited.select("conv_id", "stretch", "place", "step.edit", "old.turn", F.coalesce("step.role", "old.role").alias("role"),
                             F.coalesce("old.text", F.lit("")).alias("text"))
    return repaired, solved.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")
