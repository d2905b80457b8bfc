"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation may open with a system turn; user and assistant then take turns, the
assistant last. Each way to bring the rows read so far into that order is a weighted
deduction: from a state after some rows, an edit of the next row leads to a state after
one row more, and an inserted turn to another state after the same rows. Knuth's method
for the lightest derivation takes the items from an agenda, lightest first. An item's
weight is its cost, then the rows passed, then its edits as text. Every deduction makes
it heavier and keeps the order of two weights, so an item is final when it is taken.

The rows of a long conversation are cut into stretches of a bounded number. Each stretch
is solved from every state in which it could begin; its solutions are the edits of one
more run of the same method over the stretches.

Defined results: null roles and texts are empty; turns stand in the order of their
numbers, nulls first, then of roles and texts; repeated rows are duplicates; rows without
a conversation id form one conversation; an empty table has no conversations.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlog.llm.common import stored

#: Costs of the edits; KEEP_CUT is added for a cut-off text that stays.
KEEP, REROLE, DELETE, INSERT, KEEP_CUT = 0, 1, 2, 5, 5
#: States: nothing kept yet, and after a system, user or assistant turn. Which turn may follow which.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
#: Letters of the edits. Two stand for one edit each: insert or rerole, to user or to assistant.
LETTERS = {"D": "delete", "I": "insert user", "J": "insert assistant", "K": "keep", "R": "rerole to user", "S": "rerole to assistant"}
#: Bits of the number of rows in a stretch.
STRETCH_BITS = 8
#: White space that leaves a text blank.
BLANK = " \t\n\x0b\f\r"


def row_edits(initial: str, fault: str) -> list[list[tuple[int, int, str]]]:
    """(next state, cost, letter) of every edit of a row, by the state before it."""
    edits = [[(state, DELETE, "D")] for state in range(len(FOLLOWS))]
    if fault in "bd":
        return edits
    stays = KEEP_CUT if fault == "t" else 0
    for state, follows in enumerate(FOLLOWS):
        if initial in follows:
            edits[state].append((follows[initial], KEEP + stays, "K"))
        edits[state] += [(follows[to], REROLE + stays, letter) for to, letter in (("u", "R"), ("a", "S")) if to in follows]
    return edits


INSERTS = [[(follows[to], INSERT, letter) for to, letter in (("u", "I"), ("a", "J")) if to in follows] for follows in FOLLOWS]


def lightest(steps: list[list[list[tuple[int, int, str]]]], start: int, inserts: bool = True) -> dict[int, tuple[int, str]]:
    """The least (cost, edits) that leads over all steps, by the state reached."""
    agenda, done, found = [(0, 0, "", start)], set(), {}
    while agenda:
        cost, passed, edits, state = heappop(agenda)
        if (passed, state) in done:
            continue
        done.add((passed, state))
        if passed == len(steps):
            found[state] = cost, edits
        else:
            for to, more, letters in steps[passed][state]:
                heappush(agenda, (cost + more, passed + 1, edits + letters, to))
        for to, more, letter in INSERTS[state] if inserts else ():
            heappush(agenda, (cost + more, passed, edits + letter, to))
    return found


@lru_cache(maxsize=20_000)
def solve_stretch(initials: str, faults: str) -> list[str]:
    """``from,to,cost,edits`` of the lightest edits between each two states."""
    steps = [row_edits(i, f) for i, f in zip(initials, faults)]
    return [f"{start},{to},{cost},{edits}" for start in range(len(FOLLOWS)) for to, (cost, edits) in lightest(steps, start).items()]


def stretch_solutions(initials: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([solve_stretch(i, f) for i, f in zip(initials, faults)], dtype=object)


def joined(solutions: list[list[str]]) -> str:
    """The edits of a whole conversation from its stretches' solutions."""
    steps = []
    for solution in solutions:
        steps.append([[] for _ in FOLLOWS])
        for start, to, cost, edits in (s.split(",") for s in solution):
            steps[-1][int(start)].append((int(to), int(cost), edits))
    found = lightest(steps, 0, inserts=False)
    return min(found[state] for state in COMPLETE if state in found)[1]


def lightest_edits(stretches: pd.Series) -> pd.Series:
    return stretches.map(joined)


def total_cost(edits: Column, faults: Column) -> Column:
    """What the edits of a conversation cost; texts that are cut off count unless deleted."""
    times = lambda letters: F.length(edits) - F.length(F.translate(edits, letters, ""))
    per_row = F.translate(edits, "IJ", "")
    cut_rows = F.arrays_zip(F.split(per_row, "").alias("edit"), F.split(faults, "").alias("fault"))
    cut = F.size(F.filter(cut_rows, lambda r: (r["fault"] == "t") & (r["edit"] != "D")))
    return (times("RS") * REROLE + times("D") * DELETE + times("IJ") * INSERT + cut * KEEP_CUT).cast("long")


def in_order(rows: DataFrame) -> DataFrame:
    """The rows with ``place``, which rises in the order of conversations and turns."""
    filled = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # a conversation may spread over many tasks; only rows alike up to here share one
    spread = filled.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
    ranked = spread.sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(ranked.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def find_faults(placed: DataFrame) -> DataFrame:
    """(conv_id, turn, place, initial, fault) of ordered rows.

    ``fault`` is b for a blank text, d for a role and text seen earlier in the conversation,
    t for a text that ends without ``.``, ``!`` or ``?``, else ``-``.
    """
    ended = F.rtrim(F.col("text"), F.lit(BLANK))
    narrow = placed.select("conv_id", "turn", "role", "place", F.md5("text").alias("digest"), (ended == "").alias("blank"), F.right(ended, F.lit(1)).isin(".", "!", "?").alias("whole"))
    first = narrow.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(~F.col("whole"), "t").otherwise("-")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    return narrow.join(first, "place", "left").select("conv_id", "turn", "place", initial.alias("initial"), fault.alias("fault"))


def plan_repairs(placed: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the least cost and the edits that reach it.

    ``initials``, ``faults`` and ``edits`` hold letters for the rows in their order, and
    ``stretches`` the first places of runs of rows with the number of rows in each. Of the
    edits that cost least, those that come first in the order of letters are taken.
    """
    rows = F.array_sort(F.collect_list(F.struct("place", "turn", "initial", "fault")))
    stretches = find_faults(placed).groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch")).agg(rows.alias("rows"))
    letters = lambda c: F.array_join(F.col(f"rows.{c}"), "")
    stretches = stretches.select(
        "conv_id",
        F.col("rows")[0]["place"].alias("place"),
        F.size("rows").alias("n_rows"),
        F.array_distinct("rows.turn").alias("turns"),
        letters("initial").alias("initials"),
        letters("fault").alias("faults"),
    )
    solved = stretches.withColumn("solutions", F.pandas_udf(stretch_solutions, "array<string>")("initials", "faults"))
    parts = F.array_sort(F.collect_list(F.struct("place", "n_rows", "turns", "initials", "faults", "solutions")))
    whole = solved.groupBy("conv_id").agg(parts.alias("parts"))
    planned = whole.select(
        "conv_id",
        F.array_compact(F.array_distinct(F.flatten("parts.turns"))).alias("turns"),
        *[F.array_join(F.col(f"parts.{c}"), "").alias(c) for c in ("initials", "faults")],
        F.pandas_udf(lightest_edits, "string")("parts.solutions").alias("edits"),
        F.transform("parts", lambda p: F.struct(p["place"].alias("place"), p["n_rows"].alias("n_rows"))).alias("stretches"),
    )
    count = lambda letter: F.regexp_count("faults", F.lit(letter)).cast("long")
    legal = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    gaps = F.array_max("turns") - F.array_min("turns") + 1 - F.size("turns")
    return planned.select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        (F.length("initials") - 1 - legal).cast("long").alias("illegal"),
        total_cost(F.col("edits"), F.col("faults")).alias("cost"),
        "initials",
        "faults",
        "edits",
        "stretches",
    )


def edits_by_row(edits: pd.Series, stretches: pd.Series) -> pd.Series:
    """Each row's place and letters: turns inserted before it, its own edit, and after the last row those that follow."""

    def cut(edits: str, stretches: list) -> list[dict]:
        places = (s["place"] + i for s in stretches for i in range(s["n_rows"]))
        return [{"place": p, "edits": e} for p, e in zip(places, re.findall(r"[IJ]*[DKRS](?:[IJ]+$)?", edits))]

    return pd.Series([cut(e, s) for e, s in zip(edits, stretches)], dtype=object)


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, step, edit, role, text): the turns after the repair, in the order of place and step."""
    by_row = F.pandas_udf(edits_by_row, "array<struct<place:long,edits:string>>")
    edits = plans.select(F.inline(by_row("edits", "stretches")))
    turn = lambda letter, at: F.struct(
        at.alias("step"),
        letter.alias("edit"),
        F.when(letter.isin("I", "R"), "user").when(letter.isin("J", "S"), "assistant").otherwise(F.col("role")).alias("role"),
        F.when(letter.isin("I", "J"), "").otherwise(F.col("text")).alias("text"),
    )
    turns = F.filter(F.transform(F.split("edits", ""), turn), lambda t: t["edit"] != "D")
    return placed.join(edits, "place").select("conv_id", "place", F.inline(turns))
