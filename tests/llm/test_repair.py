"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

import random
import re
from functools import lru_cache

import pytest

from gridlog.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, PLACE string"


def expected(turns):
    """(faults, cost, audit, repaired turns) by trying every edit of every row and up to two inserted turns between rows."""
    faults, seen = "", set()
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")
        faults += "b" if not end else "d" if (role, text) in seen else "t" if end[-1] not in ".!?" else "-"
        seen.add((role, text))

    @lru_cache(None)
    def best(at, kept, inserted):
        """Least (cost, audit, turns) for the rows from ``at`` on, after turns with the initials ``kept`` (the last two matter)."""
        options = []
        if at == len(turns):
            if kept in ("", "a"):
                options.append((0, "", ()))
        else:
            role, text = turns[at]
            ways = [("D", 2, None)]
            if faults[at] not in "bd":
                more = 5 * (faults[at] == "t")
                ways += [("K", more, role), ("R", 1 + more, "user"), ("R", 1 + more, "assistant")]
            for letter, cost, now in ways:
                if now is None or fits(kept, now[:1]):
                    rest = best(at + 1, kept if now is None else now[0], 0)
                    if rest:
                        options.append((cost + rest[0], letter + rest[1], (() if now is None else ((now, text),)) + rest[2]))
        if inserted < 2:
            for now in ("user", "assistant"):
                if fits(kept, now[0]) and (rest := best(at, now[0], inserted + 1)):
                    options.append((5 + rest[0], "I" + rest[1], ((now, ""), *rest[2])))
        return min(options, default=None)

    return faults, *best(0, "", 0)


def fits(kept, initial):
    return initial != "" and kept + initial in ("s", "u", "su", "ua", "au")


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why", "so ?\n", "", None, " \t", "ok.\x1c", "b|c,d\ne."]
    rows = {}
    for conv in range(300):
        n = rng.randint(1, 9)
        turns = sorted(rng.choice([*range(8), None, None]) or -1 if rng.random() < 0.1 else t for t in range(n))
        rows[conv] = [(None if t < 0 else t, rng.choices(roles, (6, 6, 2, 1, 1))[0], rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.randint(0, 9)}.") for t in turns]
    rows[None] = [(0, "user", "Hello"), (1, "assistant", "Hello.")]
    rows[1000] = [(t, "ua"[t % 2] == "u" and "user" or "assistant", f"Long {t}" + "."[: t % 7]) for t in range(700)]  # more rows than a stretch
    return rows


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(c, *r, "x") for c, turns in conversations.items() for r in turns]
    random.Random(1).shuffle(rows)
    placed = repair.in_order(spark.createDataFrame(rows, SCHEMA))
    plans = repair.plan_repairs(placed)
    found = {r["conv_id"]: r for r in plans.collect()}
    repaired = {}
    for r in sorted(repair.repaired_turns(placed, plans).collect(), key=lambda r: (r["place"], r["step"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert len(found) == len(conversations)
    for conv, turns in conversations.items():
        turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, *[v for v in t if v is not None]))
        if conv == 1000:
            assert found[conv]["edits"].count("D") + found[conv]["edits"].count("K") >= 600 and found[conv]["cost"] > 0
            assert re.fullmatch("s?(ua)+", "".join(r[0] for r, _ in repaired[conv]))
            continue
        faults, cost, audit, want = expected([t[1:] for t in turns])
        r = found[conv]
        assert (r["faults"], r["cost"], r["edits"].translate(str.maketrans("JS", "IR"))) == (faults, cost, audit), turns
        assert tuple(repaired.get(conv, [])) == want
        numbers = {t[0] for t in turns} - {None}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [t[1][:1] for t in turns]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_stretches_do_not_change_the_result():
    rng = random.Random(2)
    for _ in range(100):
        rows = [(rng.choice("suau?"), rng.choice("--tbd")) for _ in range(12)]
        whole = repair.lightest([repair.row_edits(*r) for r in rows], 0)
        parts = [repair.solve_stretch(*map("".join, zip(*rows[i : i + 4]))) for i in (0, 4, 8)]
        assert repair.joined(parts) == min(whole[s] for s in repair.COMPLETE if s in whole)[1]


def test_no_rows(spark):
    placed = repair.in_order(spark.createDataFrame([], SCHEMA))
    plans = repair.plan_repairs(placed)
    assert plans.count() == 0 and repair.repaired_turns(placed, plans).count() == 0
