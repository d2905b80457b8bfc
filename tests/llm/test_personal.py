"""Personal data against the plain patterns; all addresses and numbers are made up for the tests."""

import random
import re

from gridlog.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111 1111 1111 1111"
DISGUISED = {
    "write to jo.doe [at] example (dot) org today": ("email", "jo.doe [at] example (dot) org"),
    "I am jo at example dot org": ("email", "jo at example dot org"),
    "é jo＠exаmple.org!": ("email", "jo＠exаmple.org"),
    "x jo​hn&#64;example.org": ("email", "jo​hn&#64;example.org"),
    "from 192 dot 0 dot 2 dot 17 again": ("ip", "192 dot 0 dot 2 dot 17"),
    "plus one five five five 0100 two two 99": ("phone", "plus one five five five 0100 two two 99"),
    "card ４１１１ 1111 1111 one one one one.": ("card", "４１１１ 1111 1111 one one one one"),
}
CLEAN = ["Meet me at noon. One two three!", "Version 1.2.3 at example.org", "Look at this dot", "4111 1111 1111 1112", "300.1.1.1", "", None, "Двадцать один", "+1 23"]


def plain_spans(text):
    """(start, kind, end) by the patterns alone."""
    found = set()
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            checked = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            fits = {
                "email": True,
                "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and checked % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.add((m.start(), personal.KINDS.index(kind), m.end()))
    return found


def test_plain_data_equals_the_patterns():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", ".", "1", "22", "255", "256", "0012", " ", "-", "+", "(", ")", "_%", "é", CARD, "+1 (555) 010-0199", "jo@example.org", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert personal.find(text) == plain_spans(text), text


def test_disguised_data_is_traced_back(spark):
    rows = [(i, t) for i, t in enumerate([*DISGUISED, *CLEAN, f"{CARD} and jo@example.org"])]
    docs = spark.createDataFrame([(*r, "kept") for r in rows + rows[:1]], "doc_id long, text string, PERSONAL string")
    found = personal.find_personal_data(docs, drop_text=False).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        spans = [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["personal"]]
        if r["text"] in DISGUISED:
            assert DISGUISED[r["text"]] in spans, r
        elif r["text"] in CLEAN:
            assert spans == [], r
        else:
            assert spans == [("card", CARD), ("email", "jo@example.org")]
            assert not any(s["disguised"] for s in r["personal"])


def test_long_runs_take_linear_time():
    for unit in ("a", "1", "@", "1.", "+1", " ", "one ", "a@", "[at]", "1 "):
        personal.find_all(unit * (200_000 // len(unit)))
