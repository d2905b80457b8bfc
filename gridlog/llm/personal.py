"""Personal data in texts, also where it is disguised, with places in the text as it stands.

E-mail addresses, IPv4 addresses, payment card numbers and international phone numbers
are looked for twice: in the text itself, and in a reading of it in which letters and
digits that only look like plain ones, spelled digits and written-out "at" and "dot" are
made plain. The reading is the work of a chain of transducers. Each rewrites parts of the
text and hands on, for every character, from where to where it stood in the source, so
that what is found there can be traced back to source characters.

Defined results: a null or empty text holds no personal data; repeated rows give the same
spans; places count code points from 0, the end is exclusive.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlog.llm.common import add_from_text

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like the plain ones beside them.
LOOKALIKES = {
    "АВЕКМНОРСТХУЅІЈаеорсухѕіјԁһԛԝ": "ABEKMHOPCTXYSIJaeopcyxsijdhqw",  # Cyrillic
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοικνρυα": "ABEZHIKMNOPTYXoiknpua",  # Greek
    "。․·‧∙•": "......",
    "‐‑‒–—−": "------",
    "    　": "     ",
}
#: Characters that show nothing: soft hyphen, zero-width spaces and joiners, direction marks.
INVISIBLE = re.compile("[­​-‏⁠﻿]+")
#: The digits from 0 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine".split(),
    "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
)
DIGITS = {word: str(i) for words in DIGIT_WORDS for i, word in enumerate(words)}
WORD = rf"(?:{'|'.join(sorted(DIGITS, key=len, reverse=True))})"
#: How people write the signs of an address, inside brackets and bare.
AT, DOT = "(?:at|arobase|arroba|@)", r"(?:dot|punkt|point|punto|\.)"


@cache
def plain_characters() -> dict[int, str]:
    """The plain character for every one that looks like it: full-width forms, digits of all scripts, lookalikes."""
    plain = {0xFF01 + i: chr(0x21 + i) for i in range(94)}
    for c in map(chr, range(128, sys.maxunicode + 1)):
        if unicodedata.category(c) == "Nd":
            plain[ord(c)] = str(unicodedata.decimal(c))
    for odd, usual in LOOKALIKES.items():
        plain |= dict(zip(map(ord, odd), usual))
    return plain


class Reading:
    """A rewritten text; character i stood from ``starts[i]`` to ``ends[i]`` in the source."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> None:
        texts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            said = new(m)
            texts += self.text[at : m.start()], said
            starts += self.starts[at : m.start()], np.full(len(said), self.starts[m.start()])
            ends += self.ends[at : m.start()], np.full(len(said), self.ends[m.end() - 1])
            at = m.end()
        if at:
            self.text = "".join(texts) + self.text[at:]
            self.starts, self.ends = (np.concatenate([*new, old[at:]]) for new, old in ((starts, self.starts), (ends, self.ends)))


SPELLED_DOT = rf" *[\[({{<] *{DOT} *[\])}}>] *| +dot +"
#: The transducers after the one for single characters: what each rewrites, and to what.
TRANSDUCERS = (
    (INVISIBLE, lambda m: ""),
    (re.compile(r"&(?:#64|#x40|commat);", re.I), lambda m: "@"),
    (re.compile(r"&(?:#46|#x2e|period);", re.I), lambda m: "."),
    # a bare "at" counts only before a name whose dots are written out too
    (re.compile(rf" *[\[({{<] *{AT} *[\])}}>] *| +@ +| +at +(?=[a-z0-9-]+(?:{SPELLED_DOT})[a-z0-9-])", re.I), lambda m: "@"),
    (re.compile(rf"(?<=[a-z0-9])(?:{SPELLED_DOT})(?=[a-z0-9])", re.I), lambda m: "."),
    (re.compile(rf"\b{WORD}(?=[ .-]+(?:[0-9]|{WORD}\b))", re.I), lambda m: DIGITS[m[0].lower()]),
    (re.compile(rf"(?<=[0-9][ .-]){WORD}\b", re.I), lambda m: DIGITS[m[0].lower()]),
    (re.compile(r"\bplus +(?=[0-9])", re.I), lambda m: "+"),
)
#: What a text must hold for the transducers to matter.
WRITTEN_OUT = re.compile(rf"[\[({{<] *(?:{AT}|{DOT}) *[\])}}>]| dot | @ |&(?:#|commat|period)|\b{WORD}[ .-]+(?:[0-9]|{WORD}\b)|[0-9][ .-]{WORD}\b|\bplus +[0-9]", re.I)


def plain_reading(text: str) -> Reading | None:
    """The text with disguises undone, or None if it has none."""
    seen = text if text.isascii() else text.translate(plain_characters())
    if seen == text and not WRITTEN_OUT.search(text) and (text.isascii() or not INVISIBLE.search(text)):
        return None
    reading = Reading(seen)
    for pattern, new in TRANSDUCERS:
        reading.rewrite(pattern, new)
    return reading


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of addresses: a domain after an at sign, with all that fits before it."""
    free = 0
    for m in DOMAIN.finditer(text):
        start = free + len(text[free : m.start()].rstrip(LOCAL_PART))
        if start < m.start():
            yield start, m.end()
            free = m.end()
        else:
            free = m.start() + 1


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find(text: str) -> set[tuple[int, int, int]]:
    """(start, number of the kind, end) of everything in a plain text."""
    found = {(a, 0, b) for a, b in emails(text)} if "@" in text else set()
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split(".")):
            found.add((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.add((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.add((m.start(), 3, m.end()))
    return found


def find_all(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, number of the kind, end, disguised) in order; what is found in plain sight counts as that alone."""
    plain = find(text)
    hidden = set()
    if reading := plain_reading(text):
        for start, kind, end in find(reading.text):
            span = int(reading.starts[start]), kind, int(reading.ends[end - 1])
            if not any(k == kind and a <= span[0] and span[2] <= b for a, k, b in plain):
                hidden.add(span)
    return sorted([(*s, False) for s in plain] + [(*s, True) for s in hidden])


def find_personal_data(docs: DataFrame, text: str = "text", drop_text: bool = True) -> DataFrame:
    """Adds ``personal``: kind, start, end and whether it is disguised, of each piece of personal data, by start and kind."""
    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("disguised", "boolean")
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))

    def spans(texts: pa.Array) -> list[pa.Array]:
        found = (find_all(t.as_py() or "") for t in texts)
        return [pa.array([[(KINDS[kind], start, end, hidden) for start, kind, end, hidden in f] for f in found], arrow)]

    return add_from_text(docs, text, lambda: spans, [T.StructField("personal", T.ArrayType(span))], drop_text)


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
