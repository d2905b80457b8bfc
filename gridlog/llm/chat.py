"""Chat transcripts as training text, from a declarative template.

A template says how each role's turn opens and closes, whether its text counts for the
loss, and which role may follow which. The roles of a conversation run through that
finite-state machine; the turns become text segments with a loss flag each, joined into
one formatted text. Control characters inside texts and role names are escaped, so that
no text can pass for a turn's border, and the formatted text can be read back exactly.

Everything is built from SQL expressions. The turns of one conversation meet in one row,
as its formatted text does.

Defined results: null texts and roles are empty; turns stand in the order of their
numbers, then roles, then texts, and repeated rows are repeated turns; a conversation out
of order is formatted all the same, with ``valid`` false; rows without a conversation id
form one conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Opening of a turn up to its role, the role's end, the turn's end, and the rules of each role.

    These control strings must start with ``#``, ``:`` and ``<``, which texts have escaped.
    """

    opening: str = "### "
    role_end: str = ": "
    closing: str = "</turn>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)


TEMPLATE = Template()
#: Characters that a control string could start with; a backslash after each breaks it up.
ESCAPED = r"([\\#<:])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED + r"\\", "$1")


def valid_order(turns: Column, template: Template = TEMPLATE) -> Column:
    """Whether the turns' roles are a path through the template's machine that may end where it does."""
    steps = F.array(*[F.lit(f"{a}>{b}") for a, then in template.follows.items() for b in then])
    state = F.aggregate(
        turns,
        F.lit(""),
        lambda state, turn: F.when(F.array_contains(steps, F.concat(state, F.lit(">"), turn["role"])), turn["role"]).otherwise(F.lit("?")),
    )
    return state.isin(*template.last)


def format_conversations(rows: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """(conv_id, valid, segments, formatted, loss_spans) from rows of (conv_id, turn, role, text).

    ``segments`` holds text and loss flag; ``loss_spans`` says where the trained segments
    stand in ``formatted`` (start from 0 and length, in code points).
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.opening), escape(t["role"]), F.lit(template.role_end))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(escape(t["text"]), t["role"].isin(*template.trained)), part(F.lit(template.closing), F.lit(False)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def locate(seen: Column, s: Column) -> Column:
        size = F.char_length(s["text"])
        span = F.array(F.struct(seen["at"].alias("start"), size.alias("length")))
        return F.struct((seen["at"] + size).alias("at"), F.when(s["loss"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return (
        grouped.select("conv_id", valid_order(F.col("turns"), template).alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .withColumn("loss_spans", F.aggregate("segments", start, locate, lambda seen: seen["spans"]))
    )


def read_turns(formatted: Column, template: Template = TEMPLATE) -> Column:
    """The turns (role, text) of a formatted text, as they were before formatting."""
    pieces = F.filter(F.split(formatted, rf"\Q{template.closing}\E"), lambda p: p != "")
    body = F.lit(len(template.opening) + 1)

    def turn(piece: Column) -> Column:
        rest = F.substring(piece, body, F.char_length(piece))
        role = F.substring_index(rest, template.role_end, 1)
        text = F.substring(rest, F.char_length(role) + len(template.role_end) + 1, F.char_length(rest))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
