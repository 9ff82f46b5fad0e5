"""Conversations as training text with a loss mask.

A template declares, for each role, the marks around a turn and whether its
text is trained on, and which role may follow which. Conversations become
lists of segments; marks that occur inside a text are escaped, so the text can
be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Turn:
    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Marks per role, marks for any other role, and the allowed order.

    ``follows`` maps a state (``start`` or the last role) to the roles that may
    come next; ``ends`` are the states in which a conversation is complete.
    The opening marks must differ from each other.
    """

    turns: dict[str, Turn]
    other: Turn  # the role's name stands between ``opening`` and ``name_end``
    name_end: str
    follows: dict[str, tuple[str, ...]]
    ends: tuple[str, ...]
    marks: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        pairs = [*self.turns.values(), self.other]
        found = dict.fromkeys(m for t in pairs for m in (t.opening, t.closing))
        object.__setattr__(self, "marks", (*found, self.name_end))


INSTRUCTIONS = Template(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    other=Turn("<<ROLE>>", "<</ROLE>>"),
    name_end="<<TEXT>>",
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    ends=("assistant",),
)


def _places(template: Template, escaped: bool) -> str:
    """Where a mark's first character is followed by backslashes and the mark's rest."""
    slash = r"\\" if escaped else ""
    return "|".join(rf"(?<={re.escape(m[0])}){slash}(?=\\*{re.escape(m[1:])})" for m in template.marks)


def escape(text: Column, template: Template = INSTRUCTIONS) -> Column:
    """Put one more backslash after the first character of every mark in a text."""
    return F.regexp_replace(text, _places(template, False), r"\\")


def unescape(text: Column, template: Template = INSTRUCTIONS) -> Column:
    return F.regexp_replace(text, _places(template, True), "")


def conversations(rows: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: segments, valid and first_error.

    Reads conv_id, turn, role and text. Turns are ordered by ``turn``, ties by
    role and text; repeated rows stay. ``segments`` lists (text, loss) pieces
    whose texts joined are the formatted conversation. ``first_error`` is the
    index of the first turn that the template's order does not allow, the
    number of turns if the conversation ends too early, else NULL; such
    conversations are formatted all the same, with ``valid`` false. A NULL
    text is empty, a NULL role is the role of no name. All turns of one
    conversation meet in one row, as they form one training example.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])

    def step(state: Column, turn: Column) -> Column:
        fits = F.array_contains(allowed, F.concat(state["last"], F.lit(">"), turn["role"]))
        error = F.when(state["error"].isNull() & ~fits, state["n"]).otherwise(state["error"])
        return F.struct((state["n"] + 1).alias("n"), turn["role"].alias("last"), error.alias("error"))

    begin = F.struct(F.lit(0).alias("n"), F.lit(START).alias("last"), F.lit(None).cast("int").alias("error"))
    walked = grouped.withColumn("end", F.aggregate("turns", begin, step))

    def segments(turn: Column) -> Column:
        piece = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        body = escape(turn["text"], template)
        name = F.concat(F.lit(template.other.opening), escape(turn["role"], template), F.lit(template.name_end))
        out = F.array(piece(name), piece(body, template.other.loss), piece(F.lit(template.other.closing)))
        for role, marks in template.turns.items():
            out = F.when(turn["role"] == role, F.array(piece(F.lit(marks.opening)), piece(body, marks.loss), piece(F.lit(marks.closing)))).otherwise(out)
        return out

    early = F.when(~F.col("end.last").isin(*template.ends), F.col("end.n"))
    error = F.coalesce("end.error", early)
    return walked.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), error.isNull().alias("valid"), error.alias("first_error"))


def read_back(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) of a formatted conversation."""
    marks = {**template.turns, "": template.other}
    pattern = "|".join(rf"{re.escape(t.opening)}.*?{re.escape(t.closing)}" for t in marks.values())
    inner = lambda turn, opening, closing: F.substring(turn, len(opening) + 1, F.length(turn) - len(opening + closing))

    def parse(turn: Column) -> Column:
        named = inner(turn, template.other.opening, template.other.closing)
        split = F.split(named, re.escape(template.name_end), 2)
        pair = lambda role, text: F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))
        out = pair(F.get(split, F.lit(0)), F.get(split, F.lit(1)))
        for role, t in template.turns.items():
            out = F.when(F.startswith(turn, F.lit(t.opening)), pair(F.lit(role), inner(turn, t.opening, t.closing))).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){pattern}"), F.lit(0)), parse)
