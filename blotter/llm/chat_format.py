"""Format conversations for training, with DataFrame functions only.

A template names the control strings around a turn, the roles that are learned and which
role may follow which. The latter is a finite-state machine that runs over each conversation's
roles. A conversation becomes segments of text, each with a flag that says whether the loss
counts there: only the texts of learned roles have it.

Control strings inside texts are escaped: a backslash goes between ``<`` and ``|``, behind
any that are there already. That never happens by itself, so it can be taken back exactly.

Turns are ordered by number, then role and text; repeated rows are turns of their own. A null
role or text is empty, and rows without a conversation id form one conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Control strings begin with ``<|`` and hold no other one."""

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each role; "" is the start.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(rows: DataFrame, template: Template = Template(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation: its id, valid (whether the roles follow the template's order),
    segments (text and loss flag) and formatted, the segments' texts joined."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    turns = rows.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), text[0].alias("role"), text[1].alias("text")))).alias("turns_"))

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for role, following in template.follows.items():
            allowed = allowed | ((state == role) & turn.role.isin(*following))
        return F.when(allowed, turn.role)  # null from the first wrong turn on

    def segments(turn: Column) -> Column:
        parts = [(F.concat(F.lit(template.start), escape(turn.role), F.lit(template.middle)), F.lit(False)),
                 (escape(turn.text), turn.role.isin(*template.learned)), (F.lit(template.end), F.lit(False))]
        return F.array(*(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts))

    made = turns.select(id_col, F.aggregate("turns_", F.lit(""), step).isNotNull().alias("valid"),
                        F.flatten(F.transform("turns_", segments)).alias("segments"))
    return made.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role and text) that a formatted conversation holds."""
    def quoted(control: str) -> str:
        return rf"\Q{control}\E"

    pieces = F.split(formatted, quoted(template.end))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.substr(F.split(piece, quoted(template.middle))[0], F.lit(len(template.start) + 1))).alias("role"),
        unescape(F.split(piece, quoted(template.middle))[1]).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss flag, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
