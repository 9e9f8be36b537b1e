"""Formatting conversations for training, with a loss flag for each text segment.

A template declares the control strings, the roles that are trained on and the
turn orders it accepts, the last as a finite-state machine over roles.  Control
strings inside texts are escaped so that the formatted text reads back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns and the machine that accepts their order.

    Both marks must begin with ``<|``, which escaping keeps out of texts.
    ``moves`` maps a state to the roles it accepts and the state each leads to.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    moves: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final: tuple[str, ...] = ("answered",)


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``; texts that have one already get one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _accepts(turns: Column, template: ChatTemplate) -> Column:
    """Whether the machine ends in a final state after all turns."""
    steps = {f"{state} {role}": to for state, roles in template.moves.items() for role, to in roles.items()}
    moves = F.create_map(*[F.lit(x) for step in steps.items() for x in step])
    state = F.aggregate(
        turns,
        F.lit("start"),
        lambda at, turn: F.coalesce(F.try_element_at(moves, F.concat_ws(" ", at, turn["role"])), F.lit("refused")),
    )
    return state.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, accepted, and segments of text and loss flag.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn,
    then role, then text, with nulls first; repeated rows stay repeated.  A
    null text is empty and a null role is an empty role.  The segments, joined,
    are the formatted text; conversations in an order that the machine refuses
    are formatted too and marked by ``accepted``.  A conversation is one value,
    so its turns must fit in one row.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("turn"),
    )
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        # Roles are URL-encoded, which leaves plain names as they are.
        head = F.concat(F.lit(template.begin), F.url_encode(turn["role"]), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.loss_roles)),
            segment(F.lit(template.end + "\n"), F.lit(False)),
        )

    return gathered.select(
        "conv_id",
        _accepts(F.col("turns"), template).alias("accepted"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted text back into an array of role and text."""
    parts = F.split(formatted, "\\Q" + template.begin + "\\E", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        rest = F.substring(part, F.char_length(role) + 2, F.char_length(part))
        text = F.substring_index(rest, template.end, 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)
