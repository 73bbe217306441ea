"""Turn conversations into training text with a loss mask.

A declarative template says how a turn is marked and which roles are learned from. A finite-state
machine over the roles tells whether the turns come in a valid order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, what is learned, and which role may follow which.

    ``controls`` are strings that steer some model's input. Inside a text their first character
    is written as an entity, so that no text can open or close a turn.
    """

    turn_open: str = "<|im_start|>"
    role_end: str = "\n"
    turn_close: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("start", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )
    accepting: tuple[str, ...] = ("assistant",)


TEMPLATE = ChatTemplate()
# Stands for the string that ends a role wherever a role's own name holds it.
ROLE_END_ENTITY = "&role;"


def escape(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """``text`` without any control string; ``unescape`` restores it exactly."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for control in template.controls:
        text = F.replace(text, F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}"))
    return text


def unescape(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    for first in sorted({control[0] for control in template.controls}):
        text = F.replace(text, F.lit(f"&#{ord(first)};"), F.lit(first))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def valid_order(roles: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Run the state machine over an array of roles; true if it ends in an accepting state."""
    steps = [f"{a}>{b}" for a, after in template.follows for b in after]

    def move(state: Column, role: Column) -> Column:
        return F.when(F.concat(state, F.lit(">"), role).isin(steps), role).otherwise("invalid")

    return F.aggregate(roles, F.lit("start"), move, lambda state: state.isin(*template.accepting))


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: ``segments`` of text with a loss flag, and whether turns are valid.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The segments joined are the
    training text. Turns go by ``turn``, then role and text, so ties have one order; repeated rows
    stay repeated turns. A null role or text is empty. A null ``conv_id`` is one conversation.
    Conversations with turns in a wrong order are formatted too, with ``valid`` false. A
    conversation becomes one row, so it has to fit in memory; its rows are the only ones gathered.
    """
    clean = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def segments(turn: Column) -> Column:
        name = F.replace(escape(turn["role"], template), F.lit(template.role_end), F.lit(ROLE_END_ENTITY))
        role = F.concat(F.lit(template.turn_open), name, F.lit(template.role_end))
        return F.array(
            F.struct(role.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"], template).alias("text"), turn["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.turn_close).alias("text"), F.lit(False).alias("loss")),
        )

    return grouped.select(
        "conv_id",
        valid_order(F.col("turns.role"), template).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def read_back(formatted: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Recover the turns from the training text itself, and the learned text from the loss flags.

    Returns ``conv_id``, ``valid``, ``formatted``, ``turns`` (role and text) and ``learned``.
    """
    whole = formatted.select(
        "conv_id",
        "valid",
        F.array_join("segments.text", "").alias("formatted"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), ""
        ).alias("learned"),
    )
    opened = F.slice(F.split("formatted", f"\\Q{template.turn_open}\\E"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        at = F.locate(template.role_end, part)
        text = F.substring(part, at + len(template.role_end), F.length(part) - at - len(template.turn_close))
        name = F.replace(F.substring(part, F.lit(1), at - 1), F.lit(ROLE_END_ENTITY), F.lit(template.role_end))
        return F.struct(unescape(name, template).alias("role"), unescape(text, template).alias("text"))

    return whole.withColumn("turns", F.transform(opened, turn))
