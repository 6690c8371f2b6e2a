"""Chat formatting: conversations as one training text with a loss mask.

A template declares the marks around a turn, the roles that learn and which
role may follow which.  A finite-state machine walks the roles of each
conversation and notes where the order breaks.  The output is a list of text
segments, each with a loss flag; their concatenation is the training text.

Marks inside a text are escaped so that it cannot forge a turn, and `read_back`
restores every text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.text import whole


@dataclass(frozen=True)
class Template:
    """Every mark contains `guard`, which escaped texts never do."""
    guard: str = "<|"
    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    learn: tuple[str, ...] = ("assistant",)
    # state: roles that may come next; '' is the start, and each role is a state
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHAT = Template()


def escape(text: Column, template: Template = CHAT) -> Column:
    """Without `guard`: its second character is set apart by '&;', and '&' by 'amp'."""
    first, rest = template.guard[0], template.guard[1:]
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit(template.guard), F.lit(f"{first}&;{rest}"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&;"), F.lit("")), F.lit("&amp;"), F.lit("&"))


def escape_role(role: Column, template: Template = CHAT) -> Column:
    """As `escape`, and in one line, because a line end closes the role."""
    return F.replace(escape(role, template), F.lit("\n"), F.lit("&n;"))


def _broken_at(roles: Column, template: Template) -> Column:
    """Position of the first turn that the order doesn't allow; null if all are fine."""
    allowed = F.array(*[F.lit(f"{state}>{role}") for state, after in template.order.items() for role in after])
    end = F.aggregate(
        roles, F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("broken")),
        lambda now, role: F.struct(
            role.alias("state"), (now["at"] + 1).alias("at"),
            F.coalesce(now["broken"], F.when(~F.array_contains(allowed, F.concat(now["state"], F.lit(">"), role)), now["at"]))
            .alias("broken")))
    return end["broken"]


def format_conversations(turns: DataFrame, template: Template = CHAT, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """(key, segments, broken_at) of every conversation, one row each.

    Turns go by `turn`, then role and text; null roles and texts count as
    empty, null turns come first and null keys make up one conversation.  A
    conversation whose roles are out of order is formatted all the same, with
    the position of its first wrong turn in broken_at.
    """
    name = F.coalesce(F.col(role), F.lit(""))
    turn_list = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), name.alias("role"), whole(text).alias("text"))))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.turn_start), escape_role(t["role"], template), F.lit("\n")).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escape(t["text"], template).alias("text"), t["role"].isin(*template.learn).alias("loss")),
        F.struct(F.lit(template.turn_end).alias("text"), F.lit(False).alias("loss")))))
    return (turns.groupBy(key).agg(turn_list.alias("turns"))
            .select(key, segments.alias("segments"), _broken_at(F.col("turns.role"), template).alias("broken_at")))


def training_text(segments: str = "segments") -> Column:
    return F.array_join(F.col(f"{segments}.text"), "")


def learnt_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was written."""
    return unescape(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def read_back(formatted: Column, template: Template = CHAT) -> Column:
    """array<struct<role, text>>: the turns of a training text, unescaped."""
    parts = F.filter(F.split(formatted, r"\Q" + template.turn_start + r"\E", -1), lambda _, k: k > 0)
    return F.transform(parts, lambda part: F.struct(
        unescape(F.replace(F.substring_index(part, "\n", 1), F.lit("&n;"), F.lit("\n"))).alias("role"),
        unescape(F.substring(part, F.locate("\n", part) + 1, F.length(part) - F.locate("\n", part) - len(template.turn_end)))
        .alias("text")))
