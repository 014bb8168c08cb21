"""Format conversations for training from a declarative template.

A template names the control strings around a turn, the roles whose texts are
learned, and which role may follow which. Control strings inside a role or a
text are escaped by one backslash after their first character (one more if
backslashes already stand there), so formatted text always parses back to the
same turns. The output of a conversation is a list of text segments, each with
a loss flag; only texts of learned roles carry it.

Defined results: a NULL role or text counts as empty; turns sort by (turn,
role, text), NULL first, so ties and repeated rows have one order; rows with a
NULL conv_id form one conversation; an empty table gives no rows. A
conversation whose turns break the order is formatted too, with ``valid``
false. Only the columns conv_id, turn, role and text are read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Control strings, learned roles and the role state machine.

    ``follows`` maps a state (the last role, or "" at the start) to the roles
    that may come next; a conversation may end in the ``final`` states.
    """

    begin: str = "<|turn|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    also_escape: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",),
        "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        firsts = {c[0] for c in self.controls}
        for c in self.controls:
            if len(c) < 2 or "\\" in c or firsts & set(c[1:]):
                raise ValueError(f"control string {c!r} would not escape reversibly")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.middle, self.end, *self.also_escape)

    def _first_chars(self, backslashes: str) -> str:
        """Pattern of a control string's first character, by what follows it."""
        return "(" + "|".join(
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})" for c in self.controls) + ")"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_chars(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_chars(r"\\+") + r"\\", "$1")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, n_turns, valid, segments): segments is an array of (text, loss)."""
    t = template
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Escaping runs per row, before the rows of a conversation meet.
    rows = turns.select(
        "conv_id", F.struct("turn", role.alias("role"), t.escape(role).alias("name"),
                            t.escape(text).alias("text")).alias("row"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    moves = F.array(*[F.lit(f"{a}\n{b}") for a, nexts in t.follows.items() for b in nexts])
    broken = "\n"
    state = F.aggregate("rows", F.lit(""), lambda s, r: F.when(
        F.array_contains(moves, F.concat(s, F.lit("\n"), r["role"])), r["role"]).otherwise(broken))

    def segments(r: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(t.begin), r["name"], F.lit(t.middle)), F.lit(False)),
            part(r["text"], r["role"].isin(*t.learned)),
            part(F.lit(t.end), F.lit(False)))

    return talks.select(
        "conv_id", F.size("rows").cast("long").alias("n_turns"),
        state.isin(*t.final).alias("valid"),
        F.flatten(F.transform("rows", segments)).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str, template: Template = Template()) -> Column:
    """The texts under the loss mask, unescaped, one after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: template.unescape(s["text"])), "")


def parse_formatted(formatted: Column | str, template: Template = Template()) -> Column:
    """The turns in a formatted text: an array of (role, text)."""
    t = template

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(1), F.length(part) - len(t.end))
        role = F.substring_index(body, t.middle, 1)
        text = F.substring(body, F.length(role) + len(t.middle) + 1, F.length(body))
        return F.struct(t.unescape(role).alias("role"), t.unescape(text).alias("text"))

    parts = F.split(formatted, re.escape(t.begin))
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Sizes and SHA-256 digests of each conversation, read back from its
    formatted text, to compare a formatted corpus with its source."""
    out = (format_conversations(turns, template)
           .withColumn("formatted", formatted_text("segments"))
           .withColumn("learned", learned_text("segments", template)))
    lines = F.transform(parse_formatted("formatted", template),
                        lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return (out.withColumn("lines", lines)
            .select("conv_id", F.size("lines").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("lines", "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
