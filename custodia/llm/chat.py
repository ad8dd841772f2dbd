"""Chat formatting: turns to one text with loss flags, by a declared template.

A state machine over the roles checks the order of turns. Marks that stand in a
turn's own text get a backslash behind their first character, and one more where
there are some, so the text can be read back exactly and never ends its turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each role's text, the roles to learn from, and who may follow whom."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    learned: tuple[str, ...] = ("assistant",)
    #: Allowed next roles; "" is the start.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: Any other role is spelled out between the first two marks; the third ends its text.
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")

    def controls(self) -> str:
        marks = [m for pair in self.marks.values() for m in pair] + list(self.other)
        heads = "".join(sorted({re.escape(m[0]) for m in marks}))
        return f"([{heads}])(\\\\*)({'|'.join(re.escape(m[1:]) for m in marks)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self.controls(), r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self.controls().replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")

    def turn_pattern(self) -> str:
        """Groups: the opening mark, another role's name, the text, the closing mark."""
        opened, closed = zip(*self.marks.values())
        other = [re.escape(m) for m in self.other]
        return (f"(?s)({'|'.join(map(re.escape, opened))}|{other[0]}(.*?){other[1]})(.*?)"
                f"({'|'.join(map(re.escape, closed))}|{other[2]})")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, n_turns, valid, formatted, segments (text, loss).

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by turn (NULL first), then role and text; repeated rows stay. A NULL role
    or text is empty. ``valid`` tells whether the order of roles is allowed. The
    segments concatenated give ``formatted``; only the texts of learned roles carry
    loss. Rows with a NULL conv_id are one conversation.
    """
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def by_role(role: Column, which: int, other: Column) -> Column:
        chosen = other
        for name, marks in template.marks.items():
            chosen = F.when(role == name, F.lit(marks[which])).otherwise(chosen)
        return chosen

    def segments(turn: Column) -> Column:
        name = F.concat(F.lit(template.other[0]), template.escape(turn["role"]), F.lit(template.other[1]))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(by_role(turn["role"], 0, name), F.lit(False)),
                       part(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
                       part(by_role(turn["role"], 1, F.lit(template.other[2])), F.lit(False)))

    def follow(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for role, following in template.order.items():
            allowed = allowed | ((state["role"] == role) & turn["role"].isin(*following))
        return F.struct(turn["role"].alias("role"), (state["valid"] & allowed).alias("valid"))

    valid = F.aggregate("turns", F.struct(F.lit("").alias("role"), F.lit(True).alias("valid")), follow, lambda s: s["valid"])
    out = grouped.select("conv_id", F.size("turns").cast("long").alias("n_turns"), valid.alias("valid"),
                         F.flatten(F.transform("turns", segments)).alias("segments"))
    return out.select("conv_id", "n_turns", "valid", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``formatted`` conversations with their turns (role, text) read back from the text alone."""
    parts = lambda group: F.regexp_extract_all("formatted", F.lit(template.turn_pattern()), F.lit(group))

    def role(mark: Column, name: Column) -> Column:
        found = template.unescape(name)
        for known, marks in template.marks.items():
            found = F.when(mark == marks[0], F.lit(known)).otherwise(found)
        return found

    roles = F.zip_with(parts(1), parts(2), role)
    return formatted.withColumn("turns", F.zip_with(roles, parts(3), lambda r, t: F.struct(
        r.alias("role"), template.unescape(t).alias("text"))))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Sizes and digests of each formatted conversation, all taken from the formatted output."""
    template = ChatTemplate()
    read = read_conversations(format_conversations(turns, template), template)
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid")
