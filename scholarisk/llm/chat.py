"""Format conversations for training: turn-order check, template, loss mask and the way back.

Everything is a column expression: the turns of a conversation become an array,
``aggregate`` runs the finite-state machine over the roles, and ``transform``
emits the text segments with their loss flags.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn, which roles are learned, and which role may follow which.

    ``open + role + after_role + text + close`` is one turn.  ``follows`` maps a
    state to the roles allowed next; the state is the last role, or ``start``.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    @property
    def _first_characters(self) -> str:
        controls = (self.open, self.close, *self.reserved)
        return "[" + "".join(sorted({re.escape(c[0]) for c in controls})) + "]"

    def escape(self, text: Column) -> Column:
        """Put a backslash after every character that begins a control string, so none can occur."""
        return F.regexp_replace(text, f"({self._first_characters})", "$1\\\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"({self._first_characters})\\\\", "$1")

    def next_state(self, state: Column, role: Column) -> Column:
        """The machine's transition; null once a role was out of turn."""
        allowed = F.lit(False)
        for before, roles in self.follows.items():
            allowed = allowed | ((state == before) & role.isin(*roles))
        return F.when(allowed, role)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text, ...)``.

    Returns ``conv_id, valid, segments, formatted``.  ``segments`` is an array of
    ``text, loss``; ``formatted`` is the segments' text end to end.  ``valid`` tells
    whether the roles came in the template's order; conversations that are not
    valid are formatted all the same.  Turns are ordered by number, then role and
    text, nulls first; repeated rows are turns of their own.  Null texts and roles
    count as empty.  Rows without ``conv_id`` form one conversation with a null id.
    Other columns are ignored.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    end = F.aggregate("turns", F.lit("start"), lambda state, t: template.next_state(state, t["role"]))

    def segments(t: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit(template.open), template.escape(t["role"]), F.lit(template.after_role)), F.lit(False)),
            segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.close), F.lit(False)))

    return (ordered.select("conv_id", F.coalesce(end.isin(*template.final), F.lit(False)).alias("valid"),
                           F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns in a formatted conversation, as an array of ``role, text``."""
    parts = F.split(formatted, re.escape(template.close), -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)
    after = len(template.after_role)

    def parse(part: Column) -> Column:
        body = F.substring(part, len(template.open) + 1, 2**31 - 1)
        at = F.locate(template.after_role, body)
        return F.struct(template.unescape(F.substring(body, F.lit(1), at - 1)).alias("role"),
                        template.unescape(F.substring(body, at + after, F.length(body))).alias("text"))

    return F.transform(turns, parse)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Check figures read back from formatted conversations, one row for each.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` all text under the loss mask; both without escapes.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumns({"read": read_turns(F.col("formatted"), template), "learned": learned}).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
