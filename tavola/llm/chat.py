"""Chat training text from event logs, with nothing but DataFrame functions.

An assistant's answer reaches the log in pieces, may be thrown away and written anew, and any message may
be edited later. The log of a conversation is put in order and folded into the messages as they stood at
the end, and these are rendered with a template that marks where each turn begins and ends.

Every rendered conversation is a list of segments, each with a flag that tells whether a model learns it.
Tokenised segment by segment, no token crosses the border of what is learned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Control strings around the role and the text of a turn, and others that no text may hold.

    Inside roles and texts, a control string gets a backslash after its first character; one that
    already has backslashes there gets one more. Texts thus never hold a control string, and taking one
    backslash away again gives the text back exactly.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        controls = (self.start, self.middle, self.end, *self.others)
        first = {control[:1] for control in controls}
        if any(len(control) < 2 or "\\" in control or first & set(control[1:]) for control in controls):
            raise ValueError("a control string has two characters or more, no backslash, and no first character of one further in")

    def _marked(self, backslashes: str) -> str:
        rests: dict[str, list[str]] = {}
        for control in (self.start, self.middle, self.end, *self.others):
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        return "|".join(f"(?<={re.escape(first)}){backslashes}(?=\\\\*(?:{'|'.join(rest)}))" for first, rest in rests.items())

    def escaped(self, text: Column) -> Column:
        """The text with its control strings made harmless."""
        return F.regexp_replace(text, self._marked(""), r"\\")

    def unescaped(self, text: Column) -> Column:
        """The text as it was before :meth:`escaped`."""
        return F.regexp_replace(text, self._marked(r"\\"), "")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log of ``conv_id, seq, message, role, kind, text`` into ``conv_id, message, role, text``.

    In the order of ``seq``, a ``delta`` (or an event without a kind) adds its text to the message, an
    ``edit`` replaces all that the message held, and a ``regenerate`` empties it for the deltas that follow.
    The role is the last one that is not null. Events sent twice count once; different events with one
    ``seq`` apply in the order of their kind and text. A null text adds nothing, so every message named in
    the log is there, if only with an empty text. A null ``conv_id`` or ``message`` counts as an id of its
    own, and other columns are ignored. An empty log has no messages.

    Each message is folded by itself, so a long conversation is spread over many tasks.
    """
    event = F.struct("seq", "kind", "text")
    named = F.when(F.col("role").isNotNull(), F.struct("seq", "role"))
    folded = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"), F.max(named)["role"].alias("role"))
    restart = F.array_max(F.transform("log", lambda e, place: F.when(e["kind"].isin("edit", "regenerate"), place)))
    kept = F.slice("log", F.coalesce(restart, F.lit(0)) + 1, F.size("log"))
    said = F.transform(kept, lambda e: F.when(F.coalesce(e["kind"] != "regenerate", F.lit(True)), e["text"]))
    return folded.select("conv_id", "message", "role", F.array_join(said, "").alias("text"))


def rendered(messages: DataFrame, template: Template = Template(), learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of ``(text, learn)``.

    Messages of ``conv_id, message, role, text`` follow each other by ``message``, then role and text. Each
    gives three segments: the control strings with the role, the text, and the control string that ends the
    turn. Only texts of ``learned`` roles are learned. Null roles and texts count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("message", template.escaped(role).alias("role"), template.escaped(text).alias("text"), role.isin(*learned).alias("learn"))
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    parts = lambda turn: F.array(
        segment(F.concat(F.lit(template.start), turn["role"], F.lit(template.middle)), F.lit(False)),
        segment(turn["text"], turn["learn"]),
        segment(F.lit(template.end), F.lit(False)))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments")))


def joined(segments: Column) -> Column:
    """The rendered conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text that a model learns, as it was before it was rendered."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: template.unescaped(s["text"])), "")


def turns(text: Column, template: Template = Template()) -> Column:
    """Read a rendered conversation back into an array of ``(role, text)``."""
    start = F.lit(len(template.start) + 1)
    parts = F.split(text, re.escape(template.end))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        template.unescaped(F.substring_index(part, template.middle, 1).substr(start, F.length(part))).alias("role"),
        template.unescaped(part.substr(F.instr(part, template.middle) + len(template.middle), F.length(part))).alias("text")))
