"""Chat formatting: turns become marked-up training text with loss flags.

A template declares the roles, which role may follow which, the marks around
every turn, and which parts count for the loss. A finite-state machine walks
the turns, checks their order and emits text segments. Control strings inside
a text are escaped so that no text can forge a mark, and can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
Segment = tuple[str, bool]


@dataclass(frozen=True)
class ChatTemplate:
    """Marks must begin with ``<|``; texts have every ``<|`` broken up with a backslash."""

    before_role: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    after_text: str = "<|im_end|>"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })


CHAT = ChatTemplate()


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, also where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: list[tuple[str | None, str | None]], template: ChatTemplate = CHAT) -> tuple[list[Segment], bool]:
    """Segments ``(text, counts for the loss)`` of one conversation, and whether its turns are in order.

    A null role or text is empty. Turns out of order are formatted all the
    same. No turns give no segments, which is not in order.
    """
    segments: list[Segment] = []
    state, ordered = START, bool(turns)
    for role, text in turns:
        role = role or ""
        ordered = ordered and role in template.follows.get(state, ())
        state = role
        segments += [
            (template.before_role + escape(role) + template.after_role, False),
            (escape(text or ""), role in template.learned),
            (template.after_text, False),
        ]
    return segments, ordered


def parse_turns(formatted: str, template: ChatTemplate = CHAT) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as ``(role, text)``."""
    found = []
    for turn in formatted.split(template.after_text)[:-1]:
        role, _, text = turn.removeprefix(template.before_role).partition(template.after_role)
        found.append((unescape(role), unescape(text)))
    return found


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (``text``, ``loss``) and ``ordered``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns go by number, those without a number first; equal
    numbers go by role, then text. Repeated rows stay. A conversation is one
    training example and is put together in one task.
    """

    @F.pandas_udf("segments array<struct<text: string, loss: boolean>>, ordered boolean")
    def formatted(conversations: pd.Series) -> pd.DataFrame:
        rows = [format_turns([(t["role"], t["text"]) for t in c], template) for c in conversations]
        return pd.DataFrame({
            "segments": [[{"text": text, "loss": loss} for text, loss in segments] for segments, _ in rows],
            "ordered": [ordered for _, ordered in rows],
        })

    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text"))).alias("turns"))
    return grouped.select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.segments", "f.ordered")


def read_back(segments: Column, template: ChatTemplate = CHAT) -> Column:
    """Struct ``turns`` (``role``, ``text``), ``learned`` (text under the loss mask, unescaped) and ``formatted``."""

    @F.pandas_udf("turns array<struct<role: string, text: string>>, learned string, formatted string")
    def parsed(rows: pd.Series) -> pd.DataFrame:
        out = []
        for row in rows:
            text = "".join(s["text"] for s in row)
            turns = [{"role": role, "text": said} for role, said in parse_turns(text, template)]
            out.append((turns, "".join(unescape(s["text"]) for s in row if s["loss"]), text))
        return pd.DataFrame(out, columns=["turns", "learned", "formatted"])

    return parsed(segments)


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: sizes and digests of what its formatted text gives when it is read back."""
    back = format_conversations(turns).select("conv_id", read_back("segments").alias("b"))
    spoken = F.array_join(F.transform("b.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("b.turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("b.learned").cast("long").alias("loss_chars"),
        F.sha2("b.learned", 256).alias("loss_sha256"),
        F.length("b.formatted").cast("long").alias("formatted_chars"),
    )
