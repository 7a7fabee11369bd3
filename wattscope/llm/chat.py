"""Conversations as single training texts, with typed content, attachments and a loss mask.

A turn's content is a list of typed parts. Each kind of part has a visitor (``VISITORS``) that turns it
into text: a text part into itself, an attachment into a placeholder. Placeholders stand in the order
of ``attachments``, which keeps each one's kind, reference and the tokens it takes up once expanded.

Every turn is written as ``<|im_start|>role``, a line feed, its content and ``<|im_end|>`` with a line
feed. Texts can't fake these marks: ``<|`` gets a backslash in between, and so does every such spelling
with backslashes, which makes the escape reversible. ``read_turns`` takes a formatted text apart again.

All of it is column expressions; a conversation's turns meet once, in one group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"

#: What a part may hold, whatever its kind; fields that a kind doesn't use are NULL.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"

#: Pixels along an image patch's side, audio tokens per second and tokens per document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1024


def escape(text: Column) -> Column:
    """Spell control marks inside a text so that they are none."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role on one line: line feeds, and the percent signs of their spelling, are percent-encoded."""
    return escape(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


@dataclass(frozen=True)
class Visitor:
    """How a kind of part is written, and how many tokens it takes up (None: it is text and no attachment)."""

    write: Callable[[Column], Column]
    tokens: Callable[[Column], Column] | None = None


def _patches(size: Column) -> Column:
    return F.ceil(F.coalesce(size, F.lit(0)) / PATCH)


VISITORS = {
    "text": Visitor(lambda part: escape(F.coalesce(part["text"], F.lit("")))),
    "image": Visitor(lambda part: F.lit("<|image|>"), lambda part: _patches(part["width"]) * _patches(part["height"])),
    "audio": Visitor(lambda part: F.lit("<|audio|>"), lambda part: F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_RATE)),
    "document": Visitor(lambda part: F.lit("<|document|>"), lambda part: F.coalesce(part["pages"], F.lit(0)) * PAGE_TOKENS),
}


def text_part(text: str) -> Column:
    """A column of texts as content of one text part."""
    fields = {"kind": F.lit("text"), "text": F.col(text)}
    names = [f.split(":")[0].strip() for f in PART[7:-1].split(",")]
    return F.array(F.struct(*[fields.get(n, F.lit(None)).alias(n) for n in names]).cast(PART))


def _visit(part: Column, of: Callable[[Visitor], Column | None]) -> Column:
    """What ``of`` makes of a part's visitor; a part of an unknown or NULL kind is text."""
    other = of(VISITORS["text"])
    choice = None
    for kind, visitor in VISITORS.items():
        if kind != "text":
            test, value = part["kind"] == kind, of(visitor)
            choice = F.when(test, value) if choice is None else choice.when(test, value)
    return choice.otherwise(F.lit(None) if other is None else other)


def _attachments(parts: Column) -> Column:
    kept = F.filter(parts, lambda part: part["kind"].isin([k for k, v in VISITORS.items() if v.tokens]))
    return F.transform(
        kept,
        lambda part: F.struct(
            part["kind"].alias("kind"), part["ref"].alias("ref"), _visit(part, lambda v: v.tokens and v.tokens(part)).cast("long").alias("tokens")
        ),
    )


def format_chats(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", learn: str = "assistant"
) -> DataFrame:
    """One row per conversation: conv_id, pieces, attachments, attachment_tokens.

    ``pieces`` are the training text in order, each with ``text`` and ``learned``: whether it counts in
    the loss, as all content of the role ``learn`` does. ``formatted`` joins them. ``attachments`` have
    kind, ref and tokens.

    Turns are in order of ``turn``, NULL first; turns of one number are in order of role and content,
    and repeated rows stay repeated. A NULL role or content is empty. A row without a conversation id
    is a conversation of its own. A conversation becomes one text, so it has to fit in a task's memory.
    """
    listed = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    said = F.array_join(F.transform(listed, lambda part: _visit(part, lambda v: v.write(part))), "")
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.when(F.col(conv_id).isNull(), F.monotonically_increasing_id()).alias("stray"),
        F.struct(
            F.col(turn).alias("turn"), _role(F.col(role)).alias("role"), said.alias("said"),
            F.coalesce(F.col(role) == learn, F.lit(False)).alias("learned"), _attachments(listed).alias("attachments"),
        ).alias("turn"),
    )
    grouped = rows.groupBy("conv_id", "stray").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(piece(F.concat(F.lit(BEGIN), t["role"], F.lit("\n")), F.lit(False)), piece(t["said"], t["learned"]), piece(F.lit(END), F.lit(False))),
        )
    )
    files = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return grouped.select("conv_id", pieces.alias("pieces"), files.alias("attachments")).select(
        "*", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens")
    )


def formatted(pieces: str = "pieces") -> Column:
    """The whole training text."""
    return F.array_join(F.col(f"{pieces}.text"), "")


def learned_text(pieces: str = "pieces") -> Column:
    """All text under the loss mask as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: unescape(p["text"])), "")


def read_turns(text: str) -> Column:
    """The turns of a formatted text, each with its role and content; attachments stay placeholders."""
    marked = F.filter(F.split(text, END.replace("|", r"\|")), lambda t: t != "")

    def turn(t: Column) -> Column:
        line = F.instr(t, F.lit("\n"))
        return F.struct(
            _read_role(F.substring(t, F.lit(len(BEGIN) + 1), line - len(BEGIN) - 1)).alias("role"),
            unescape(F.substring(t, line + 1, F.length(t))).alias("text"),
        )

    return F.transform(marked, turn)
