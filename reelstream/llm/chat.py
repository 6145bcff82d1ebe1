"""Conversations as training text, with typed content parts and a loss mask.

A turn's content is a list of typed parts. A visitor turns them, in order, into
one text: text parts as they are, and image, audio and document parts as
placeholders. For each placeholder it records what it refers to and how many
tokens the attachment will take once a model expands it.

The template marks where a turn, its role and its text begin and end. A control
string inside a role or a text is broken up by a backslash after its first
character, and backslashes are doubled, so texts can't imitate the template and
come back exactly. Each turn is one output row; a conversation is its rows in
order, which keeps even an endless conversation out of any single value.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value
from reelstream.llm.storage import saved, shuffle_partitions

ship_by_value(__name__)

TURN, BODY, END = "<|turn|>", "<|text|>", "</s>"
# Control strings of common chat templates; none of them survives inside a formatted text.
CONTROL = re.compile(r"(<)(?=/?s>|\||</?SYS>>)|(\[)(?=/?INST\])")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
PLACEHOLDER = "<|{kind}:{number}|>"
PART = "array<struct<type:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>>"
FORMATTED = ("conv_id long, position long, formatted string, loss_start long, loss_end long, "
             "attachments array<struct<kind:string, ref:string, tokens:long>>")


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Flattens content parts into one text and collects the attachments. Unknown types are an error."""

    patch: int = 14
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        method = getattr(self, f"visit_{part['type'] or 'text'}", None)
        if method is None:
            raise ValueError(f"unknown type of content part: {part['type']!r}")
        method(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / self.patch) for side in ("width", "height"))
        self._attach("image", part, max(1, across * down))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, max(1, math.ceil((part["seconds"] or 0) * self.audio_tokens_per_second)))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, max(1, part["pages"] or 0) * self.tokens_per_page)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.pieces.append(PLACEHOLDER.format(kind=kind, number=len(self.attachments)))
        self.attachments.append({"kind": kind, "ref": part["ref"], "tokens": tokens})


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    attachment = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
    for batch in batches:
        texts, starts, ends, attached = [], [], [], []
        for role, parts in zip(batch.column(2), batch.column(3)):
            visitor = PartVisitor()
            for part in parts.as_py() or []:
                visitor.visit(part)
            role, body = role.as_py() or "", "".join(visitor.pieces)
            head = TURN + escape(role) + BODY
            texts.append(head + body + END)
            learned = role == "assistant"
            starts.append(len(head) if learned else None)
            ends.append(len(head) + len(body) if learned else None)
            attached.append(visitor.attachments)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
             pa.array(attached, attachment)],
            names=["conv_id", "position", "formatted", "loss_start", "loss_end", "attachments"])


def format_turns(turns: DataFrame) -> DataFrame:
    """One formatted row for each row (conv_id, turn, role, parts) of ``turns``.

    ``parts`` has the type ``PART``. ``loss_start`` and ``loss_end`` bound the
    text that a model learns, in code points of ``formatted``; they are null for
    all roles but "assistant". Null roles, parts and texts are empty.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("position"), "role", F.col("parts").cast(PART))
    return rows.mapInArrow(_format, FORMATTED)


def text_parts(turns: DataFrame) -> DataFrame:
    """``turns`` with the column ``text`` as a single text part in ``parts``."""
    nothing = [F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")]
    return turns.select("conv_id", "turn", "role", F.array(F.struct(F.lit("text").alias("type"), "text", *nothing)).cast(PART).alias("parts"))


@dataclass
class _Digest:
    """What one conversation's formatted rows hold, read one row at a time."""

    turns: int = 0
    learned: int = 0
    formatted: int = 0
    all_text: object = field(default_factory=hashlib.sha256)
    loss_text: object = field(default_factory=hashlib.sha256)

    def add(self, text: str, start: int | None, end: int | None) -> None:
        role, body = text.removeprefix(TURN).removesuffix(END).split(BODY, 1)
        self.turns += 1
        self.formatted += len(text)
        self.all_text.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
        if start is not None:
            learned = unescape(text[start:end])
            self.learned += len(learned)
            self.loss_text.update(learned.encode())


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def rows(done: list[tuple[int | None, _Digest]]) -> pa.RecordBatch:
        values = [(c, d.turns, d.all_text.hexdigest(), d.learned, d.loss_text.hexdigest(), d.formatted) for c, d in done]
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([v[i] for v in values], t) for i, t in enumerate(types)], names=names)

    current: tuple[int | None, _Digest] | None = None
    for batch in batches:
        done = []
        for conv, text, start, end in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            if current is None or current[0] != conv:
                done += [current] if current else []
                current = (conv, _Digest())
            current[1].add(text, start, end)
        yield rows(done)
    if current:
        yield rows([current])


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, from its formatted rows: turns, text under the loss mask, and length.

    A task reads its conversations in order and holds one row at a time. Turns
    with the same number are ordered by their formatted text.
    """
    return (formatted.select("conv_id", "formatted", "loss_start", "loss_end", "position")
            .repartition(shuffle_partitions(formatted.sparkSession), "conv_id").sortWithinPartitions("conv_id", "position", "formatted")
            .mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text), write them, and report what was written."""
    return read_back(saved(format_turns(text_parts(turns)), "chat"))
