"""Chat formatting by a declarative template and a finite-state machine over roles.

Each turn becomes segments of text, each with a flag that says whether the loss
counts there. The machine's state is the role of the last turn; a turn that may
not follow it is still formatted, but marked. Control strings inside a role or
text are escaped, so that the turns can be read back from the output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

class Slot(Enum):
    """Places in a template that a turn fills."""

    ROLE = "role"
    TEXT = "text"


@dataclass(frozen=True)
class Template:
    """Parts of a turn in order, roles whose text is learned, and the roles that may follow each role."""

    turn: tuple = ("<|turn|>", Slot.ROLE, "<|text|>", Slot.TEXT, "<|end|>")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict = field(default_factory=lambda: {
        None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"},
    })


def escape(text: str) -> str:
    """Put one more backslash into everything that could be read as the start of a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def segments(role: str | None, text: str | None, template: Template) -> list[tuple[str, bool]]:
    """(text, loss) of one turn; neighbours with the same flag are one segment."""
    out: list[tuple[str, bool]] = []
    for part in template.turn:
        loss = part is Slot.TEXT and role in template.learned
        piece = escape(role or "") if part is Slot.ROLE else escape(text or "") if part is Slot.TEXT else part
        if out and out[-1][1] == loss:
            out[-1] = out[-1][0] + piece, loss
        else:
            out.append((piece, loss))
    return out


def read_turn(parts: list[tuple[str, bool]], template: Template) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    pattern = "".join("(.*?)" if isinstance(part, Slot) else re.escape(part) for part in template.turn)
    role, text = re.fullmatch(pattern, "".join(text for text, _ in parts), re.DOTALL).groups()
    return unescape(role), unescape(text)


def format_chats(
    turns: DataFrame, template: Template = Template(), conversation: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """(conv_id, turn, order_ok, segments) of every turn, each conversation in order within one partition.

    Turns stream through, so a conversation of any length takes little memory.
    Repeated turn numbers go by role and text; rows without a conversation id are
    one conversation; null roles and texts are empty.
    """
    kinds = {c: turns.schema[c].dataType.simpleString() for c in (conversation, turn)}

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before = object(), None
        for batch in batches:
            ok, parts = [], []
            for conv, who, said in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3))):
                if conv != current:
                    current, before = conv, None
                ok.append(who in template.follows.get(before, ()))
                before = who or ""
                parts.append([{"text": t, "loss": loss} for t, loss in segments(who, said, template)])
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ok, pa.bool_()), pa.array(parts, kind)],
                ["conv_id", "turn", "order_ok", "segments"],
            )

    ordered = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        formatted,
        f"conv_id {kinds[conversation]}, turn {kinds[turn]}, order_ok boolean, segments array<struct<text:string,loss:boolean>>",
    )
