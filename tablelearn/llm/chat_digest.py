"""One row per formatted conversation: what reading it back gives, as digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .chat_format import Template, format_chats, read_turn, unescape


def formatted_chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all conversations, read the turns and the learned text back, and digest both.

    Texts are hashed as they stream by, so nothing holds a whole conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "turns_in_order"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None
        done: list[tuple] = []

        def close() -> None:
            if state:
                n, said, loss_chars, loss, chars, ok = state
                done.append((current, n, said.hexdigest(), loss_chars, loss.hexdigest(), chars, ok))

        def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        kind = pa.int64()
        for batch in batches:
            kind = batch.column(0).type
            for conv, ok, parts in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3))):
                if state is None or conv != current:
                    close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                pairs = [(p["text"], p["loss"]) for p in parts]
                role, text = read_turn(pairs, template)
                learned = "".join(unescape(t) for t, loss in pairs if loss)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += sum(len(t) for t, _ in pairs)
                state[5] += ok
            if done:
                yield batch_of(done, kind)
                done.clear()
        close()
        if done:
            yield batch_of(done, kind)

    formatted = format_chats(turns, template)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        digests,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, turns_in_order long",
    )
