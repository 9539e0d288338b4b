"""Chat logs folded into final messages and rendered as training text.

A log holds events, not messages: a model's reply arrives as streamed deltas, users
edit what they wrote, replies are generated again. Events are partitioned and sorted
by conversation, message and sequence number, and folded in one streaming pass that
holds a single message in memory. Each final message becomes one row of rendered text
with the span that the training loss covers.

Rendered form of a message: ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed. A control string inside a text gets a backslash after its ``<``, and
each text that looks escaped already gets one more, so unescaping is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|n|>"
# What an event does to its message.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
_PLAIN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
RENDERED = ("conv_id {id}, message {message}, role string, formatted string, loss_start bigint, "
            "loss_length bigint, copy int")


def escape(text: str) -> str:
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """The message as training text, and where in it the escaped text lies."""
    head = f"{START}{escape(role).replace(chr(10), LINE)}\n"
    body = escape(text)
    return f"{head}{body}{END}", len(head), len(body)


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    head, _, rest = formatted.removeprefix(START).partition("\n")
    return unescape(head.replace(LINE, "\n")), unescape(rest.removesuffix(END))


def format_chats(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Fold the events of every message in order and render the result.

    ``events`` has conv_id, message (its place in the conversation), copy (tells apart
    messages that claim the same place, else 0), seq, kind, role and text. ``delta``
    appends its text, ``edit`` replaces the whole text, ``regenerate`` discards what was
    streamed before it. The last role that is not NULL holds; a NULL role or text counts
    as empty, as does a NULL kind as ``delta``. Further columns are ignored.

    Returns one row per message, sorted: conv_id, message, role, formatted, loss_start,
    loss_length (code points; length 0 for roles that are not trained on) and copy.
    Ranges of (conversation, message) are dealt to tasks, so one very long conversation
    spreads over many of them.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "message", "copy")]
    kinds = {f.name: f.dataType.simpleString() for f in events.schema}

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, role, parts, out, size = None, None, [], [], 0

        def close() -> tuple:
            formatted, start, length = render(role or "", "".join(parts))
            trained = role == trained_role
            return (key[0], key[1], role, formatted, start, length if trained else 0, key[2])

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("conv_id", batch.schema.field(0).type), ("message", batch.schema.field(1).type),
                ("role", pa.string()), ("formatted", pa.string()), ("loss_start", pa.int64()),
                ("loss_length", pa.int64()), ("copy", pa.int32())])
            for conv, message, copy, kind, own_role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != (conv, message, copy):
                    if key is not None:
                        out.append(close())
                        size += len(out[-1][3])
                        if size > 4 << 20:
                            yield _batch(out, schema)
                            out, size = [], 0
                    key, role, parts = (conv, message, copy), None, []
                if kind in (EDIT, REGENERATE):
                    parts = []
                if text:
                    parts.append(text)
                role = own_role if own_role is not None else role
        if key is not None:
            out.append(close())
            yield _batch(out, schema)

    return (events.select("conv_id", "message", F.col("copy").cast("int"), "seq", "kind", "role", "text")
            .repartitionByRange(*order).sortWithinPartitions(*order, F.col("seq").asc_nulls_first())
            .drop("seq").mapInArrow(fold, RENDERED.format(id=kinds["conv_id"], message=kinds["message"])))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and checksums per conversation, computed from rendered messages.

    turns_sha256 covers role, line feed, text and line feed of every turn; loss_chars and
    loss_sha256 cover the unescaped text under the loss spans. A checksum needs its text
    in order, so one task streams each conversation, holding one message at a time.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, rows, id_type = None, None, [], pa.int64()

        def close() -> None:
            rows.append((current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        for batch in batches:
            id_type = batch.schema.field(0).type
            for conv, text, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current != (conv,):
                    if current:
                        close()
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = parse(text)
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                trained = unescape(text[start:start + length])
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(text)
            if len(rows) > 5000:
                yield _digests(rows, id_type)
                rows = []
        if current:
            close()
            yield _digests(rows, id_type)

    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "message", "copy")]
    return (formatted.repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "formatted", "loss_start", "loss_length")
            .mapInArrow(digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                "loss_sha256 string, formatted_chars bigint"))


def _digests(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
