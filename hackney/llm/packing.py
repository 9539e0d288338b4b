"""Packing documents into training sequences of a fixed length.

Each task keeps a fixed number of windows open. A document's full windows leave
at once; its remainder goes to the open window where it fits most tightly. If it
fits nowhere, the fullest window is emitted and a new one takes its place. The
windows still open when a task ends are packed once more, together with those of
neighbouring tasks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm.token_files import END, _parts
from hackney.llm.tokenizing import ID_BYTES, encoder_for, share_tokenizer
from hackney.session import work_dir

MERGED = 1 << 62
TASKS_MERGED = 64


class Windows:
    """Best-fit placement into at most ``most`` open windows of ``length`` tokens."""

    def __init__(self, length: int, most: int):
        self.length, self.most, self.open = length, most, []

    def place(self, size: int, item: object) -> list | None:
        """Put the item into a window; returns the items of a window emitted for it."""
        fitting = [w for w in self.open if w[0] + size <= self.length]
        emitted = None
        if fitting:
            window = max(fitting, key=lambda w: w[0])
        else:
            if len(self.open) >= self.most:
                fullest = max(self.open, key=lambda w: w[0])
                self.open.remove(fullest)
                emitted = fullest[1]
            window = [0, []]
            self.open.append(window)
        window[0] += size
        window[1].append(item)
        if window[0] == self.length and emitted is None:
            self.open.remove(window)
            return window[1]
        return emitted


def pack_documents(docs: DataFrame, length: int = 1024, open_windows: int = 64, tokenizer: str | None = None,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False,
                   control_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, and
    with ``with_ids`` the piece's token_ids. Each document is closed by the end id, so
    a NULL or empty text is one piece of one token. Only documents longer than a
    sequence are cut. Repeated rows are packed once each; other columns are ignored.
    Control strings inside texts are ordinary text unless ``control_ids`` is set.
    """
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()
    piece = (f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
             "sequence_id bigint, offset bigint" + ", token_ids array<int>" * with_ids)
    width = 7 + with_ids

    def rows(sequences: Iterator[tuple[int, bool, list]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Batches of (piece..., open) rows from (sequence id, still open, pieces)."""
        out: list[tuple] = []
        for sequence, still_open, pieces in sequences:
            offset = 0
            for p in pieces:
                out.append((*p[:5], sequence, offset, *p[5:], still_open))
                offset += p[2]
            if len(out) >= 4096 >> (3 * with_ids):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    def arrow_schema(id_type: pa.DataType) -> pa.Schema:
        names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        ids = [("token_ids", pa.list_(pa.int32()))] if with_ids else []
        return pa.schema([("doc_id", id_type), *((n, pa.int64()) for n in names), *ids, ("open", pa.bool_())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows, size = encoder_for(definition, control_ids), Windows(length, open_windows), length * ID_BYTES
        task, id_type = TaskContext.get().partitionId(), pa.int64()

        def sequences(part: pa.RecordBatch | None) -> Iterator[tuple[int, bool, list]]:
            nonlocal number
            if part is None:
                for _, pieces in windows.open:
                    yield number, True, pieces
                    number += 1
                return
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                ids = encoder.encode(text) + END
                total = len(ids) // ID_BYTES
                for at in range(0, len(ids), size):
                    own = ids[at:at + size]
                    n = len(own) // ID_BYTES
                    item = (doc_id, at // ID_BYTES, n, zlib.crc32(own), total)
                    item += (np.frombuffer(own, "<i4"),) if with_ids else ()
                    done = [item] if n == length else windows.place(n, item)
                    if done:
                        yield number, False, done
                        number += 1

        number = task << 32
        for batch in batches:
            id_type = batch.schema.field(0).type
            for part in _parts(batch):
                yield from rows(sequences(part), arrow_schema(id_type))
        yield from rows(sequences(None), arrow_schema(id_type))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Place whole leftover windows; their pieces arrive next to each other."""
        windows: dict[int, Windows] = {}
        numbers: dict[int, int] = {}
        id_type, pieces, current = pa.int64(), [], None

        def placed() -> Iterator[tuple[int, bool, list]]:
            if pieces:
                group = current // (TASKS_MERGED << 32)
                own = windows.setdefault(group, Windows(length, open_windows))
                done = own.place(sum(p[2] for p in pieces), list(pieces))
                if done:
                    yield take(group, done)

        def take(group: int, done: list) -> tuple[int, bool, list]:
            numbers[group] = numbers.get(group, 0) + 1
            return MERGED + (group << 32) + numbers[group], False, [p for window in done for p in window]

        for batch in batches:
            id_type = batch.schema.field(0).type
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[5] != current:
                    yield from rows(placed(), arrow_schema(id_type))
                    pieces, current = [], row[5]
                pieces.append((*row[:5], *row[7:width]))
        yield from rows(placed(), arrow_schema(id_type))
        for group, own in windows.items():
            yield from rows((take(group, done) for _, done in own.open), arrow_schema(id_type))

    path = work_dir(spark, "packing", uuid.uuid4().hex)
    (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
     .mapInArrow(pack, f"{piece}, open boolean").write.parquet(path))
    packed = spark.read.parquet(path)
    group = F.shiftright("sequence_id", 32 + TASKS_MERGED.bit_length() - 1)
    merged = (packed.where("open").repartition(group).sortWithinPartitions("sequence_id", "offset")
              .mapInArrow(merge, f"{piece}, open boolean"))
    return packed.where("not open").unionByName(merged).drop("open")
