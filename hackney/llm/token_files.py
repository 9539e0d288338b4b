"""Token ids of a corpus as Parquet files that can be read selectively.

Rows lie in ascending document order. Each holds one document's ids as a list
column with dictionary pages (two bytes an id or less); the small columns beside
it are delta encoded. Row groups and pages have a set size and page indexes, so
a reader can fetch a range of documents, or only their lengths, without touching
other ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.expressions import small
from hackney.llm.tokenizing import END_ID, encoder_for, share_tokenizer

END = np.array([END_ID], "<u4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, id_column: str = "doc_id",
                      text_column: str = "text", row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10,
                      control_ids: bool = False) -> None:
    """Encode every document and write its ids, closed by the end id, to ``path``.

    A NULL text counts as empty and yields the end id alone. Documents are ordered
    by id, NULL ids first; rows that share an id are ordered by their text. Other
    columns of ``docs`` are ignored. An empty table gives empty files. Control strings
    inside texts are ordinary text unless ``control_ids`` is set.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    kind = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = encoder_for(definition, control_ids), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in _parts(batch):
                ids = [encoder.encode(t) + END for t in part.column(1).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = start + np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends - start]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(ids), shard), pa.int32()), pa.array(ends - sizes),
                     pa.array(sizes), lists], ["doc_id", "shard", "shard_start", "n_tokens", "token_ids"])
                start = int(ends[-1])

    schema = f"doc_id {kind}, shard int, shard_start bigint, n_tokens bigint, token_ids array<int>"
    writer = ordered.mapInArrow(encode, schema).write.options(**{
        "compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes, "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#token_ids.list.element": "true"})
    writer.parquet(path)


def _parts(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a few MB of text each, or one long document."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
        if size and size + (n or 0) > most_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with ``start``, the number of ids before them in the whole corpus.

    Columns: doc_id, start, n_tokens, token_ids. Columns that the caller leaves out
    are not read. The running totals come from one small row per file.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return files.join(small(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as 32-bit integers."""
    keep = [f for f in tokens.schema if f.name != "token_ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in keep]
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("token_ids"))
            ids, ends = np.asarray(lists.values), np.asarray(lists.offsets)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(n)) for n in names),
                                              pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    return tokens.mapInArrow(check, f"{schema}, ids_crc32 bigint")
