"""Drawing documents so that the sample's words resemble those of a target collection.

Runs of words are hashed into buckets by their CRC-32. How much more frequent a bucket is
in the target than in the corpus is its gain, and a document's weight is the mean gain of
its features. Adding random noise of the Gumbel distribution to the weights and keeping
the highest sums draws without replacement, with chances in proportion to the weights'
exponentials. The noise depends only on a seed and the document's id.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.llm.span_checksums import span_checksums
from hackney.llm.token_files import _parts
from hackney.session import work_dir

SCALE = 1000


def _word_bytes() -> np.ndarray:
    """For each byte of UTF-8 text: 0 outside words, else the byte, with A to Z in lower case.

    Words are made of digits, letters and everything beyond ASCII.
    """
    text = bytes(range(128)).decode().lower()
    return np.array([ord(c) if c.isalnum() else 0 for c in text] + list(range(128, 256)), np.uint8)


_WORD_BYTES = _word_bytes()


def word_runs(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of all runs of 1 to ``longest`` words joined by a space, the text of each, and the words of each text."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    data = _WORD_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    inside = data > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0] - offsets[0]
    first[begins] = inside[begins]
    owner = np.searchsorted(offsets[1:] - offsets[0], np.flatnonzero(first), "right")
    words = np.bincount(owner, minlength=len(texts))
    data, starts = data[inside], np.flatnonzero(first[inside])
    sizes = np.diff(starts, append=len(data))
    sums, owners = [span_checksums(data, sizes)], [owner]
    if longest > 1:
        data = np.insert(data, starts[1:], ord(" "))
        starts = starts + np.arange(len(starts))
    for n in range(2, longest + 1):
        whole = np.flatnonzero(owner[n - 1:] == owner[:len(owner) - n + 1])
        spans = starts[whole + n - 1] + sizes[whole + n - 1] - starts[whole]
        before = np.cumsum(spans) - spans
        places = np.repeat(starts[whole] - before, spans) + np.arange(spans.sum())
        sums.append(span_checksums(data[places], spans))
        owners.append(owner[whole])
    return np.concatenate(sums), np.concatenate(owners), words


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; ``texts`` has one column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _parts(pa.RecordBatch.from_arrays([batch.column(0)] * 2, ["key", "text"]), 1 << 20):
                counts += np.bincount(word_runs(part.column(1), longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down.

    Every bucket counts as seen once more than it was.
    """
    buckets, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((target + 1.0) * (in_corpus + buckets)) / ((corpus + 1.0) * (in_target + buckets))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text",
             target_text: str = "text") -> DataFrame:
    """Every document with its weight and score, and its rank if it is drawn.

    Columns: doc_id, n_features, weight, score and rank. Drawn are ``percent`` of the
    documents that have ``least_words`` words, those of the highest scores; ranks count
    from 1, equal scores go by the smaller id (a missing id last), and the others have no
    rank. Features are runs of 1 to ``longest`` words, repeats counted.

    A NULL or empty text has no features and weighs 0. Repeated rows are weighed and drawn
    once each. A missing id counts as an empty one in the noise. Other columns are ignored.
    Without a target all weights only reflect how rare words are.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "resampling", uuid.uuid4().hex)
    corpus, wanted = (bucket_counts(t, buckets, longest) for t in (docs.select(text_column), target.select(target_text)))
    gains = spark.sparkContext.broadcast(bucket_gains(corpus, wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, 1 << 20):
                sums, owner, words = word_runs(part.column(1), longest)
                features = np.bincount(owner, minlength=part.num_rows)
                total = np.bincount(owner, gains.value[sums % buckets], part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_column].dataType.simpleString()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-SCALE * F.log(-F.log(uniform))).cast("bigint")
    (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
     .mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
     .withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id())
     .write.parquet(f"{path}/scores"))
    scores = spark.read.parquet(f"{path}/scores")
    return _ranked(scores, F.col("n_words") >= least_words, percent, f"{path}/ranks").select(
        "doc_id", "n_features", "weight", "score", "rank")


def _ranked(scores: DataFrame, eligible, percent: int, path: str) -> DataFrame:
    """``scores`` with the rank of the drawn rows.

    Scores are whole numbers within a few tens of thousands, so counting rows by score
    finds the lowest score drawn. Only rows from there on are sorted, across all tasks.
    """
    by_score = scores.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    total = by_score.agg(F.sum("n")).first()[0] or 0
    share = total * percent // 100
    lowest = by_score.withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0))).where(F.col("above") < share)
    lowest = lowest.agg(F.min("score")).first()[0]
    if lowest is None:
        return scores.withColumn("rank", F.lit(None).cast("bigint"))
    high = eligible & (F.col("score") >= lowest)
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last(), F.col("row")]
    # The upper bits of the new number are the task's place in the order, the lower ones the row's place in it.
    (scores.where(high).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    places = scores.sparkSession.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = places.groupBy("task").agg(F.count("*").alias("n"))
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    rank = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = places.join(F.broadcast(tasks), "task").withColumn("rank", F.when(rank <= share, rank))
    return ranked.drop("task", "place", "earlier").unionByName(scores.where(~high).withColumn("rank", F.lit(None).cast("bigint")))
