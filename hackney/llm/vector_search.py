"""Exact search for the vectors with the largest inner products, skipping whole blocks.

Candidates are read in blocks of neighbouring rows. For every component a block knows its
largest and smallest value. A query's weights times those extremes add up to a bound on
any score in the block. Each query visits its most promising blocks first and stops when
the best remaining bound falls below its k-th score so far. Scores come from the block's
own small matrix.

Candidates stay where they are stored: each task searches its own part of the table for
all queries and passes on at most k results a query. Queries are broadcast in groups of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.llm.vectors import longest, scaled, sound_vectors

BLOCK_ROWS = 256
CHUNK_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max


class BestScores:
    """The k best (score, id) pairs of each query; equal scores go by the smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.ids, self.k = queries, ids, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), NO_ID)

    def visit(self, vectors: np.ndarray, ids: np.ndarray) -> int:
        """Take in candidates, block by block; returns how many scores were computed."""
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        bounds = np.maximum(self.queries, 0) @ highest.T + np.minimum(self.queries, 0) @ lowest.T
        order = np.argsort(-bounds, axis=1)
        at, turn, scored = 0, 1, 0
        while at < len(starts):
            # Later turns take twice as many blocks, so that many queries share each block's product.
            blocks = order[:, at:at + turn]
            query, place = np.nonzero(np.take_along_axis(bounds, blocks, 1) >= self.scores[:, -1:])
            if not len(query):
                break
            block = blocks[query, place]
            by_block = np.argsort(block, kind="stable")
            query, (own, first) = query[by_block], np.unique(block[by_block], return_index=True)
            for b, asking in zip(own, np.split(query, first[1:]), strict=True):
                rows = slice(starts[b], starts[b] + BLOCK_ROWS)
                self._take(asking, self.queries[asking] @ vectors[rows].T, ids[rows])
                scored += len(asking) * len(ids[rows])
            at, turn = at + turn, turn * 2
        return scored

    def _take(self, asking: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores[self.ids[asking][:, None] == ids] = -np.inf
        better = (scores >= self.scores[asking, -1:]).any(1)
        asking, scores = asking[better], scores[better]
        all_scores = np.hstack([self.scores[asking], scores])
        all_ids = np.hstack([self.found[asking], np.broadcast_to(ids, scores.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :self.k]
        self.scores[asking] = np.take_along_axis(all_scores, best, 1)
        self.found[asking] = np.take_along_axis(all_ids, best, 1)


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                 vector_column: str = "embedding", group_bytes: int = 64 << 20) -> DataFrame:
    """For every query, the ``k`` candidates with the largest inner products.

    Columns: query_id, rank from 1, vec_id and score. Components count as
    ``floor(scale * x)``. Equal scores go by the smaller id, a missing id last. A query
    never finds candidates with its own id. Ids are whole numbers.

    Vectors that are NULL or hold NULL or non-finite components take no part; a shorter
    vector counts as if zeros followed. Queries without an id are left out, and of several
    queries with one id the one with the largest vector is answered. Repeated candidates
    are found once each. Components beyond the range in which sums of products are exact
    count as its limit.
    """
    spark = candidates.sparkSession
    rows = sound_vectors(candidates.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("v")), "v")
    asked = sound_vectors(queries.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("v")), "v")
    asked = asked.where("id is not null").groupBy("id").agg(F.max("v").alias("v"))
    width = max(longest(rows, "v"), longest(asked, "v"))
    most = int((2 ** 53 / max(width, 1)) ** 0.5)
    groups = -(-asked.count() * (width + 2 * k) * 8 // group_bytes) or 1
    found = []
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow().combine_chunks()
        vectors = scaled(own.column("v").combine_chunks(), width, scale, most)
        shared = spark.sparkContext.broadcast((vectors, np.asarray(own.column("id"))))
        found.append(rows.mapInArrow(_search(shared, k, width, scale, most), "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last()))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(shared, k: int, width: int, scale: int, most: int):
    """The task that searches its rows for all queries of a group."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestScores(*shared.value, k)
        for vectors, ids in _chunks(batches, width, scale, most):
            best.visit(vectors, ids)
        query, place = np.nonzero(best.scores > -np.inf)
        ids = best.found[query, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.ids[query]), pa.array(ids, mask=ids == NO_ID),
             pa.array(best.scores[query, place].astype(np.int64))], ["query_id", "vec_id", "score"])

    return search


def _chunks(batches: Iterator[pa.RecordBatch], width: int, scale: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors and ids of a bounded number of rows at a time; missing ids count as the largest."""
    waiting, size = [], 0
    for batch in batches:
        ids = np.asarray(batch.column(0).fill_null(NO_ID))
        waiting.append((scaled(batch.column(1), width, scale, most), ids))
        size += waiting[-1][0].nbytes
        if size >= CHUNK_BYTES:
            yield tuple(map(np.concatenate, zip(*waiting, strict=True)))
            waiting, size = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting, strict=True)))
