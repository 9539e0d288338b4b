"""Compressing vectors into a few bytes: one codebook entry for each part of a vector.

Vectors are cut into equal parts, and every part is replaced by the number of the
nearest entry in its position's codebook. Space is divided into grid cells, and what is
known about a cell is remembered: the entries that can be nearest to any point in it.
An entry cannot if even its least distance to the cell exceeds the largest distance of
another. Only the remaining entries are compared with a part itself.

Spark adds up the parts of every entry between rounds of learning. Only those sums,
whose number the codebooks fix, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.llm.vectors import longest, scaled, sound_vectors

ENTRIES = 256
ROWS_AT_ONCE = 2048


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` is a point with whole coordinates, ``scale`` times the original ones."""

    entries: np.ndarray
    scale: int

    @property
    def width(self) -> int:
        """Components of a whole vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    @property
    def most(self) -> int:
        """Largest coordinate for which distances, with an entry's number behind them, fit 63 bits."""
        return int((2 ** 54 / max(self.entries.shape[2], 1)) ** 0.5) // 2

    def checksum(self) -> str:
        """SHA-256 of all coordinates in order, as decimal numbers between commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


class CellMemory:
    """Finds the nearest entries of one codebook and remembers what it learned of each grid cell."""

    def __init__(self, entries: np.ndarray, cell: int = 32, remembered: int = 100_000):
        self.entries, self.cell, self.remembered = entries, cell, remembered
        self.cells: dict[bytes, bytes] = {}

    def possible(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, whether an entry can be nearest to a point in it, as packed bits.

        All points of a cell lie within half its diagonal of its centre, so their distances
        to an entry differ from the centre's by no more than that.
        """
        centres = (cells + 0.5) * self.cell
        entries = self.entries.astype(np.float64)
        own, theirs = (centres ** 2).sum(1), (entries ** 2).sum(1)
        squares = own[:, None] + theirs - 2 * centres @ entries.T
        diagonal = self.cell * cells.shape[1] ** 0.5
        limit = (np.sqrt(np.maximum(squares.min(1), 0)) + diagonal) ** 2
        # Room for rounding, which grows with the squares added up above.
        limit += 1 + 1e-9 * (own + theirs.max() + limit)
        return np.packbits(squares <= limit[:, None], axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (the first among equals) and the squared distance to it."""
        grid = np.ascontiguousarray(points // self.cell)
        keys = [row.tobytes() for row in grid]
        new = {k: i for i, k in enumerate(keys) if k not in self.cells}
        if len(self.cells) + len(new) > self.remembered:
            self.cells.clear()
            new = {k: i for i, k in enumerate(keys)}
        if new:
            bits = self.possible(grid[list(new.values())])
            self.cells.update(zip(new, map(bytes, bits), strict=True))
        bits = np.frombuffer(b"".join(map(self.cells.__getitem__, keys)), np.uint8).reshape(len(keys), -1)
        point, entry = np.nonzero(np.unpackbits(bits, axis=1, count=len(self.entries)))
        squares = ((points[point] - self.entries[entry]) ** 2).sum(1)
        best = np.minimum.reduceat(squares * ENTRIES + entry, np.searchsorted(point, np.arange(len(points))))
        return best % ENTRIES, best // ENTRIES


def fit_codebooks(vectors: DataFrame, parts: int = 4, rounds: int = 4, scale: int = 1024, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> Codebooks:
    """Learn one codebook of up to 256 entries for each part position from all vectors.

    The vectors with the 256 smallest ids (missing ids last, equal ids by vector) are the
    first entries. In each round every part joins its nearest entry, and the entries move
    to the rounded-down mean of their parts. Vectors that are NULL or hold NULL or
    non-finite components are left out; shorter ones count as if zeros followed. Without
    any vectors the codebooks are empty.
    """
    rows = sound_vectors(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v")), "v")
    width = -(-longest(rows, "v") // parts)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(ENTRIES).select("v").toArrow()
    books = Codebooks(np.zeros((parts, 0, width), np.int64), scale)
    start = scaled(first.column(0).combine_chunks(), books.width, scale, books.most).astype(np.int64)
    books = Codebooks(start.reshape(len(start), parts, width).swapaxes(0, 1).copy(), scale)
    for _ in range(rounds if len(start) and width else 0):
        books = Codebooks(_means(rows.select("v"), books), scale)
    return books


def _means(rows: DataFrame, books: Codebooks) -> np.ndarray:
    """The codebooks' entries after one round."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        parts, entries, width = books.entries.shape
        memories = [CellMemory(own) for own in books.entries]
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for points in _points(batches, books, 0):
            for p, memory in enumerate(memories):
                near = memory.nearest(points[:, p])[0] + p * entries
                order = np.argsort(near, kind="stable")
                slots, starts = np.unique(near[order], return_index=True)
                sums[slots] += np.add.reduceat(points[order, p], starts)
                counts[slots] += np.diff([*starts, len(near)])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["slot", "n", "sums"])

    width = books.entries.shape[2]
    totals = (rows.mapInArrow(add_up, "slot bigint, n bigint, sums array<bigint>").groupBy("slot")
              .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums")))
    moved = books.entries.reshape(-1, width).copy()
    for slot, n, sums in totals.collect():
        moved[slot] = np.array(sums) // n
    return moved.reshape(books.entries.shape)


def _points(batches: Iterator[pa.RecordBatch], books: Codebooks, column: int) -> Iterator[np.ndarray]:
    """The vectors' parts as (vector, part, coordinate), some thousand vectors at a time."""
    parts, _, width = books.entries.shape
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            own = batch.column(column).slice(at, ROWS_AT_ONCE)
            yield scaled(own, books.width, books.scale, books.most).astype(np.int64).reshape(len(own), parts, width)


def encode_vectors(vectors: DataFrame, books: Codebooks, keep: tuple[str, ...] = (), id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """One row per vector: its id, the columns to ``keep``, ``code`` and ``error``.

    ``code`` has two hexadecimal digits for each part; ``error`` is the squared distance
    between the vector and what its code stands for. Vectors that are NULL or hold NULL or
    non-finite components are left out; repeated rows are encoded once each. Both are NULL
    if the codebooks are empty.
    """
    columns = [id_column, *keep]
    if not books.entries.shape[1]:
        nothing = F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error")
        return sound_vectors(vectors, vector_column).select(*columns, *nothing)
    rows = sound_vectors(vectors.select(*columns, F.col(vector_column).alias("_vector")), "_vector")
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    parts = len(books.entries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memories = [CellMemory(own) for own in shared.value.entries]
        for batch in batches:
            found = [[memory.nearest(points[:, p]) for p, memory in enumerate(memories)]
                     for points in _points(iter([batch]), shared.value, len(columns))]
            near, squares = np.concatenate([np.array(f) for f in found], axis=2).swapaxes(0, 1)
            digits = near.T.astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(squares.sum(0))],
                                             [*columns, "code", "error"])

    schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(encode, f"{schema}, code string, error bigint")
