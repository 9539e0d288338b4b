"""Vector codes and exact search, compared with plain versions that look at every pair."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from hackney.llm.expressions import with_total
from hackney.llm.vector_codes import CellMemory, encode_vectors, fit_codebooks
from hackney.llm.vector_search import BestScores, top_products

SCHEMA = "vec_id long, embedding array<float>, label int, code string, score int"


def vectors(spark, rows):
    """Vectors with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA)


def random_rows(count: int, width: int = 8, seed: int = 0) -> list:
    rng = np.random.default_rng(seed)
    values = rng.normal(0, 0.3, (count, width)).astype(np.float32).tolist()
    values[count // 2:count // 2 + 40] = [values[3]] * 40  # repeated vectors
    return [(i, v, i % 3 or None) for i, v in enumerate(values)]


def odd_rows() -> list:
    return [(9001, None, 1), (9002, [0.1, None] * 4, 1), (9003, [math.nan] * 8, 1), (9004, [math.inf] + [0.0] * 7, 2)]


def plain_codes(rows: list, parts: int = 4, entries: int = 256) -> tuple[dict, list]:
    """Codes and codebooks by comparing every part with every entry, in Python's own integers."""
    points = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows}
    width = len(next(iter(points.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in points.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            own = {}
            for v in cut.values():
                own.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, members in own.items():
                book[k] = tuple(sum(c) // len(members) for c in zip(*members))
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("count", [5, 400])
def test_codes_equal_a_comparison_of_every_part_with_every_entry(spark, count):
    rows = random_rows(count) if count > 50 else random_rows(100)[:count]
    table = vectors(spark, rows + odd_rows())
    books = fit_codebooks(table)
    expected, plain_books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in encode_vectors(table, books).collect()} == expected
    numbers = ",".join(str(x) for book in plain_books for entry in book for x in entry)
    assert books.checksum() == hashlib.sha256(numbers.encode()).hexdigest()


def test_a_cell_keeps_every_entry_that_can_be_nearest_to_its_points():
    rng = np.random.default_rng(1)
    entries, points = rng.integers(-400, 400, (200, 4)), rng.integers(-500, 500, (3000, 4))
    squares = ((points[:, None] - entries) ** 2).sum(2)
    for cell in (1, 16, 300):
        near, least = CellMemory(entries, cell, remembered=100).nearest(points)
        assert (near == squares.argmin(1)).all() and (least == squares.min(1)).all()


def test_odd_vectors_and_empty_tables(spark):
    nothing = vectors(spark, odd_rows())
    empty = fit_codebooks(nothing)
    assert encode_vectors(nothing, empty).count() == 0 and empty.checksum() == hashlib.sha256(b"").hexdigest()
    some = vectors(spark, [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (None, [0.25], 1), (2, [], 1), (3, [3e38] * 6, 1)])
    assert [r.code for r in encode_vectors(some, empty).collect()] == [None] * 5
    codes = encode_vectors(some, fit_codebooks(some), keep=("label",)).collect()
    assert len(codes) == 5 and all(r.error == 0 and r.label == 1 for r in codes)


def test_totals_spread_over_places_equal_plain_ones(spark):
    rows = spark.createDataFrame([(random.Random(i).choice([None, 1, 2]), i) for i in range(200)], "g int, v long")
    few = {(r.g, r.t) for r in with_total(rows, "g", "v", "t").collect()}
    assert len(few) == 3 and sum(t for _, t in few) == sum(range(200))


def plain_top(queries: list, rows: list, k: int) -> set:
    """Every query against every row."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize(("k", "group_bytes"), [(5, 64 << 20), (60, 2000)])
def test_search_equals_a_comparison_with_every_row(spark, k, group_bytes):
    rows = random_rows(300)
    table = vectors(spark, rows + odd_rows()).repartition(3)
    found = top_products(table.where("vec_id % 20 = 1"), table, k, group_bytes=group_bytes).collect()
    assert {tuple(r) for r in found} == plain_top(range(1, 300, 20), rows, k) and len(found) == 15 * k


def test_search_with_few_repeated_and_unnamed_rows(spark):
    rows = [(1, [1.0], 0), (2, [0.5, 3.0], 0), (2, [0.5, 3.0], 0), (None, [0.5], 0), (3, [], 0), (4, [-1.0], 0)]
    table = vectors(spark, rows)
    found = [tuple(r) for r in top_products(table, table).where("query_id = 1").orderBy("rank").collect()]
    assert found == [(1, 1, 2, 32768), (1, 2, 2, 32768), (1, 3, None, 32768), (1, 4, 3, 0), (1, 5, 4, -65536)]
    nothing = table.limit(0)
    assert top_products(nothing, table).count() == top_products(table, nothing).count() == 0


def test_blocks_that_cannot_reach_the_best_scores_are_skipped():
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.integers(-200, 200, (40, 16)), 256, axis=0)
    near = (centres + rng.integers(-5, 5, centres.shape)).astype(float)
    ids = np.arange(len(near))
    best = BestScores(near[::100], ids[::100], 5)
    assert best.visit(near, ids) < near[::100].shape[0] * len(near) / 4
    scores = near[::100] @ near.T
    scores[np.arange(len(scores)), ids[::100]] = -np.inf
    assert (np.sort(scores, axis=1)[:, :-6:-1] == best.scores).all()
