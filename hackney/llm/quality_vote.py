"""Text quality by nearest-neighbour voting in a latent space.

A document becomes counts of its hashed character 3-grams, which carry its words; of the
same 3-grams by shape (letters by case, digits, and punctuation as itself), which hold in
any language; and of how much its words and lines repeat. Latent semantic analysis over a
bounded sample of labelled documents turns counts into short vectors. The labelled vectors
are broadcast, and every document is compared with all of them exactly, in blocks of
matrix products; the closest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024  # for characters, and as many for their shapes
REPEATS = 32
FEATURES = 2 * BUCKETS + REPEATS
SLICE_CHARS = 1 << 19
BLOCK = 512


def _shapes() -> np.ndarray:
    """A class for every code point below 128; all letters beyond count as lower case."""
    shape = np.arange(128, dtype=np.uint32) + 8
    for first, last, own in (("a", "z", 1), ("A", "Z", 2), ("0", "9", 3)):
        shape[ord(first):ord(last) + 1] = own
    return shape


_SHAPES = _shapes()


def _count_3grams(symbols: np.ndarray, counts: np.ndarray) -> None:
    if len(symbols) > 2:
        key = (symbols[:-2] * np.uint32(0x9E3779B1) + symbols[1:-1] * np.uint32(0x85EBCA6B)
               + symbols[2:] * np.uint32(0xC2B2AE35))
        key = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts += np.bincount(key >> np.uint32(22), minlength=BUCKETS)


def features(text: str | None) -> np.ndarray:
    """Counts of 3-grams of characters and of shapes by hash bucket, and weights of the repetition measures."""
    out = np.zeros(FEATURES, np.float32)
    text = text or ""
    characters, shapes = out[:BUCKETS], out[BUCKETS:2 * BUCKETS]
    for start in range(0, len(text), SLICE_CHARS):
        code = np.frombuffer(text[start:start + SLICE_CHARS].encode("utf-32-le"), np.uint32)
        _count_3grams(code, characters)
        _count_3grams(_SHAPES[np.where(code < 128, code, ord("a"))], shapes)
    for counts in (characters, shapes):
        counts[:] = np.sqrt(counts / max(1.0, counts.sum()))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    measures = (sum(map(eq, words, words[1:])) / n, 1 - len(set(words)) / n,
                1 - len(set(lines)) / len(lines), min(1.0, np.log2(n + 1) / 8))
    for k, value in enumerate(measures):
        out[2 * BUCKETS + k * 8 + min(7, int(value * 8))] = 0.35
    return out


@dataclass(frozen=True)
class QualityVote:
    """The latent projection, the labelled vectors in it, and their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, counts: np.ndarray) -> np.ndarray:
        dense = (counts * self.weights) @ self.projection
        return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.latent(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 0) ** 8 + 1e-9
        return (weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", per_class: int = 1500, dimensions: int = 48,
                neighbours: int = 25) -> QualityVote:
    """Fit on at most ``per_class`` labelled documents of each class.

    The sample is the documents with the smallest hashed ids, so it is the same on every
    run. Taking both classes alike keeps the vote from leaning to the larger one.
    Rows with a NULL id or label teach nothing; a document labelled twice counts once
    per label. Without any labelled document every score is 0.5.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    known = known.distinct()
    sample = None
    for label in (0, 1):
        own = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
        sample = own if sample is None else sample.unionByName(own)

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"id": f["id"].astype(str), "label": f["label"],
                                "counts": [features(t).astype(np.float16).tobytes() for t in f["text"]]})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = (texts.join(sample, "id").mapInPandas(vectors, "id string, label int, counts binary")
            .orderBy("id", "label", "counts").toPandas())
    if rows.empty:
        none = np.zeros((0, 1), np.float32)
        return QualityVote(np.ones(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32), none,
                           np.zeros(0), neighbours)
    counts = np.stack([np.frombuffer(c, np.float16) for c in rows.pop("counts")]).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = counts * weights
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = np.ascontiguousarray(directions[:, ::-1][:, :dimensions]).astype(np.float32)
    del weighted, directions
    model = QualityVote(weights, projection, np.zeros((0, 1), np.float32), rows["label"].to_numpy(np.float32),
                        neighbours)
    return QualityVote(weights, projection, model.latent(counts), model.labels, neighbours)


def quality_score(docs: DataFrame, model: QualityVote, text_column: str = "text") -> Column:
    """A score from 0 to 1 for every whole text, empty and NULL texts too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts, parts = list(texts), []
        for at in range(0, len(texts), BLOCK):
            counts = np.stack([features(t if isinstance(t, str) else None) for t in texts[at:at + BLOCK]])
            parts.append(shared.value.scores(counts))
        return pd.Series(np.clip(np.concatenate(parts or [np.zeros(0)]), 0, 1).astype(float))

    return score(docs[text_column])
