"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting runs as a Spark aggregation over all labelled documents. The model is one
matrix of log-probabilities (hash buckets by languages), small enough to broadcast
whatever the corpus size, and every task scores its documents in batches: a sparse
row of n-gram counts times that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDERS = 3
SLICE_CHARS = 1 << 19
_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def _grams(texts: list[str], buckets_log2: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of one to three characters, and the index of the text of each.

    Letters are lower-cased and everything else counts as one gap; n-grams without a
    letter are left out.
    """
    texts = [t.lower() for t in texts]
    code = _letters()[np.frombuffer("  ".join([*texts, ""]).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    code, owner = np.concatenate([[np.uint32(0)], code]), np.concatenate([owner[:1], owner])
    hashed, owners = [], []
    key, any_letter = np.zeros(len(code), np.uint32), np.zeros(len(code), bool)
    for n in range(ORDERS):
        size = len(code) - n
        key, any_letter = key[:size] + code[n:] * _MIX[n], any_letter[:size] | (code[n:] > 0)
        mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        hashed.append((mixed >> np.uint32(32 - buckets_log2))[any_letter])
        owners.append(owner[:size][any_letter])
    return np.concatenate(hashed), np.concatenate(owners)


def _slices(texts: Iterator[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of texts with their positions; a long text comes in several slices."""
    at, group, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), SLICE_CHARS):
            part = text[start:start + SLICE_CHARS]
            if size + len(part) > SLICE_CHARS and group:
                yield at, group
                at, group, size = [], [], 0
            at.append(i)
            group.append(part)
            size += len(part)
    if group:
        yield at, group


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the log-probability of every n-gram bucket in each."""

    languages: list[str]
    log_probability: np.ndarray
    buckets_log2: int

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log-probabilities (texts by languages) and n-gram counts."""
        total, grams = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for at, group in _slices(texts):
            hashed, owner = _grams(group, self.buckets_log2)
            own = np.asarray(at)[owner]
            np.add.at(grams, at, np.bincount(owner, minlength=len(at)))
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(own, self.log_probability[k][hashed], len(texts))
        return total, grams


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                  buckets_log2: int = 16, smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams per language over all labelled documents.

    Rows with a NULL text or language teach nothing. Each task sends one row per
    language with its bucket counts, so what is shuffled does not grow with text size,
    and the driver receives one row per language.
    """
    buckets = 1 << buckets_log2

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for language, own in frame.groupby("language"):
                into = counts.setdefault(language, np.zeros(buckets, np.int64))
                for _, group in _slices(own["text"]):
                    into += np.bincount(_grams(group, buckets_log2)[0], minlength=buckets)
        for language, c in counts.items():
            used = np.flatnonzero(c)
            yield pd.DataFrame({"language": language, "bucket": used.astype(np.int32), "n": c[used]})

    rows = (labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
            .dropna().mapInPandas(count, "language string, bucket int, n bigint")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("language").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts"))
            .orderBy("language").collect())
    matrix = np.full((len(rows), buckets), smoothing)
    for k, row in enumerate(rows):
        matrix[k, row.buckets] += row.counts
    log_probability = np.log(matrix / matrix.sum(axis=1, keepdims=True))
    return LanguageModel([r.language for r in rows], log_probability.astype(np.float32), buckets_log2)


def predict_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """A struct column (language, score) predicted from the whole text alone.

    The score is the language's posterior probability. A text that is NULL or has no
    letter is undetermined ("und") with score 0, as is every text if the model has
    learned no language. Ties go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        texts = [t if isinstance(t, str) else None for t in texts]
        if not m.languages:
            return pd.DataFrame({"language": [UNDETERMINED] * len(texts), "score": 0.0})
        total, grams = m.scores(texts)
        best = total.argmax(axis=1)
        posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = grams > 0
        return pd.DataFrame({"language": np.where(known, np.array(m.languages, object)[best], UNDETERMINED),
                             "score": np.where(known, posterior, 0.0)})

    return predict(docs[text_column])
