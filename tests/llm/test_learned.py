"""Language and quality models: accuracy on documents they have not seen."""

from __future__ import annotations

import random

import pytest
from frames import documents, odd_texts, prose
from pyspark.sql import functions as F

from hackney.llm.language import fit_languages, predict_language
from hackney.llm.quality_vote import fit_quality, quality_score

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch en ung ver st", "cc": "é ou que eau tion"}


def invented(language: str, seed: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4))) for _ in range(30))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(invented(k, i), k) for k in SYLLABLES for i in range(20)] + [(None, "aa"), ("text", None), ("", "bb")]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_unseen_texts_get_their_language(spark, languages):
    docs = spark.createDataFrame([(k, invented(k, i)) for k in SYLLABLES for i in range(100, 120)], "k string, text string")
    rows = docs.select("k", predict_language(docs, languages).alias("p")).collect()
    assert all(r.k == r.p.language and 0.5 < r.p.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark, languages):
    docs = documents(spark, odd_texts())
    rows = {r.doc_id: r.p for r in docs.select("doc_id", predict_language(docs, languages).alias("p")).collect()}
    assert all(rows[i].language == "und" and rows[i].score == 0 for i in (2, 3, 4))
    assert rows[5].language in SYLLABLES
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.p.language for r in docs.select(predict_language(docs, nothing).alias("p")).collect()} == {"und"}


def test_quality_votes_separate_unseen_documents(spark):
    def text(i: int) -> str:
        return prose(i, 80) if i % 2 else " ".join(w + "###" for w in prose(i, 80).split())

    docs = documents(spark, {i: text(i) for i in range(120)} | {999: None})
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(docs, fit_quality(docs, labels)).alias("s")).collect()}
    assert all((scores[i] > 0.7) == bool(i % 2) for i in range(60, 120)) and 0 <= scores[999] <= 1
    blank = fit_quality(docs, labels.limit(0))
    assert docs.select(quality_score(docs, blank).alias("s")).agg(F.min("s"), F.max("s")).first() == (0.5, 0.5)
