"""Stages of the corpus pipeline on rows with repeated and missing ids."""

from __future__ import annotations

import os

import corpus_pipeline
from corpus_pipeline import known_language, no_benchmark, no_secrets, one_of_each, packed
from frames import documents, prose
from pyspark.sql import functions as F


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    copied, lone, repeated, unnamed = (prose(i, 60) for i in range(4))
    rows = [(1, copied), (2, copied + " end"), (2, lone), (3, repeated), (3, repeated), (None, unnamed), (None, unnamed + " end")]
    kept = [(r.doc_id, r.text) for r in one_of_each(spark, documents(spark, rows), "").collect()]
    assert sorted(kept, key=str) == sorted([(1, copied), (2, lone), (3, repeated), (None, unnamed)], key=str)


def _with_clashes(docs):
    """Documents with columns named like those that the stages use inside."""
    return docs.withColumns({c: F.lit(7) for c in ("_row", "place", "leak_id", "leak_key", "row", "p", "item_id", "file")})


def test_stages_keep_clean_rows_and_columns(spark, scratch):
    folder = os.path.join(scratch, "stages")
    item, brief = prose(90, 20), "seven quiet herons crossed the ford"
    spark.createDataFrame([(1, item), (2, brief), (3, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    secret = "password = hunter2hunter2"  # made up for the test
    rows = [(1, prose(1, 60)), (2, prose(2, 40) + " " + item), (3, f"So {brief}, they say."), (4, prose(4, 30) + " " + secret),
            (5, None), (6, ""), (7, "12 34"), (8, prose(1, 60)), (None, prose(8, 50))]
    docs = _with_clashes(documents(spark, rows))
    left = {}
    for stage, kept in ((known_language, {1, 2, 3, 4, 8, None}), (one_of_each, {1, 2, 3, 4, None}), (no_benchmark, {1, 4, None}),
                        (no_secrets, {1, 4, None})):
        out = f"{folder}/{stage.__name__}"
        stage(spark, docs, folder).write.parquet(out)
        columns, docs = docs.columns, spark.read.parquet(out)
        left = {r.doc_id: r.text for r in docs.collect()}
        assert set(left) == kept and docs.columns == columns, stage.__name__
    assert "hunter2" not in left[4] and left[1] == prose(1, 60)
    assert {r.doc_id for r in packed(spark, docs, folder).collect()} == {1, 4, None}


def test_all_stages_accept_an_empty_table(spark, scratch):
    folder = os.path.join(scratch, "no-documents")
    documents(spark, {1: "x"}).limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(90, 20))], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
