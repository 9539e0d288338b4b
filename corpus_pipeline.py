"""A training corpus from raw documents: the stages in order, and one call that runs them.

Each stage takes the documents its predecessor kept and returns documents; the last
returns packed training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.decontamination import find_contamination
from hackney.llm.expressions import free_name, small
from hackney.llm.language import UNDETERMINED, fit_languages, predict_language
from hackney.llm.near_duplicates import group_near_duplicates
from hackney.llm.packing import pack_documents
from hackney.llm.secret_scan import discovery_levels, redact_secrets
from hackney.session import work_dir

LEAST_CERTAIN = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters, or too short to decide between languages, go.

    A long text in two languages stays: its score is that of the language it has more of.
    """
    model = fit_languages(docs)
    rows = docs.select(F.struct("*").alias("row"), predict_language(docs, model).alias("p"))
    sure = F.col("p.score") >= LEAST_CERTAIN if model.languages else F.lit(True)
    return rows.where(sure & ((F.col("p.language") != UNDETERMINED) | F.lit(not model.languages))).select("row.*")


def _with_place(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """The documents with the number of each row's file and its place there, which hold whenever the files are read."""
    try:
        at = docs.metadataColumn("_metadata")
        docs = docs.withColumn(name, F.struct(at["file_path"].alias("file"), at["row_index"].alias("row")))
    except AnalysisException:  # not read from files
        path = work_dir(spark, "stored-documents", uuid.uuid4().hex)
        docs.write.parquet(path)
        return _with_place(spark, spark.read.parquet(path), name)
    file, number = free_name(docs, "file_path"), free_name(docs, "file_number")
    files = docs.select(F.col(name)["file"].alias(file)).distinct()
    files = files.withColumn(number, F.row_number().over(Window.orderBy(file)))  # one row a file
    return (docs.join(small(files), F.col(name)["file"] == F.col(file))
            .withColumn(name, F.struct(F.col(number).alias("file"), F.col(name)["row"].alias("row"))).drop(file, number))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id.

    Rows are told apart by their place in the stored files, so repeated and missing ids do
    no harm. Among equal ids the first row stays; a row without an id only if none has one.
    """
    place = free_name(docs, "place")
    docs = _with_place(spark, docs, place)
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(place).alias("place"))
    groups = group_near_duplicates(docs.select(key.alias("key"), "text"), id_column="key")
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id.place").alias(place))
    return docs.join(dropped, place, "left_anti").drop(place)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    leaks = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leak_id, leak_key = free_name(docs, "leak_id"), free_name(docs, "leak_key")
    leaks = leaks.select(F.col("doc_id").alias(leak_id), F.col("text_key").alias(leak_key)).distinct()
    same = docs["doc_id"].eqNullSafe(F.col(leak_id)) & (F.xxhash64(docs["text"]) == F.col(leak_key))
    return docs.join(leaks, same, "left_anti")


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    redacted = docs.withColumn("text", redact_secrets(docs["text"], discovery_levels(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
                               ) if "n_chars" in docs.columns else redacted


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens, one row for each piece of a document, with its ids."""
    return pack_documents(docs, 1024, with_ids=True)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("secrets", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents, storing each stage's result for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = work_dir(spark, "corpus-pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
