"""Jobs over a folder of corpus tables, each returning one DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as
Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.decontamination import find_contamination
from hackney.llm.expressions import is_held_out, with_total
from hackney.llm.host_rules import judge_documents
from hackney.llm.language import fit_languages, predict_language
from hackney.llm.near_duplicates import group_near_duplicates
from hackney.llm.packing import pack_documents
from hackney.llm.quality_vote import fit_quality, quality_score
from hackney.llm.resampling import resample
from hackney.llm.secret_scan import scan_secrets
from hackney.llm.sharding import shard_documents
from hackney.llm.token_files import read_token_files, token_checksums, write_token_files
from hackney.llm.vector_codes import encode_vectors, fit_codebooks
from hackney.llm.vector_search import top_products
from hackney.session import work_dir

GOOD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    path = work_dir(spark, "token-files", uuid.uuid4().hex)
    write_token_files(_table(spark, folder, "documents"), path, control_ids=True)
    return token_checksums(read_token_files(spark, path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the corpus."""
    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        predict_language(docs, model).alias("p"))
            .select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of benchmark items, with the item and the overlap."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return group_near_duplicates(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return scan_secrets(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 24 shards, and its shard if there were 25."""
    return shard_documents(_table(spark, folder, "documents"), 24)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from labels of three quarters of the corpus."""
    docs, held_out = _table(spark, folder, "documents"), is_held_out(F.col("doc_id"))
    model = fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule measures, and its verdict together with its host's."""
    return judge_documents(_table(spark, folder, "documents"), "source")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), 1024, control_ids=True)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding compressed to four bytes, with its error and that of all embeddings of its label."""
    vectors = _table(spark, folder, "embeddings")
    books = fit_codebooks(vectors)
    path = work_dir(spark, "vector-codes", uuid.uuid4().hex)
    encode_vectors(vectors, books, keep=("label",)).write.parquet(path)
    codes = with_total(spark.read.parquet(path), "label", "error", "label_error")
    return codes.select("vec_id", "code", "error", "label_error", F.lit(books.checksum()).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth id."""
    vectors = _table(spark, folder, "embeddings")
    return top_products(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's words, ranked among all documents."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
