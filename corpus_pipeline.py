"""Prepare a text corpus for training: drop poor documents, near copies and benchmark leaks,
replace personal data, and encode what is left.

Each stage takes (spark, docs, tables_path) and works on everything the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import bpe, decontaminate, ngram_join, pii, quality, queries
from salescope.llm.buckets import ids_of
from salescope.outputs import run_folder, write_table
from salescope.sources.tables import table_path


def _ids(rows: DataFrame) -> DataFrame:
    """The distinct doc_ids of ``rows``, written so that they are computed once."""
    ids = write_table(rows.select(F.col("doc_id").alias("id")).where("id is not null").distinct(),
                      run_folder(rows.sparkSession, "doc_ids"))
    return ids_of(ids).withColumnRenamed("id", "doc_id")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is among ``rejected``; rows without a doc_id stay."""
    return docs.join(_ids(rejected), "doc_id", "left_anti").select(docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    labels = spark.read.parquet(table_path(path, "labels"))
    return _without(docs, quality.score_documents(docs, labels).where(~F.col("keep")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies. Of rows that repeat
    both doc_id and text, one stays."""
    found = write_table(ngram_join.similar_documents(docs), run_folder(spark, "near_copies"))
    firsts = _without(docs, found.where("class_id <> doc_id"))
    repeated = _ids(found.groupBy("doc_id").count().where("count > 1"))
    if repeated.isEmpty():
        return firsts
    once = firsts.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return firsts.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(table_path(path, "benchmark"))
    return _without(docs, decontaminate.contaminated(docs, benchmark))


def replace_personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and ``n_chars`` counted anew."""
    changed = pii.pseudonymise(docs, queries.pseudonym_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        docs.columns)


def encode(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token ids and token ends of every document."""
    return bpe.encode_documents(docs, queries.byte_vocabulary())


STAGES = [
    ("quality", drop_poor_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(table_path(path, "documents"))
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, path), f"{folder}/{name}")
    return docs
