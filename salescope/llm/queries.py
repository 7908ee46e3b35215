"""The corpus jobs over stored tables, each as ``fn(spark, tables_path) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (
    bpe, decontaminate, embeddings, licenses, ngram_join, pii, quality, token_counts, url_filter,
    web_archive,
)
from salescope.outputs import run_folder
from salescope.sources.tables import table_path

# Rank file of the byte-level vocabulary, in the folder that TOKENIZER_DIR names.
BYTE_BPE = "byte_bpe_50k.tiktoken"

HOST_RULES = [
    url_filter.HostRule("net", "/", url_filter.BLOCK),
    url_filter.HostRule("example.net", "/en/", url_filter.ALLOW),
    url_filter.HostRule("example.com", "/de/", url_filter.BLOCK),
    url_filter.HostRule("org", "/fr/", url_filter.ALLOW),
]


def _read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(path, name))


def byte_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    return bpe.load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_BPE))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from the setting ``spark.salescope.pseudonym.key``. Without
    one, each run draws its own and forgets it: equal values are then linked within the run only."""
    return spark.conf.get("spark.salescope.pseudonym.key", None) or secrets.token_hex(32)


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and the share of equal words."""
    return decontaminate.contaminated(_read(spark, path, "documents"),
                                      _read(spark, path, "benchmark"))


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """Licences named or quoted in documents."""
    return licenses.find_licenses(_read(spark, path, "documents"))


def token_length_curve(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens that fit every context limit."""
    return token_counts.limit_curve(token_counts.length_histogram(
        _read(spark, path, "documents"), byte_vocabulary()))


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """A verdict for every page. Rules are mined from pages whose address ends in the id of a
    labelled document; such a page is bad if the document is of low quality or toxic."""
    pages = _read(spark, path, "pages")
    labels = _read(spark, path, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    named = pages.select("url", F.regexp_extract(url_filter.path_of(F.col("url")), r"/(\d+)", 1)
                         .try_cast("bigint").alias("doc_id"))
    mined = url_filter.mine_block_rules(named.join(labels, "doc_id"))
    return url_filter.judge_urls(pages, HOST_RULES, mined)


def byte_bpe_digests(spark: SparkSession, path: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    return bpe.encoding_digests(_read(spark, path, "documents"), byte_vocabulary())


def pseudonymised_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    return pii.pseudonymise(_read(spark, path, "documents"), pseudonym_key(spark))


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its class of near copies and the number of its near copies."""
    return ngram_join.similar_documents(_read(spark, path, "documents"))


def similar_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Every embedding with its links, its component and whether it stays."""
    return embeddings.near_duplicates(_read(spark, path, "embeddings"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    return quality.score_documents(_read(spark, path, "documents"), _read(spark, path, "labels"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every page as its archive record tells: length and digest of the payload, and the page that
    holds the payload if it is another. The archive is written, then all addresses are looked up."""
    pages = _read(spark, path, "pages")
    archive = web_archive.write_archive(pages, run_folder(spark, "web_archive"))
    records = web_archive.read_records(web_archive.find_captures(archive, pages))
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
