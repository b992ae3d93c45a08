"""The operators applied to whole tables: one function (spark, folder) for each.

``folder`` holds the tables documents and pages as ``<name>.parquet`` folders or
files, and embeddings likewise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import (
    bpe, filter_audit, licences, near, nearest, packing, passages, quality, sharding, spelling, superminhash,
    training_order, warc)
from cellar.llm.storage import staged
from cellar.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The license that each document consists of, if any."""
    return licences.find_licenses(_table(spark, folder, "documents"), licences.known_licenses(spark))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 40 shards of equal row counts."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=40)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    m = F.col("measures")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    measured = staged(quality.with_measures(docs).drop("text"), "measures")
    return quality.judge_measured(measured).select(
        "doc_id", *[m[name].alias(name) for name in quality.MEASURES], "base_failed", "good_probability", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), limit=4096)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def round_trip_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_and_decode(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector id, the five vectors with the highest inner product."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words without passages of 50 words that earlier documents have."""
    return passages.passage_report(_table(spark, folder, "documents"), size=50)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every sequence of every document lies in the shuffled training files."""
    return training_order.write_training_shards(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per source of documents, what five filters remove in each order of applying them."""
    failures = filter_audit.document_failures(_table(spark, folder, "documents"), part="source")
    return filter_audit.filter_interactions(failures, _table(spark, folder, "labels"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with the more frequent word that each is a variant of."""
    return spelling.spelling_variants(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    return superminhash.near_duplicate_components(_table(spark, folder, "documents"), percent=85)
