"""From raw documents to packed training sequences, stage by stage.

Each stage is a function (spark, docs, folder) that returns a DataFrame.  It
works on everything its predecessor kept, and all stages but the last return
the columns of ``documents``.  ``run`` writes each stage's result and hands the
next one what is read back, so that a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.llm import near, packing, passages, quality
from cellar.llm.storage import staged
from cellar.sources.tables import table_path


BATCH_ROWS = 1000


def hand_over_small_batches(spark: SparkSession) -> None:
    """Pass texts to Python workers by the thousand; Spark's default of ten thousand suits short rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    hand_over_small_batches(spark)
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    hand_over_small_batches(spark)
    return near.keep_one_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of texts that an earlier document already has."""
    hand_over_small_batches(spark)
    return passages.remove_repeats(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    hand_over_small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", one_of_each),
    ("repeated_passages", new_passages),
    ("sequence_packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
