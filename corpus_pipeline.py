"""From raw documents to sharded training data, one written table per stage.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``; the last adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.decontamination import drop_contaminated
from tripflow.llm.hilbert_shards import shard_rows
from tripflow.llm.quality_cotraining import keep_good
from tripflow.llm.simhash_dedup import drop_near_duplicates
from tripflow.llm.source_mixing import mix_documents, source_labels
from tripflow.llm.storage import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, learned from the labelled ones, finds poor or toxic."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until all sources reach their tempered shares."""
    return mix_documents(docs, source_labels(docs))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the shards and slots of all documents, alike ones together."""
    return shard_rows(docs, ["source", "lang", "n_chars"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", balance_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
