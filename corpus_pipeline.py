"""The corpus pipeline: from raw documents to a sharded training mix.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept.  All but the last return the columns of `documents`; the last adds where
each document is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import decontaminate, line_quality, mixing, ngram_join, shard_tree
from starcast.llm.queries import MIX_WEIGHTS, mix_domain
from starcast.session import discard, materialize

SHARDS = 8
MIX_SHARE = 0.9


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that many documents of a source share, and rejected documents."""
    return line_quality.clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    return ngram_join.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes MIX_SHARE of all tokens by the target weights, each document at most once."""
    return mixing.mix_documents(docs, weights=mixing.weight_table(spark, MIX_WEIGHTS), domain=mix_domain(),
                                budget_share=MIX_SHARE, max_epochs=1)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every document its shard and its slot there."""
    return shard_tree.shard_documents(docs, shard_tree.even_tree(SHARDS),
                                      carry=[c for c in docs.columns if c != "doc_id"])


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to `documents`; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        given, docs = docs, materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(given)
    return docs
