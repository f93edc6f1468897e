"""From raw documents to balanced training shards, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage
before it kept, and returns what it keeps. Between stages the documents are
written to the cluster's shared folder, so a lost executor costs one stage at
most. The last stage adds ``size, text_crc32, shard, slot`` to the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colscope.llm import decontamination, jaccard_join, language_id, mixing, sharding
from colscope.llm.queries import shard_dimensions
from colscope.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are like none of the languages the corpus is labelled with."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Weigh the sources 3, 1 and 2 in turn, at the size of the whole corpus."""
    return mixing.mix_documents(docs, weights=(3, 1, 2), share=1.0, max_epochs=2)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and slot, in 24 shards of nearly equal bytes."""
    return sharding.shard_rows(docs, shard_dimensions(), shards=24)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents stored in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
