"""Corpus jobs over stored tables, with their production parameters.

Each takes ``(spark, folder)`` and reads the tables it names from ``folder``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.llm import (decontamination, extraction, jaccard_join, language_id, mixing,
                          pseudonyms, quality_rules, sharding, token_files, url_filter)
from colscope.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when the sources, weighted 3, 1 and 2 in
    turn, are mixed to one and a half times the corpus in at most two epochs."""
    return mixing.mix_plan(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5,
                           max_epochs=2)


def shard_dimensions() -> dict[str, Column]:
    """What documents are split on: how long they are and how far their script is
    from plain ASCII. Both follow from the text, so equal texts stay together."""
    return {"length": F.log2(F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + 8),
            "script": F.octet_length("text") / F.greatest(F.length("text"), F.lit(1))}


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in 24 shards of nearly equal bytes."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shard_dimensions(), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def check_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is
    kept by rules that are calibrated for each language on labelled documents."""
    counts, words = F.col("counts"), F.greatest(F.col("counts.words.n"), F.lit(1))
    chars = F.greatest(counts["word_chars"], F.lit(1))
    scores = {
        "symbols": counts["n_symbols"] / chars,
        "repeated_words": counts["words"]["repeat"] / words,
        "repeated_lines": counts["lines"]["dup"] / F.greatest(counts["lines"]["n"], F.lit(1)),
        "capitals": counts["n_capitals"] / chars,
        "exclamations": counts["n_exclamations"] / chars,
        "long_words": chars / words / 40,
    }
    n, repeat = counts["words"]["n"], counts["words"]["repeat"]
    judged = quality_rules.judge_quality(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), scores,
        base_failed=(n < 50) | (100 * repeat > 50 * n))
    return judged.select("doc_id", n.alias("n_words"), counts["word_chars"].alias("word_chars"),
                         counts["n_symbols"].alias("n_symbols"),
                         counts["lines"]["dup"].alias("n_dup_lines"),
                         repeat.alias("n_repeat_words"), "base_failed", "kept", "failed_rules")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(_table(spark, folder, "pages"))


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms. Without a
    key in the settings, a new one is drawn, and pseudonyms are linked in this run only."""
    key = spark.conf.get("spark.colscope.pseudonymKey", None) or secrets.token_hex(16)
    return pseudonyms.pseudonymize_documents(_table(spark, folder, "documents"), key)


URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to fetch, by fixed rules and learned path templates.

    The last number in a page's path is the id of the document it shows, whose
    label says whether the page is bad (of low quality or toxic)."""
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    _, path = url_filter.host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"(\d{1,18})[^\d/]*/?$", 1)
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labelled = (pages.select("page_id", number.try_cast("long").alias("doc_id"))
                .join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("page_id", "bad"))
    return url_filter.filter_urls(pages, labelled, URL_RULES)


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document and how many links it has."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document starts in the corpus's token files, and how many ids it has.

    The vocabulary lies in the folder that the variable ``TOKENIZER_DIR`` names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, vocabulary, end_id=2,
                             spaces_part_words=True)
    return token_files.token_index(spark, path)
