"""Prepare a training corpus from raw documents, in five stages.

1. language: documents without letters, and those unlike all labelled languages, go.
2. near_duplicates: of each group of near copies, the one with the smallest id stays.
3. decontaminate: documents that hold a benchmark item go.
4. mix: sources are taken by weight; a document may be taken twice or not at all.
5. shard: everything is shuffled into 24 shards of equal row counts.

Each stage takes all documents that the one before it kept and returns documents
with the same columns; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import decontaminate, mixing
from roadwatch.llm.language import detected, train_language_model
from roadwatch.llm.near_duplicates import near_duplicates
from roadwatch.llm.sharding import shuffled_shards
from roadwatch.llm.staging import staged

SHARDS = 24


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; without labels, all that have letters."""
    model = train_language_model(docs)
    return docs.where(detected(model, F.col("text"))["alike"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the later ones of each group that shares 80% of its five-word shingles."""
    later = near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold none of the benchmark's items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.without_leaks(docs, decontaminate.benchmark_leaks(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, shuffled."""
    words = mixing.word_count(F.col("text"))
    sized = staged(docs.select(F.col("doc_id").alias("id"), "source", words.alias("size")), "sizes")
    taken = mixing.mixed(docs, mixing.plan_mix(sized, shards=SHARDS))
    return mixing.shuffled_mix(taken)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it."""
    return shuffled_shards(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontaminate", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
