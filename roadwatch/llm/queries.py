"""Each operator applied to a whole table of a folder of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import decontaminate, mixing
from roadwatch.llm.collocations import collocations
from roadwatch.llm.language import detected, train_language_model
from roadwatch.llm.lexical_search import ranked_documents
from roadwatch.llm.near_duplicates import near_duplicates
from roadwatch.llm.neighbours import nearest_neighbours
from roadwatch.llm.prefix_tokens import prefix_tokens
from roadwatch.llm.repeated_lines import repeated_lines
from roadwatch.llm.sharding import shuffled_shards
from roadwatch.llm.staging import staged
from roadwatch.llm.token_files import read_token_files, write_token_files
from roadwatch.llm.toxicity import toxicity, train_toxicity_model
from roadwatch.llm.url_reputation import ALLOW, BLOCK, judged_pages
from roadwatch.workspace import new_run_folder

SHARDS = 24
PAGE_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them (``held_out``)."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train_language_model(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", detected(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 24 shuffled shards, whose row counts are at most one apart."""
    text = F.col("text").cast("string")
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shuffled_shards(docs, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies: 85% of all three-word shingles of a pair are shared."""
    groups = near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, min_percent=85)
    return groups.withColumnRenamed("id", "doc_id")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of sources, weighing 3, 1 and 2 in turn, takes of every document, and the shards they go to."""
    docs = _table(spark, sf_dir, "documents")
    words = mixing.word_count(F.col("text"))
    sized = staged(docs.select(F.col("doc_id").alias("id"), "source", words.alias("size")), "sizes")
    plan = mixing.plan_mix(sized, shards=SHARDS)
    taken = mixing.mixed(sized, plan, id_col="id").groupBy("doc.id")
    taken = taken.agg(F.count("*").alias("times"), F.sort_array(F.collect_list("mix_shard")).alias("mix_shards"))
    sources = plan.sources.withColumnRenamed("source", "_source")
    return (
        sized.join(taken, "id", "left")
        .join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .select(
            F.col("id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"),
            "mix_shards",
        )
    )


def document_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with changed numbers, units or names too."""
    return decontaminate.benchmark_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = prefix_tokens(_table(spark, sf_dir, "documents"), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place, length and checksum, as read back from token-id files."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_folder(spark, "tokens")
    write_token_files(_table(spark, sf_dir, "documents"), folder, path, end_id=1)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl every page: by rules, else by how the documents of its host were labelled.

    A page's address ends in the number of the document that was taken from it.
    """
    number = F.regexp_extract("url", r"/(\d{1,18})(?:\.html|/)?(?:[?#].*)?$", 1)
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", number.try_cast("long").alias("doc_id"))
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(F.col("toxic") == 0, 0)
    labels = _table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    judged = judged_pages(pages.join(labels, "doc_id", "left"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 vectors nearest to every hundredth one, out of all."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of documents that an earlier document, or the same one, already has."""
    return repeated_lines(_table(spark, sf_dir, "documents"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that answer every benchmark item best."""
    found = ranked_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of every language that keep together best."""
    return collocations(_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, by a model that never saw a fifth of their labels (``held_out``)."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, _table(spark, sf_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
