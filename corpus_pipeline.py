"""From raw documents to token ids: the stages that a training corpus passes through.

Each stage is ``(spark, docs, root) -> DataFrame``. Its result is written as Parquet and read
again as the documents of the next one, so a stage never repeats the work of those before it.
All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (chunked_bpe, host_quality, near_duplicates, queries, secret_links,
                            source_mix)
from tickerlake.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a quality rule, and those of hosts where most do."""
    judged = host_quality.judge_documents(docs)
    return judged.where("quality.kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every class of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of every secret; the number of characters follows the new text."""
    masked = docs.withColumn("text", secret_links.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every source its share: documents come once, twice or not at all."""
    words = F.coalesce(F.regexp_count("text", F.lit(queries.WORD)), F.lit(0))
    sized = docs.withColumns({"_words": words, "_sources": F.array("source"),
                              "_tie": F.xxhash64("text")})
    mixed = source_mix.mix_sources(sized, "_sources", "_words", ["doc_id", "_words", "_tie"])
    return mixed.withColumn("_taken_by", F.explode("mix.taken_by")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The byte-level BPE ids of every document, as little-endian unsigned 32-bit integers."""
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    return chunked_bpe.encode_documents(docs, ranks).select(
        "doc_id", "lang", "source", chunked_bpe.n_tokens(F.col("ids")).alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("secret scan", mask_secrets),
    ("source mix", mix_to_weights),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
