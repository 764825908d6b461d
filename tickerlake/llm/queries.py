"""Named queries over a folder of corpus tables, each ``(spark, root) -> DataFrame``.

The tables are ``documents``, ``embeddings``, ``pages`` and ``benchmark``, one Parquet table each.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (graph_neighbours, host_quality, importance,
                            language_profiles, near_duplicates, secret_links, sentence_spans,
                            source_mix, token_planes, url_filter, vector_codes)
from tickerlake.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def filtered_urls(spark: SparkSession, root: str) -> DataFrame:
    """The allow or block verdict of every page's address, with the rule behind it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules
                                 ).select("page_id", "host", "path", "rule", "verdict")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token file, and describe each document as read back from it."""
    path = work_dir(spark, "tokens")
    token_planes.write_tokens(_table(spark, root, "documents"), path,
                              tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_planes.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out of the fit."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", fold.alias("fold"))
    profiles = language_profiles.fit_profiles(docs.where("fold != 0"))
    predicted = language_profiles.predicted_language(F.col("text"), profiles)
    return docs.select("doc_id", F.coalesce(F.col("fold") == 0, F.lit(False)).alias("held_out"),
                       predicted.alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    docs = _table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        .alias("size"), F.array("source").alias("sources"), F.xxhash64("text").alias("tie"))
    mixed = source_mix.mix_sources(docs, "sources", "size", ["doc_id", "size", "tie"])
    return mixed.select("doc_id", "size", F.col("mix.source_sizes")[0].alias("source_size"),
                        F.col("mix.targets")[0].alias("target"), "mix.taken")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, its host's failures included."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    return host_quality.judge_documents(docs).select("doc_id", *(
        f"quality.{name}" for name in (*host_quality.MEASURES, "base_failed", "kept")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = _table(spark, root, "documents").select(
        "doc_id", secret_links.secrets(F.col("text")).alias("s"))
    return docs.select("doc_id", "s.n_assign", "s.n_access", "s.n_hex", "s.base_sha256", "s.spans")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.duplicate_classes(_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier place of the corpus holds."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeated_passages(docs)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector, searched among all."""
    return graph_neighbours.nearest_neighbours(
        _table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code and error, beside the error of its label and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(_table(spark, root, "embeddings"), keep=("label",))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they look like the benchmark texts."""
    return importance.draw_like_target(
        _table(spark, root, "documents"), _table(spark, root, "benchmark")
    ).select("doc_id", "n_features", "weight", "score", "rank")
