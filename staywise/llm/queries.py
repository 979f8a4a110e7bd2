"""The operations of this package, applied to the whole tables of a folder.

Every function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import (
    byte_bpe,
    collocations,
    interpolated_lm,
    language_id,
    learned_partitions,
    near_duplicates,
    pivot_search,
    repeated_passages,
    site_quality,
    source_mix,
    token_files,
    toxicity,
    vector_blocks,
)
from staywise.workspace import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file, read where the job starts and sent along with it."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(parts: int, key: str = "doc_id") -> Column:
    """Fold of a row: the crc32 of its key as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def run_exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every 50th vector, over components in 256ths."""
    vectors = vector_blocks.valid_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")
    vectors = pivot_search.quantized(vectors)
    return pivot_search.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def run_approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors of every 20th vector."""
    vectors = vector_blocks.valid_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return learned_partitions.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token ids, and read back where each begins, its size and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mix.with_copies(documents).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out")
    languages, bits = language_id.fit(documents.where(~held_out))
    return language_id.with_language(documents.select("doc_id", held_out, "text"), languages, bits).drop("text")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles are alike by 80 % or more."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    ids = byte_bpe.encoded(table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    both = byte_bpe.decoded(ids, tokenizer)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = toxicity.fit(documents, table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 20-word windows that start earlier too."""
    left = repeated_passages.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def run_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with sources as hosts and their languages as paths."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    weights = site_quality.fit(documents, table(spark, folder, "labels").where(~held_out))
    scored = site_quality.with_quality(documents, weights, host="source", path="lang")
    good = F.col("quality_score") >= 0.5
    return scored.select("doc_id", held_out.alias("held_out"), "source", "lang", "host_quality", "path_quality", F.col("quality_score").alias("score"), good.cast("int").alias("predicted"), good.alias("kept"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.collocations(table(spark, folder, "documents"))


def run_interpolated_lm(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    scored = interpolated_lm.with_scores(table(spark, folder, "documents"), fold(7) != 2)
    held_out = F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
