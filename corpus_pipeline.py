"""Turn raw documents into a token table for language-model training.

Each stage takes ``(spark, docs, folder)`` and returns the documents that the next one
reads.  All but the last keep the columns ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import byte_bpe, language_id, near_duplicates, repeated_passages, source_mix
from staywise.llm.queries import table, tokenizer_file
from staywise.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language that the text is in; texts without letters go."""
    languages, bits = language_id.fit(docs)
    found = language_id.with_language(docs, languages, bits)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are alike if they share 80 % of their five-word shingles.  Rows without
    an id can't be told apart and stay.
    """
    groups = near_duplicates.near_duplicates(docs, shingle_words=5)
    copies = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier; documents left empty go.

    Texts without such a passage stay as they are, white space included.
    """
    left = repeated_passages.without_repeats(docs).where("n_removed = 0 or kept_text <> ''")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target share of words."""
    return source_mix.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    ids = byte_bpe.encoded(docs, tokenizer_file("byte_bpe_50k.json"))
    return ids.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("tokenizing", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing out the result of each."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
