"""Static word-vector features for job titles and employer texts.

Texts repeat heavily (a popular title may cover a large share of all jobs),
so each distinct string is tokenised and pooled once and the pooled vectors
are joined back.  The distinct step combines map-side, so a hot title costs
one row per partition before the shuffle.  Lookups against the lemma and
vector tables use only the vocabulary that actually occurs.  No broadcast is
forced: Spark broadcasts a lookup whose estimated or run-time size is under
the broadcast threshold and otherwise plans a shuffle join, in which
adaptive execution splits the partition of a hot word or title.  The pooled
vectors are broadcast back to the rows only after counting the distinct
texts (see ``attach_text_vectors``).  Pooling groups the token rows of
one text, which are already partitioned by text after the distinct step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.text import tokens_of

VECTOR_DIM = 100


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def text_documents(df: DataFrame, text_cols: Sequence[str] = ("title", "subtitle")) -> DataFrame:
    """Each distinct non-NULL string of ``text_cols`` once, as ``text``."""
    parts = F.array(*[F.col(c) for c in text_cols])
    return df.select(F.explode(parts).alias("text")).where(F.col("text").isNotNull()).distinct()


def tokenize(docs: DataFrame, pattern: str | None = None) -> DataFrame:
    """``text, token_index, token``: ordered lower-case tokens of each text.

    ``pattern`` (a Java regular expression matched against the lower-cased
    text) replaces the default token rule.
    """
    toks = tokens_of(F.col("text")) if pattern is None else F.regexp_extract_all(F.lower("text"), F.lit(pattern), 0)
    return docs.select("text", F.posexplode(toks).alias("token_index", "token")).select(
        "text", F.col("token_index").cast("int").alias("token_index"), "token"
    )


def lemmatize(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``lemma``: the dictionary lemma of the token, or the token itself."""
    used = tokens.select(F.col("token").alias("form")).distinct()
    table = lemmas.join(used, "form", "left_semi").select(F.col("form").alias("_form"), F.col("lemma").alias("_lemma"))
    joined = tokens.join(table, F.col("token") == F.col("_form"), "left")
    return joined.select("text", "token_index", "token", F.coalesce("_lemma", "token").alias("lemma"))


def lookup_vectors(lemmatized: DataFrame, word_vectors: DataFrame, dim: int = VECTOR_DIM, oov: str = "zero") -> DataFrame:
    """Add ``known`` and ``vector`` (float array).

    ``oov='zero'`` gives unknown words a zero vector; ``oov='skip'`` drops
    their rows.
    """
    if oov not in ("zero", "skip"):
        raise ValueError(f"unknown oov mode {oov!r}; use 'zero' or 'skip'")
    used = lemmatized.select(F.col("lemma").alias("word")).distinct()
    table = word_vectors.join(used, "word", "left_semi").select(F.col("word").alias("_word"), F.col("vector").alias("_vector"))
    joined = lemmatized.join(table, F.col("lemma") == F.col("_word"), "left" if oov == "zero" else "inner")
    return joined.select(
        "text",
        "token_index",
        "lemma",
        F.col("_word").isNotNull().alias("known"),
        F.coalesce(F.col("_vector"), zeros(dim).cast("array<float>")).alias("vector"),
    )


def mean_pool(docs: DataFrame, token_vectors: DataFrame, dim: int = VECTOR_DIM, oov: str = "zero") -> DataFrame:
    """``text, vector``: element-wise mean of each text's token vectors.

    ``oov='zero'`` counts unknown words as zero vectors; ``oov='skip'``
    leaves them out.  A text without (known) tokens gets ``dim`` zeros.
    """
    if oov not in ("zero", "skip"):
        raise ValueError(f"unknown oov mode {oov!r}; use 'zero' or 'skip'")
    rows = token_vectors if oov == "zero" else token_vectors.where("known")
    pooled = rows.groupBy("text").agg(
        Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>"))).alias("_mean")
    )
    pooled = pooled.select("text", vector_to_array("_mean").alias("_vec"))
    return docs.join(pooled, "text", "left").select("text", F.coalesce("_vec", zeros(dim)).alias("vector"))


def to_vectors(pooled: DataFrame, col: str = "vector") -> DataFrame:
    """Turn pooled float arrays into dense ML vectors."""
    return pooled.withColumn(col, array_to_vector(F.col(col)))


def text_vectors(
    df: DataFrame,
    word_vectors: DataFrame,
    lemmas: DataFrame | None,
    text_cols: Sequence[str] = ("title", "subtitle"),
    dim: int = VECTOR_DIM,
    oov: str = "zero",
) -> DataFrame:
    """Pooled vector per distinct text of ``text_cols`` (``text, vector``)."""
    docs = text_documents(df, text_cols)
    tokens = tokenize(docs)
    lemmatized = lemmatize(tokens, lemmas) if lemmas is not None else tokens.withColumn("lemma", F.col("token"))
    return mean_pool(docs, lookup_vectors(lemmatized, word_vectors, dim), dim, oov)


def _not_null_or_fail(c: str) -> Column:
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"feature column {c} is NULL; impute it before assembling"))).otherwise(
        F.col(c).cast("double")
    )


def feature_array(text_cols: Sequence[str], numeric_cols: Sequence[str]) -> Column:
    """Text vectors (``<col>_vec``) then numeric columns, as one double array.

    A NULL numeric value stops the job with an error naming the column.
    """
    pieces = [F.col(f"{c}_vec") for c in text_cols]
    pieces.append(F.array(*[_not_null_or_fail(c) for c in numeric_cols]))
    return F.concat(*pieces)


# Pooled vectors of at most this many distinct texts (about 0.9 kB each) are
# broadcast to the rows; beyond it the vectors are joined with shuffles.
MAX_BROADCAST_TEXTS = 100_000


def attach_text_vectors(
    df: DataFrame,
    vectors: DataFrame,
    text_cols: Sequence[str] = ("title", "subtitle"),
    dim: int = VECTOR_DIM,
    distinct_texts: int | None = None,
) -> DataFrame:
    """Join each text column's pooled vector back as ``<col>_vec``.

    ``distinct_texts`` is the number of rows of ``vectors`` when known (it
    is checked against ``MAX_BROADCAST_TEXTS``).  Broadcasting keeps the
    rows where they are; otherwise each text column costs a shuffle of the
    rows, in which adaptive execution splits a hot title.
    """
    small = distinct_texts is not None and distinct_texts <= MAX_BROADCAST_TEXTS
    table = F.broadcast(vectors) if small else vectors
    out = df
    for c in text_cols:
        v = table.select(F.col("text").alias(f"_{c}_text"), F.col("vector").alias(f"{c}_vec"))
        out = out.join(v, F.col(c) == F.col(f"_{c}_text"), "left").drop(f"_{c}_text")
        out = out.withColumn(f"{c}_vec", F.coalesce(F.col(f"{c}_vec"), zeros(dim)))
    return out


def assemble_features(
    df: DataFrame,
    text_cols: Sequence[str],
    numeric_cols: Sequence[str],
    output_col: str = "features",
) -> DataFrame:
    """Add ``output_col`` as a dense ML vector: ``<col>_vec`` arrays, then numeric columns.

    The text vector columns must already be attached (``attach_text_vectors``).
    """
    return df.withColumn(output_col, array_to_vector(feature_array(text_cols, numeric_cols)))
