"""Class weighting, deterministic splits, the weighted logistic model and its reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from staywise.functions.hashing import is_train
from staywise.operators.features import LABEL

WEIGHT = "class_weight"


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``label, rows, weight`` with weight = total / (2 * rows of the class)."""
    counts = df.groupBy(F.col(label).cast("int").alias(label)).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: the global window covers a handful of rows.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select(label, "rows", (total / (2.0 * F.col("rows"))).cast("double").alias("weight"))


def with_class_weights(df: DataFrame, label: str = LABEL, weights: DataFrame | None = None, weight_col: str = WEIGHT) -> DataFrame:
    """Add each row's class weight (a join to the per-class table, at most a few rows)."""
    weights = class_weights(df, label) if weights is None else weights
    table = F.broadcast(weights.select(F.col(label).cast("int").alias("_w_label"), F.col("weight").alias(weight_col)))
    return df.join(table, F.col(label).cast("int") == F.col("_w_label"), "left").drop("_w_label")


def with_split(
    df: DataFrame, seed: int = 42, train_ratio: float = 0.8, keys: Sequence[str] = ("id", "pos"), split_col: str = "split"
) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a hash of ``keys``.

    ``keys=('id', 'pos')`` splits rows; ``keys=('id',)`` keeps all jobs of a
    person on one side.  The result does not depend on partitioning.
    """
    train = is_train(seed, train_ratio, *[F.col(k) for k in keys])
    return df.withColumn(split_col, F.when(train, F.lit("train")).otherwise(F.lit("test")))


def split_train_test(df: DataFrame, seed: int = 42, train_ratio: float = 0.8, keys: Sequence[str] | None = ("id", "pos")):
    """``(train, test)`` by the deterministic hash split of ``keys``.

    ``keys=None`` uses Spark's ``randomSplit`` instead, an unstratified row
    sample whose sides can change with the partitioning of ``df``.
    """
    if keys is None:
        train, test = df.randomSplit([train_ratio, 1.0 - train_ratio], seed=seed)
        return train, test
    marked = with_split(df, seed, train_ratio, keys, "_split")
    return marked.where(F.col("_split") == "train").drop("_split"), marked.where(F.col("_split") == "test").drop("_split")


def fit_classifier(
    train: DataFrame,
    features_col: str = "features",
    label: str = LABEL,
    weight_col: str | None = WEIGHT,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> LogisticRegressionModel:
    """Weighted binary logistic regression with intercept and no regularisation (MLlib L-BFGS).

    Suited to very wide or sparse inputs.  For dense inputs of up to a few
    hundred columns ``operators.logistic.fit_weighted_logistic`` reaches
    the minimum of the weighted log-loss more exactly and in fewer passes.
    """
    params = dict(
        featuresCol=features_col,
        labelCol="_label",
        regParam=0.0,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
        standardization=True,
        family="binomial",
    )
    if weight_col is not None:
        params["weightCol"] = weight_col
    lr = LogisticRegression(**params)
    return lr.fit(train.withColumn("_label", F.col(label).cast("double")))


def score(model: LogisticRegressionModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``margin``, ``probability`` (of label 1) and ``prediction``."""
    scored = model.transform(df)
    out = scored.withColumn("margin", vector_to_array("rawPrediction")[1]).withColumn(
        "probability_1", vector_to_array("probability")[1]
    )
    out = out.drop("rawPrediction", "probability", "prediction")
    out = out.withColumnRenamed("probability_1", "probability")
    return out.withColumn("prediction", F.when(F.col("probability") > threshold, 1.0).otherwise(0.0))


def weighted_log_loss(scored: DataFrame, label: str = LABEL, weight_col: str = WEIGHT) -> DataFrame:
    """``n, weighted_log_loss`` of scored rows, computed stably from the margin."""
    m = F.col("margin")

    def softplus(z):
        return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))

    y = F.col(label).cast("double")
    w = F.col(weight_col).cast("double")
    nll = y * softplus(-m) + (1.0 - y) * softplus(m)
    return scored.agg(F.count(F.lit(1)).alias("n"), (F.sum(w * nll) / F.sum(w)).alias("weighted_log_loss"))


def coefficients(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """``feature, coefficient`` per input, plus the ``intercept`` row."""
    coefs = model.coefficients
    values = [float(v) for v in (coefs.toArray() if hasattr(coefs, "toArray") else coefs)]
    if len(values) != len(names):
        raise ValueError(f"model has {len(values)} coefficients but {len(names)} names were given")
    rows = [(n, float(v)) for n, v in zip(names, values)] + [("intercept", float(model.intercept))]
    schema = StructType([StructField("feature", StringType()), StructField("coefficient", DoubleType())])
    return spark.createDataFrame(rows, schema)


def positioned_coefficients(spark: SparkSession, model) -> DataFrame:
    """``position, feature, coefficient`` by the model's own names; the intercept has position 0."""
    named = zip(["intercept", *model.names], [model.intercept, *model.coefficients], strict=True)
    return spark.createDataFrame([(i, name, float(value)) for i, (name, value) in enumerate(named)], "position int, feature string, coefficient double")


def rank_coefficients(coefs: DataFrame) -> DataFrame:
    """Features (not the intercept) by absolute coefficient, with sign and rank."""
    rows = coefs.where(F.col("feature") != "intercept").select(
        "feature", "coefficient", F.abs("coefficient").alias("abs_coefficient"), F.signum("coefficient").cast("int").alias("sign")
    )
    # One row per model input: the ranking window covers the coefficient list only.
    rank = F.row_number().over(Window.orderBy(F.desc("abs_coefficient"), F.asc("feature")))
    return rows.select(rank.cast("int").alias("rank"), "feature", "coefficient", "abs_coefficient", "sign")
