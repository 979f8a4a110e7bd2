"""Text-feature, model-fitting and evaluation jobs.

The flow is: feature table -> model rows (title and employer present) ->
pooled word vectors joined back -> 207-wide feature vector -> class
weights over all model rows -> deterministic hash split -> weighted,
unregularised logistic regression (distributed Newton steps, see
``operators.logistic``) -> held-out metrics.

Model rows are written to the shared folder once before fitting: the fit
makes several passes over the training rows, and a lost executor should
re-read that copy, not re-run the snapshot shuffle and the text joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from staywise.operators import metrics as met
from staywise.operators import model as mdl
from staywise.operators import text as txt
from staywise.operators.intervals import coefficient_intervals, metric_intervals
from staywise.operators.logistic import LogisticModel, fit_weighted_logistic, score_logistic
from staywise.operators.features import FEATURE_COLUMNS, NUMERIC_FEATURES
from staywise.plans.features import SPLIT_SEED, TRAIN_RATIO, build_job_features, feature_rows, job_features_from_folder, model_rows, write_feature_table
from staywise.sources.tables import TableFolder
from staywise.workspace import materialize, scratch_path

TEXT_COLUMNS = ("title", "subtitle")

#: Text and numeric columns of the models that ``compare_feature_sets`` fits.
FEATURE_SETS = {
    "numeric": ((), NUMERIC_FEATURES),
    "title": (("title",), ()),
    "subtitle": (("subtitle",), ()),
    "text": (TEXT_COLUMNS, ()),
    "all": (TEXT_COLUMNS, NUMERIC_FEATURES),
}

METRIC_SCHEMA = StructType(
    [
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("auc", DoubleType()),
        StructField("precision", DoubleType()),
        StructField("recall", DoubleType()),
        StructField("f1", DoubleType()),
        StructField("accuracy", DoubleType()),
        StructField("tp", LongType()),
        StructField("fn", LongType()),
        StructField("fp", LongType()),
        StructField("tn", LongType()),
    ]
)


def feature_names(text_cols: Sequence[str] = TEXT_COLUMNS, numeric_cols: Sequence[str] = NUMERIC_FEATURES, dim: int = txt.VECTOR_DIM) -> list[str]:
    """Names of the assembled vector's entries, in order."""
    names = [f"{c}_{i}" for c in text_cols for i in range(1, dim + 1)]
    return names + list(numeric_cols)


# ---------------------------------------------------------------- builders


def build_embedded_features(
    rows: DataFrame,
    word_vectors: DataFrame,
    lemmas: DataFrame | None,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    dim: int = txt.VECTOR_DIM,
    oov: str = "zero",
    output_col: str = "features",
) -> DataFrame:
    """Add ``output_col``: text vectors then numeric columns, as a double array.

    Blank texts should be filtered first (see ``model_rows``); embedding is
    cheap per distinct text, and filtering first keeps unused texts out.
    """
    # Count at most limit + 1 texts a column; those with few texts share what may be broadcast.
    texts = {c: txt.text_documents(rows, (c,)).limit(txt.MAX_BROADCAST_TEXTS + 1).count() for c in text_cols}
    small, total = [], 0
    for c in sorted(texts, key=texts.__getitem__):
        if total + texts[c] <= txt.MAX_BROADCAST_TEXTS:
            small.append(c)
            total += texts[c]
    # Columns with many texts go first: their joins shuffle the rows, which are narrow until a vector is attached.
    joined = rows
    for c in (c for c in text_cols if c not in small):
        joined = txt.attach_text_vectors(joined, txt.text_vectors(rows, word_vectors, lemmas, (c,), dim, oov), (c,), dim)
    if small:
        joined = txt.attach_text_vectors(joined, txt.text_vectors(rows, word_vectors, lemmas, small, dim, oov), small, dim, distinct_texts=total)
    out = joined.withColumn(output_col, txt.feature_array(text_cols, numeric_cols))
    return out.drop(*[f"{c}_vec" for c in text_cols])


def numeric_features(rows: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES, output_col: str = "features") -> DataFrame:
    """Add ``output_col`` from the numeric columns only (a baseline without text)."""
    return rows.withColumn(output_col, txt.feature_array((), numeric_cols))


def prepare_model_input(rows: DataFrame, features_col: str = "features", seed: int = SPLIT_SEED, train_ratio: float = TRAIN_RATIO) -> DataFrame:
    """Class weights over all rows and the hash split, written once.

    The iterative fit and the evaluation then read one stable copy.
    """
    weighted = mdl.with_class_weights(rows)
    marked = mdl.with_split(weighted, seed, train_ratio, ("id", "pos"))
    return materialize(marked.withColumnRenamed(features_col, "features") if features_col != "features" else marked, "model_input")


def fit_on_train(prepared: DataFrame, names: Sequence[str] | None = None) -> LogisticModel:
    return fit_weighted_logistic(prepared.where(F.col("split") == "train"), "features", "retained", mdl.WEIGHT, names)


def score_rows(model: LogisticModel, rows: DataFrame) -> DataFrame:
    return score_logistic(model, rows, "features")


def evaluate(spark: SparkSession, model: LogisticModel, prepared: DataFrame) -> DataFrame:
    """Held-out metrics as one row (``METRIC_SCHEMA``).

    One aggregate over the scored rows gives the training-row count and
    the test confusion counts; the exact AUC is computed by MLlib's
    distributed evaluator over the test rows.
    """
    scored = score_rows(model, prepared)
    test = F.col("split") == "test"
    y = F.col("retained") == 1
    p = F.col("prediction") == 1
    counts = scored.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(test & y & p).alias("tp"),
        F.count_if(test & y & ~p).alias("fn"),
        F.count_if(test & ~y & p).alias("fp"),
        F.count_if(test & ~y & ~p).alias("tn"),
    ).first()
    n_train = int(counts["n_train"])
    tp, fn, fp, tn = (int(counts[k]) for k in ("tp", "fn", "fp", "tn"))
    auc = met.roc_auc(scored.where(test), "probability", num_bins=0, counts=(tp + fn, fp + tn))
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    n_test = tp + fn + fp + tn
    acc = (tp + tn) / n_test if n_test else None
    row = (n_train, n_test, auc, precision, recall, f1, acc, tp, fn, fp, tn)
    return spark.createDataFrame([row], METRIC_SCHEMA)


def build_train_and_evaluate(spark: SparkSession, rows: DataFrame, features_col: str = "features", names: Sequence[str] | None = None):
    """``(model, metrics, prepared)`` for rows that carry a feature array.

    ``names`` are those of its entries, as ``feature_names`` gives them for the
    columns that the array was built from; by default those of all columns.
    """
    prepared = prepare_model_input(rows, features_col)
    model = fit_on_train(prepared, names or feature_names())
    return model, evaluate(spark, model, prepared), prepared


def compare_feature_sets(spark: SparkSession, rows: DataFrame, sets: Mapping[str, tuple] = FEATURE_SETS, output_dir: str | None = None) -> DataFrame:
    """Training loss and held-out metrics of a model for each choice of columns.

    ``rows`` carry the feature array of all columns; ``sets`` gives the text and the
    numeric columns of each model.  All models share one split and the class weights,
    and each is saved in ``output_dir`` with the names of its features.
    """
    prepared = prepare_model_input(rows)
    out = output_dir or scratch_path(spark, "feature_sets")
    place = {name: i for i, name in enumerate(feature_names())}
    found = []
    for label, (text_cols, numeric_cols) in sets.items():
        names = feature_names(text_cols, numeric_cols)
        chosen = prepared.withColumn("features", F.array(*[F.col("features")[place[n]] for n in names]))
        model = fit_on_train(chosen, names)
        save_model(spark, model, f"{out}/{label}")
        m = evaluate(spark, model, chosen).first()
        found.append((label, len(names), m["n_train"], m["n_test"], model.loss, m["auc"], m["f1"], m["accuracy"]))
    return spark.createDataFrame(found, "feature_set string, width int, n_train long, n_test long, weighted_log_loss double, auc double, f1 double, accuracy double")


def retention_pipeline(
    spark: SparkSession,
    snapshots: DataFrame,
    institutions: DataFrame,
    word_vectors: DataFrame,
    lemmas: DataFrame | None = None,
):
    """The whole flow over DataFrames: ``(model, metrics)``.

    Features with medians over all job rows, then the blank-text filter,
    text vectors, class weights over the remaining rows, the hash split,
    the fit and the held-out metrics.
    """
    features = build_job_features(snapshots, institutions)
    embedded = build_embedded_features(model_rows(features), word_vectors, lemmas)
    model, metrics, _ = build_train_and_evaluate(spark, embedded)
    return model, metrics


def save_model(spark: SparkSession, model: LogisticModel, path: str) -> str:
    model.save(spark, path)
    return path


# ------------------------------------------------------------------ inputs


def _embedded(spark: SparkSession, folder: str, oov: str = "zero") -> DataFrame:
    tables = TableFolder(spark, folder)
    rows = model_rows(job_features_from_folder(spark, folder))
    return build_embedded_features(rows, tables.word_vectors(), tables.lemmas(), oov=oov)


def _numeric(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_features(model_rows(job_features_from_folder(spark, folder)))


def _text_parts(spark: SparkSession, folder: str):
    tables = TableFolder(spark, folder)
    rows = model_rows(feature_rows(spark, folder))
    docs = txt.text_documents(rows, TEXT_COLUMNS)
    return tables, docs


# -------------------------------------------------------------- text jobs


def run_text_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _text_parts(spark, folder)[1]


def run_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return txt.tokenize(_text_parts(spark, folder)[1])


def run_lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    tables, docs = _text_parts(spark, folder)
    return txt.lemmatize(txt.tokenize(docs), tables.lemmas())


def run_lookup_vectors(spark: SparkSession, folder: str) -> DataFrame:
    tables, docs = _text_parts(spark, folder)
    return txt.lookup_vectors(txt.lemmatize(txt.tokenize(docs), tables.lemmas()), tables.word_vectors())


def _pooled(spark: SparkSession, folder: str, oov: str) -> DataFrame:
    tables, docs = _text_parts(spark, folder)
    vectors = txt.lookup_vectors(txt.lemmatize(txt.tokenize(docs), tables.lemmas()), tables.word_vectors())
    return txt.mean_pool(docs, vectors, oov=oov)


def run_mean_pool(spark: SparkSession, folder: str) -> DataFrame:
    return _pooled(spark, folder, "zero")


def run_mean_pool_skip(spark: SparkSession, folder: str) -> DataFrame:
    return _pooled(spark, folder, "skip")


def run_to_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return txt.to_vectors(_pooled(spark, folder, "zero"))


def run_embed_features(spark: SparkSession, folder: str) -> DataFrame:
    return _embedded(spark, folder).select(*FEATURE_COLUMNS, "features")


def run_assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return _embedded(spark, folder).select("id", "pos", array_to_vector("features").alias("features"))


# ------------------------------------------------------------- model jobs


def run_train_and_evaluate(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit on the 207-wide vectors and report held-out metrics; the model is saved."""
    model, metrics, _ = build_train_and_evaluate(spark, _embedded(spark, folder))
    save_model(spark, model, model_path or scratch_path(spark, "retention_model"))
    return metrics


def run_fit_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Training rows and the weighted log-loss at the fitted model."""
    prepared = prepare_model_input(_embedded(spark, folder))
    model = fit_on_train(prepared, feature_names())
    save_model(spark, model, model_path or scratch_path(spark, "retention_model"))
    train = prepared.where(F.col("split") == "train")
    loss = mdl.weighted_log_loss(score_rows(model, train)).first()
    schema = StructType([StructField("n_train", LongType()), StructField("weighted_log_loss", DoubleType())])
    return spark.createDataFrame([(int(loss["n"]), float(loss["weighted_log_loss"]))], schema)


def run_score_jobs(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Score every model row with the model fitted on the training side; written by (id, pos)."""
    prepared = prepare_model_input(_embedded(spark, folder))
    model = fit_on_train(prepared, feature_names())
    scored = score_rows(model, prepared).select("id", "pos", "split", "probability", "prediction")
    path = output_path or scratch_path(spark, "job_scores")
    scored.sortWithinPartitions("id", "pos").write.parquet(path)
    return spark.read.schema(scored.schema).parquet(path)


def run_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability of the fitted model's held-out probabilities, in ten bins."""
    prepared = prepare_model_input(_embedded(spark, folder))
    model = fit_on_train(prepared, feature_names())
    test = score_rows(model, prepared.where(F.col("split") == "test"))
    return met.calibration_table(test, "probability", "retained", 10)


def _numeric_model(spark: SparkSession, folder: str):
    prepared = prepare_model_input(_numeric(spark, folder))
    return prepared, fit_on_train(prepared, list(NUMERIC_FEATURES))


def run_numeric_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    prepared, model = _numeric_model(spark, folder)
    return evaluate(spark, model, prepared).select("n_train", "n_test", "auc", "precision", "recall", "f1", "accuracy")


def run_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    _, model = _numeric_model(spark, folder)
    return mdl.coefficients(spark, model, list(NUMERIC_FEATURES))


def run_coefficient_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric model's coefficients with their margins of error."""
    prepared, model = _numeric_model(spark, folder)
    return coefficient_intervals(model, prepared.where(F.col("split") == "train"), "features", "retained", mdl.WEIGHT)


def run_metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The full model's held-out metrics, and how far they could differ by chance."""
    model, metrics, prepared = build_train_and_evaluate(spark, _embedded(spark, folder))
    found = metrics.select("auc", "precision", "recall", "f1", "accuracy").first().asDict()
    test = score_rows(model, prepared.where(F.col("split") == "test")).select("id", "retained", "probability")
    return metric_intervals(materialize(test, "scored-test"), found)


def run_text_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Every coefficient of the full text model, the intercept first."""
    model = fit_on_train(prepare_model_input(_embedded(spark, folder)), feature_names())
    return mdl.positioned_coefficients(spark, model)


def run_compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """What titles, employers and numeric features each add to the model."""
    return compare_feature_sets(spark, _embedded(spark, folder))


def run_rank_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.rank_coefficients(run_coefficients(spark, folder))


def run_score(spark: SparkSession, folder: str) -> DataFrame:
    prepared, model = _numeric_model(spark, folder)
    test = prepared.where(F.col("split") == "test")
    return score_rows(model, test).select("id", "pos", "margin", "probability", "prediction")


def run_retention_end_to_end(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The whole flow from raw tables to held-out metrics.

    Writes the feature table, the fitted model and the metrics row under
    ``output_dir`` (a fresh folder under the shared checkpoint folder by
    default) and returns the metrics as written.
    """
    tables = TableFolder(spark, folder)
    out = output_dir or scratch_path(spark, "retention_run")
    features = build_job_features(tables.profile_snapshots(), tables.institutions())
    write_feature_table(features, f"{out}/features")
    written = spark.read.schema(features.schema).parquet(f"{out}/features")
    embedded = build_embedded_features(model_rows(written), tables.word_vectors(), tables.lemmas())
    model, metrics, _ = build_train_and_evaluate(spark, embedded)
    save_model(spark, model, f"{out}/model")
    metrics.write.parquet(f"{out}/metrics")
    return spark.read.schema(metrics.schema).parquet(f"{out}/metrics")
