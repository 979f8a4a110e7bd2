"""Jobs that use the retention model on hires: tested in time order, for an opening, and on recent hires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators import hiring as hir
from staywise.operators import text as txt
from staywise.operators.careers import CAREER_JOB_FIELDS, careers, eligible_profiles
from staywise.operators.features import IMPUTED_COLUMNS, NUMERIC_FEATURES, drop_blank_text, impute_median, select_features
from staywise.operators.logistic import LogisticModel
from staywise.operators.model import WEIGHT, class_weights, with_class_weights
from staywise.operators.quantiles import exact_medians
from staywise.operators.ranking import with_rank
from staywise.plans.features import eligible_careers, enriched_jobs
from staywise.plans.modeling import METRIC_SCHEMA, TEXT_COLUMNS, build_embedded_features, evaluate, feature_names, fit_on_train, prepare_model_input, save_model
from staywise.sources.tables import TableFolder
from staywise.workspace import materialize, scratch_path

#: Months after which it is known whether a job was kept for a year.
OUTCOME_MONTHS = 12

#: The opening that ``run_rank_candidates`` fills unless another is given.
OPENING = {"title": "Data Analyst", "subtitle": "Veltrano Systems"}

METRICS = ("n_train", "n_test", "auc", "precision", "recall", "f1", "accuracy")


def dated_job_features(snapshots: DataFrame, institutions: DataFrame) -> DataFrame:
    """Features of all jobs with a start month and with texts, written once."""
    people = careers(snapshots, (*CAREER_JOB_FIELDS, "start_date", "end_date"))
    people = eligible_profiles(people).withColumn("seen", hir.month_of(F.col("timestamp")))
    return materialize(drop_blank_text(hir.dated_features(enriched_jobs(people, institutions))), "dated-features")


def retention_backtest(rows: DataFrame, word_vectors: DataFrame, lemmas: DataFrame, learn_before: int = 2022 * 12, test_from: int = 2023 * 12) -> tuple[LogisticModel | None, DataFrame]:
    """Fit on jobs that began before one month, and test on those from a later month on.

    ``rows`` are ``dated_job_features``.  Jobs whose outcome is open are left out.  So
    are those between the two months, as their outcome was open when the test period began.
    Medians and class weights come from the training rows alone.  Without training
    rows of both classes there is no model, and the metrics are NULL.
    """
    spark = rows.sparkSession
    side = F.when(F.col("start") < learn_before, "train").when(F.col("start") >= test_from, "test")
    rows = materialize(rows.where(F.col("age") >= OUTCOME_MONTHS).withColumn("split", side).where("split is not null"), "backtest-rows")
    train = rows.where("split = 'train'")
    weights = materialize(class_weights(train), "class-weights")
    if weights.count() < 2:
        n = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
        return None, spark.createDataFrame([(n.get("train", 0), n.get("test", 0), *[None] * 9)], METRIC_SCHEMA).select(*METRICS)
    filled = with_class_weights(impute_median(rows, medians=exact_medians(train, IMPUTED_COLUMNS)), weights=weights)
    prepared = materialize(build_embedded_features(filled, word_vectors, lemmas), "backtest-input")
    model = fit_on_train(prepared, feature_names())
    return model, evaluate(spark, model, prepared).select(*METRICS)


def rank_candidates(jobs: DataFrame, word_vectors: DataFrame, lemmas: DataFrame, title: str, subtitle: str) -> tuple[LogisticModel, DataFrame]:
    """People by the probability that they would stay a year in an opening.

    ``jobs`` are job rows with education means.  The model is the one fitted on all of
    them.  The opening's texts are the same for everyone, so they add one number to
    all margins.
    """
    jobs = materialize(jobs, "candidate-jobs")
    rows = select_features(jobs)
    medians = exact_medians(rows, IMPUTED_COLUMNS)
    known = drop_blank_text(impute_median(rows, medians=medians))
    model = fit_on_train(prepare_model_input(build_embedded_features(known, word_vectors, lemmas)), feature_names())
    opening = jobs.sparkSession.createDataFrame([(title, subtitle)], "title string, subtitle string")
    terms = hir.text_terms(model, txt.text_vectors(opening, word_vectors, lemmas), TEXT_COLUMNS).collect()  # the opening's two texts
    texts = sum(r[f"{c}_term"] for r in terms for c, text in zip(TEXT_COLUMNS, (title, subtitle)) if r["text"] == text)
    people = impute_median(hir.candidates(jobs), medians=medians)
    margin = hir.numeric_term(model, NUMERIC_FEATURES) + F.lit(float(texts))
    people = people.select("id", F.col("num_past_experience").cast("int").alias("num_past_experience"), "avg_past_months", (1 / (1 + F.exp(-margin))).alias("probability"))
    people = materialize(people, "candidates")
    return model, with_rank(people, F.struct((-F.col("probability")).alias("p"), F.col("id").alias("id")))


def early_leaver_risk(rows: DataFrame, word_vectors: DataFrame, lemmas: DataFrame) -> tuple[LogisticModel, DataFrame]:
    """Each employer's recent hires by the probability that they leave within a year.

    ``rows`` are ``dated_job_features``.  The model learns from jobs whose outcome is
    known, without class weights, so that its probabilities can be read as rates.
    """
    known = rows.where(F.col("age") >= OUTCOME_MONTHS)
    filled = impute_median(rows, medians=exact_medians(known, IMPUTED_COLUMNS)).withColumn(WEIGHT, F.lit(1.0))
    learned = build_embedded_features(filled.where(F.col("age") >= OUTCOME_MONTHS), word_vectors, lemmas)
    model = fit_on_train(materialize(learned.withColumn("split", F.lit("train")), "known-outcomes"), feature_names())
    recent = filled.where(F.col("ongoing") & F.col("age").between(0, OUTCOME_MONTHS - 1))
    vectors = txt.text_vectors(recent, word_vectors, lemmas)
    scored = hir.score_by_terms(model, recent, vectors, TEXT_COLUMNS, NUMERIC_FEATURES)
    scored = materialize(scored.select("id", "pos", "company_id", F.col("age").alias("months"), (1 - F.col("probability")).alias("leave_probability")), "recent-hires")
    # Ranks over all rows, less those of the employers before: no task holds a large employer.
    unknown = F.col("company_id").isNull()
    order = F.struct(unknown.alias("unknown"), F.coalesce("company_id", F.lit(0)).alias("company"), (-F.col("leave_probability")).alias("p"), F.col("id").alias("id"), F.col("pos").alias("pos"))
    ranked = materialize(with_rank(scored, order, "place"), "ranked-hires")
    first = ranked.groupBy(F.col("company_id").alias("employer")).agg(F.min("place").alias("first"))
    joined = ranked.join(first, F.col("company_id").eqNullSafe(F.col("employer")))
    return model, joined.select("id", "pos", "company_id", "months", "leave_probability", (F.col("place") - F.col("first") + 1).alias("rank"))


def expected_leavers(recent: DataFrame) -> DataFrame:
    """Recent hires of each employer and how many of them are likely to leave early."""
    return recent.groupBy("company_id").agg(F.count("*").alias("recent_hires"), F.sum("leave_probability").alias("expected_leavers"))


def run_retention_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the model predicts jobs that began after those it learned from."""
    t = TableFolder(spark, folder)
    return retention_backtest(dated_job_features(t.profile_snapshots(), t.institutions()), t.word_vectors(), t.lemmas())[1]


def run_rank_candidates(spark: SparkSession, folder: str, title: str = OPENING["title"], subtitle: str = OPENING["subtitle"]) -> DataFrame:
    """All eligible people, ranked for an opening."""
    t = TableFolder(spark, folder)
    jobs = enriched_jobs(eligible_careers(t.profile_snapshots()), t.institutions())
    return rank_candidates(jobs, t.word_vectors(), t.lemmas(), title, subtitle)[1]


def run_early_leaver_risk(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Recent hires at risk; the model and a summary for each employer are kept in ``output_dir``."""
    t, out = TableFolder(spark, folder), output_dir or scratch_path(spark, "early-leavers")
    model, recent = early_leaver_risk(dated_job_features(t.profile_snapshots(), t.institutions()), t.word_vectors(), t.lemmas())
    save_model(spark, model, f"{out}/model")
    recent.write.parquet(f"{out}/recent_hires")
    recent = spark.read.schema(recent.schema).parquet(f"{out}/recent_hires")
    expected_leavers(recent).write.parquet(f"{out}/employers")
    return recent
