"""Small hand-built inputs with hand-computed results, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType

from staywise.functions.duration import months_in, retained_label, total_months_in, years_in
from staywise.functions.html_stats import label_values
from staywise.functions.numbers import finite_non_negative, parse_amount, parse_percent
from staywise.functions.text import tokens_of
from staywise.operators import model as mdl
from staywise.operators import text as txt
from staywise.operators.features import drop_blank_text, impute_median
from staywise.plans.features import build_feature_rows, build_job_features, model_rows
from staywise.sources.schemas import INSTITUTION_SCHEMA, PROFILE_SCHEMA


def test_duration_grammar(spark):
    cases = [
        ("Jan 2020 - Mar 2022 2 years 3 months", 2, 3, 27, 1, 1),
        ("1 year", 1, 0, 12, 1, 1),
        ("14 months", 0, 14, 14, 0, 1),
        ("1.5 years", 5, 0, 60, 1, 1),
        ("less than a year", 0, 0, 0, 0, 0),
        ("1 yr", 0, 0, 0, 0, 0),
        ("2 Years", 0, 0, 0, 0, 0),
        ("1 year", 0, 0, 0, 0, 0),
        ("1\tyear 2\nmonths", 1, 2, 14, 1, 1),
        ("", 0, 0, 0, 0, 0),
        (None, 0, 0, 0, 0, 0),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(
        "t",
        years_in(F.col("t")).alias("y"),
        months_in(F.col("t")).alias("m"),
        total_months_in(F.col("t")).alias("tm"),
        retained_label(F.col("t"), "years").alias("ly"),
        retained_label(F.col("t"), "months").alias("lm"),
    ).collect()
    assert sorted([tuple(r) for r in got], key=repr) == sorted(cases, key=repr)


def _job(title, subtitle, duration):
    return (title, subtitle, None, None, None, None, duration, duration, None)


def _school(name):
    return (name, None, None, None, None)


@pytest.fixture(scope="module")
def golden_tables(spark):
    ts = "2026-01-0{}T00:00:00"
    profiles = [
        ("p1", 3, [_job("Data Engineer", "Acme", "2 years 3 months"), _job("Analyst", "Globex", "9 months"), _job("Intern", "Initech", "1 year")], [_school("Alpha U"), _school("Beta College")], 2),
        # An older snapshot of p1 that must lose to the newer one, and an exact copy of the newer one.
        ("p1", 9, [_job("Old", "Old", "5 years")], [_school("Gamma Tech")], 1),
        ("p1", 3, [_job("Data Engineer", "Acme", "2 years 3 months"), _job("Analyst", "Globex", "9 months"), _job("Intern", "Initech", "1 year")], [_school("Alpha U"), _school("Beta College")], 2),
        ("p2", None, [_job("Analyst", "Acme", None), _job("  ", "Globex", "14 months")], [_school("Unknown School")], 1),
        ("p3", 1, [_job("Data Engineer", "Globex", "1 year 1 month")], [_school("Alpha U"), _school("Gamma Tech")], 1),
        ("p4", 0, None, [_school("Alpha U")], 1),
        ("p5", 0, [], [_school("Alpha U")], 1),
        ("p6", 0, [_job("Analyst", "Acme", "1 year")], None, 1),
        ("p7", 0, [_job("Analyst", "Acme", "1 year")], [], 1),
    ]
    rows = [
        (pid, None, None, None, None, None, None, rec, exp, edu, None) for pid, rec, exp, edu, _ in profiles
    ]
    stamps = [ts.format(d) for *_, d in profiles]
    text_stamp_schema = StructType(PROFILE_SCHEMA.fields[:-1] + [StructField("timestamp", StringType())])
    df = spark.createDataFrame([r[:-1] + (s,) for r, s in zip(rows, stamps)], text_stamp_schema)
    df = df.withColumn("timestamp", F.to_timestamp("timestamp"))
    institutions = spark.createDataFrame(
        [("Alpha U", 20000.0, 0.9, 0.2), ("Beta College", 10000.0, 0.7, 0.6), ("Gamma Tech", None, 0.5, None)], INSTITUTION_SCHEMA
    )
    return df, institutions


def test_profiles_to_features_before_imputation(golden_tables):
    profiles, institutions = golden_tables
    got = {
        (r.id, r.pos): (r.retained, r.mean_acceptance_rate, r.mean_graduation_rate, r.mean_avg_cost_after_aid, r.avg_past_months, r.recommendations_count, r.num_education, r.num_past_experience)
        for r in build_feature_rows(profiles, institutions).collect()
    }
    want = {
        ("p1", 0): (1, 0.4, 0.8, 15000.0, None, 3, 2, 0),
        ("p1", 1): (0, 0.4, 0.8, 15000.0, 27.0, 3, 2, 1),
        ("p1", 2): (1, 0.4, 0.8, 15000.0, 18.0, 3, 2, 2),
        ("p2", 0): (0, None, None, None, None, 0, 1, 0),
        ("p2", 1): (0, None, None, None, 0.0, 0, 1, 1),
        ("p3", 0): (1, 0.2, 0.7, 20000.0, None, 1, 2, 0),
    }
    assert set(got) == set(want)
    for k, w in want.items():
        for a, b in zip(got[k], w):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (k, got[k], w)


def test_medians_fill_and_class_weights(golden_tables):
    profiles, institutions = golden_tables
    features = build_job_features(profiles, institutions)
    p2 = {r.pos: r for r in features.where("id = 'p2'").collect()}
    assert p2[0].mean_acceptance_rate == pytest.approx(0.4)
    assert p2[0].mean_graduation_rate == pytest.approx(0.8)
    assert p2[0].mean_avg_cost_after_aid == pytest.approx(15000.0)
    assert p2[0].avg_past_months == pytest.approx(18.0)
    p1 = {r.pos: r for r in features.where("id = 'p1'").collect()}
    assert p1[0].avg_past_months == pytest.approx(18.0)
    rows = model_rows(features)
    assert rows.count() == 5
    weights = {r.retained: (r.rows, r.weight) for r in mdl.class_weights(rows).collect()}
    assert weights[1][0] == 3 and weights[1][1] == pytest.approx(5 / 6)
    assert weights[0][0] == 2 and weights[0][1] == pytest.approx(5 / 4)


def test_num_past_experience_median_averages_middle_pair(golden_tables):
    profiles, institutions = golden_tables
    rows = build_feature_rows(profiles, institutions)
    filled = impute_median(rows.withColumn("num_past_experience", F.when(F.col("pos") > 100, 1)))
    assert filled.where(F.col("num_past_experience").isNotNull()).count() == 0
    from staywise.operators.features import column_medians

    med = column_medians(rows).first()
    assert med["median_num_past_experience"] == pytest.approx(0.5)
    assert med["median_num_education"] == pytest.approx(2.0)
    assert med["median_avg_past_months"] == pytest.approx(18.0)


def test_page_values():
    assert label_values("<div><b>Graduation rate</b><span>87%</span></div>")["graduation_text"] == "87%"
    assert label_values("<div><b>GRADUATION RATE</b><span>87%</span></div>")["graduation_text"] is None
    assert label_values("<!-- <b>Graduation rate</b><span>87%</span> -->")["graduation_text"] is None
    assert label_values("<script>var s='Graduation rate';</script><p>x</p>")["graduation_text"] is None
    nested = "<tr><td>Avg cost after aid (2024)</td><td> <span><b>$12.5K</b></span> </td></tr>"
    assert label_values(nested)["cost_text"] == "$12.5K"
    assert label_values("<div><span>Acceptance rate</span></div>")["acceptance_text"] is None
    assert label_values("<p><span>Acceptance rate</span>skip<span> 4.5 &#37; </span></p>")["acceptance_text"] == "4.5 %"
    assert label_values(None) == {"cost_text": None, "graduation_text": None, "acceptance_text": None}


def test_amounts_and_percents(spark):
    amounts = [("$18K", 18000.0), ("$9,500", 9500.0), ("$12.5K", 12500.0), ("$1.2M", 1.2), ("USD 9500", 9500.0), ("––", None), ("N/A", None), ("1.2.3", None), (None, None)]
    df = spark.createDataFrame(amounts, "t string, want double")
    for r in df.select("want", parse_amount(F.col("t")).alias("got")).collect():
        assert r.got == pytest.approx(r.want) if r.want is not None else r.got is None
    percents = [("87%", 0.87), ("4.5%", 0.045), ("45", 0.04), ("45 %", 0.45), ("45\u00a0%", 0.45), ("––", None), ("<1%", None), ("5d%", None), ("", None), ("N/A", None), (None, None)]
    df = spark.createDataFrame(percents, "t string, want double")
    for r in df.select("t", "want", parse_percent(F.col("t")).alias("got")).collect():
        assert (r.got == pytest.approx(r.want)) if r.want is not None else r.got is None, tuple(r)


def test_tokenizer(spark):
    cases = [
        ("Sr. Data Analyst", ["sr", ".", "data", "analyst"]),
        ("Veltrano Systems · Full-time", ["veltrano", "systems", "·", "full", "-", "time"]),
        ("Data Analyst\t🚀", ["data", "analyst", "🚀"]),
        ("   ", []),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = {r.t: r.toks for r in df.select("t", tokens_of(F.col("t")).alias("toks")).collect()}
    for t, want in cases:
        assert got[t] == want


def test_blank_text_filter(spark):
    rows = [("a", "\t", "x"), ("b", " ", "x"), ("c", "  ", "x"), ("d", "", "x"), ("e", None, "x"), ("f", " ok ", " y")]
    df = spark.createDataFrame(rows, "id string, title string, subtitle string")
    assert sorted(r.id for r in drop_blank_text(df).collect()) == ["a", "b", "f"]


def test_sanitize_keeps_any_finite_non_negative(spark):
    df = spark.createDataFrame([(0.0001,), (10000000.0,), (0.0,), (-1.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    got = [r.v for r in df.select(finite_non_negative(F.col("x")).alias("v")).collect()]
    assert got == [0.0001, 10000000.0, 0.0, None, None, None, None]


def test_impute_fills_nan_and_keeps_all_null_column(spark):
    # NaN is a non-NULL value and sorts last, so the median of 1, NaN, 3, 5 is (3 + 5) / 2.
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (3.0, None), (5.0, None), (None, None)], "a double, b double")
    out = impute_median(df, ["a", "b"]).collect()
    assert [r.a for r in out] == [1.0, 4.0, 3.0, 5.0, 4.0]
    assert all(r.b is None for r in out)


def test_mean_pool_zero_and_skip(spark):
    vectors = spark.createDataFrame([("data", [1.0, 0.0]), ("engineer", [0.0, 1.0])], StructType([StructField("word", StringType()), StructField("vector", ArrayType(FloatType()))]))
    lemmas = spark.createDataFrame([("engineers", "engineer")], "form string, lemma string")
    rows = spark.createDataFrame([("Data Engineers", None), ("data data engineer", "data wizard"), ("wizard", "")], "title string, subtitle string")
    zero = {r.text: r.vector for r in txt.text_vectors(rows, vectors, lemmas, dim=2, oov="zero").collect()}
    skip = {r.text: r.vector for r in txt.text_vectors(rows, vectors, lemmas, dim=2, oov="skip").collect()}
    assert zero["Data Engineers"] == pytest.approx([0.5, 0.5]) and skip["Data Engineers"] == pytest.approx([0.5, 0.5])
    assert zero["data data engineer"] == pytest.approx([2 / 3, 1 / 3])
    assert zero["data wizard"] == pytest.approx([0.5, 0.0]) and skip["data wizard"] == pytest.approx([1.0, 0.0])
    assert zero["wizard"] == [0.0, 0.0] and skip["wizard"] == [0.0, 0.0]
    assert zero[""] == [0.0, 0.0]
    assert None not in zero


def test_prior_jobs_both_orders(spark):
    from staywise.operators.careers import prior_jobs

    jobs = [("a", None, None, "1 year", "1 year"), ("b", None, None, None, None), ("c", None, None, "2 years", "2 years")]
    schema = "id string, jobs array<struct<title:string,subtitle:string,company_id:bigint,duration:string,duration_short:string>>"
    df = spark.createDataFrame([("p", jobs)], schema)
    fwd = {r.pos: r.prior_durations for r in prior_jobs(df).collect()}
    rev = {r.pos: r.prior_durations for r in prior_jobs(df, "reversed").collect()}
    assert fwd == {0: [], 1: ["1 year"], 2: ["1 year", None]}
    assert rev == {0: [None, "2 years"], 1: ["2 years"], 2: []}


def test_lookup_skip_drops_unknown_words(spark):
    vectors = spark.createDataFrame([("data", [1.0, 0.0])], StructType([StructField("word", StringType()), StructField("vector", ArrayType(FloatType()))]))
    rows = spark.createDataFrame([("t", 0, "data"), ("t", 1, "wizard")], "text string, token_index int, lemma string")
    assert txt.lookup_vectors(rows, vectors, dim=2).count() == 2
    assert [r.lemma for r in txt.lookup_vectors(rows, vectors, dim=2, oov="skip").collect()] == ["data"]


def test_constant_columns_have_no_correlation(spark):
    from staywise.operators.reports import correlation_matrix

    rows = [(0.031, 0.053, float(i % 3)) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(7)
    got = {(r.a, r.b): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert {k for k, v in got.items() if v is not None} == {("c", "c")}
    assert abs(got["c", "c"] - 1) < 1e-9


def test_profiles_without_id_are_quarantined(spark, sf0001, tmp_path):
    from staywise.plans.features import run_read_profiles
    from staywise.sources.tables import TableFolder

    real = spark.read.parquet(TableFolder(spark, sf0001).path("profiles"))
    odd = real.limit(2).selectExpr("cast(null as string) as id", "* except (id)")  # made up for the test
    real.unionByName(odd).write.parquet(str(tmp_path / "profiles.parquet"))
    kept = run_read_profiles(spark, str(tmp_path), str(tmp_path / "rejected"))
    assert kept.count() == real.select("id").distinct().count()
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 2
