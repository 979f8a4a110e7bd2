"""Streams over profile snapshots against the same figures computed from the whole table."""

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staywise.operators import careers as car
from staywise.plans.features import eligible_careers, run_job_features
from staywise.sources.schemas import PROFILE_SCHEMA
from staywise.sources.tables import TableFolder
from staywise.streaming import employer_retention_stream as employers
from staywise.streaming import job_features_stream as features
from staywise.streaming.commits import committed

def canon(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def employer_figures(tables):
    jobs = car.job_rows(eligible_careers(tables.profile_snapshots()))
    rows = jobs.select("id", "pos", F.col("job.company_id").alias("company_id")).join(car.label_retention(jobs), ["id", "pos"]).where("company_id is not null")
    sums = rows.groupBy("company_id").agg(F.countDistinct("id").alias("people"), F.count("*").alias("jobs"), F.sum("retained").alias("retained_jobs"))
    named = sums.join(tables.companies().select("company_id", "name"), "company_id", "left")
    return named.select("company_id", "name", "people", "jobs", "retained_jobs", F.expr("retained_jobs / jobs").alias("share"))


@pytest.fixture(scope="module")
def arrivals(spark, root):
    """Snapshots marked by whether they are among the later half, and a place to let them arrive at."""
    folder = os.path.join(root, "odd")
    source = os.path.join(tempfile.mkdtemp(prefix="staywise-arrivals-", dir="/tmp"), "profiles.parquet")
    profiles = spark.read.parquet(os.path.join(folder, "profiles.parquet"))
    order = profiles.withColumn("late", F.percentile_approx("timestamp", 0.5).over(Window.partitionBy(F.lit(1))) < F.col("timestamp"))
    return folder, source, order


def test_both_streams_survive_restarts_in_any_order(spark, arrivals):
    folder, source, order = arrivals
    tables, work = TableFolder(spark, folder), os.path.dirname(source)

    def run(files=None):
        for module, start in ((employers, employers.start_employer_retention_stream), (features, features.start_job_features_stream)):
            out = os.path.join(work, module.__name__.rpartition(".")[2])
            given = [tables.institutions()] if module is features else []
            start(spark, source, *given, f"{out}/table", f"{out}/checkpoint", files).awaitTermination()

    order.where("late").drop("late").repartition(2).write.parquet(source)
    run()
    order.where("not late").drop("late").repartition(3).write.mode("append").parquet(source)
    run(files=2)
    run()  # nothing new
    found = employers.read_current(spark, f"{work}/employer_retention_stream/table", tables.companies())
    assert canon(found) == canon(employer_figures(tables))
    current = features.read_current(spark, f"{work}/job_features_stream/table")
    assert canon(current.drop("snapshot_at")) == canon(run_job_features(spark, folder))


def test_a_later_snapshot_replaces_and_untouched_buckets_stay(spark, arrivals):
    """One made-up person loses their jobs: their employers and features go, others stay."""
    _, source, order = arrivals
    tables, work = TableFolder(spark, arrivals[0]), tempfile.mkdtemp(prefix="staywise-one-", dir="/tmp")
    few = order.drop("late").where("size(experience) > 0 and size(education) > 0 and timestamp is not null").orderBy("id").limit(12)
    path, out = os.path.join(work, "profiles"), os.path.join(work, "features")
    few.write.parquet(path)

    def run():
        employers.start_employer_retention_stream(spark, path, f"{work}/employers", f"{work}/c1").awaitTermination()
        features.start_job_features_stream(spark, path, tables.institutions(), out, f"{work}/c2").awaitTermination()

    run()
    first = few.select("id").first()[0]
    gone = few.where(F.col("id") == first).limit(1).withColumn("timestamp", F.expr("timestamp + interval 900 days")).withColumn("experience", F.expr("filter(experience, x -> false)"))
    gone.write.mode("append").parquet(path)
    run()
    assert first not in {r.id for r in features.read_current(spark, out).collect()}
    last = committed(spark, out)[-1]
    assert spark.read.parquet(f"{out}/{last['folder']}/buckets").count() == 1
    people = few.where(F.col("id") != first).select("id", F.explode("experience.company_id").alias("company_id")).where("company_id is not null")
    want = {r.company_id: r.n for r in people.groupBy("company_id").agg(F.countDistinct("id").alias("n")).collect()}
    assert {r.company_id: r.people for r in employers.read_current(spark, f"{work}/employers", tables.companies()).collect()} == want


def test_employer_state_needs_no_python_for_each_person(spark, tmp_path):
    """One person made up for the test."""
    profiles = f"{tmp_path}/profiles"
    row = spark.createDataFrame([("a",)], "id string").withColumn("timestamp", F.current_timestamp())
    row.select(*[(F.col(f.name) if f.name in row.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in PROFILE_SCHEMA]).write.parquet(profiles)
    query = employers.start_employer_retention_stream(spark, profiles, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        query.explain()
    assert "StateStoreSave" in plan.getvalue() and "Pandas" not in plan.getvalue()
