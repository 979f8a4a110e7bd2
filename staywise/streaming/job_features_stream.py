"""Keep the feature table current while profile snapshots arrive.

The table holds one row per person with the features of their jobs, dealt into
``BUCKETS`` by a hash of the id.  A micro-batch looks up the people in it, builds the
features of those with a newer snapshot, and writes the buckets they are in anew; the
other buckets stay as they are.  Medians are filled in when the table is read, over all
current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywise.operators.features import FEATURE_COLUMNS, impute_median
from staywise.plans.features import build_feature_rows
from staywise.sources.schemas import PROFILE_SCHEMA
from staywise.sources.tables import TableFolder, streamed_path
from staywise.streaming.commits import committed, once
from staywise.workspace import materialize, scratch_path

#: Parts of the table that are rewritten on their own.
BUCKETS = 64

#: Features of a job before imputation.
JOB = {
    "pos": "int", "retained": "int", "title": "string", "subtitle": "string", "mean_acceptance_rate": "double", "mean_graduation_rate": "double",
    "mean_avg_cost_after_aid": "double", "avg_past_months": "double", "recommendations_count": "bigint", "num_education": "int", "num_past_experience": "int",
}
PEOPLE = f"id string, snapshot_at timestamp, jobs array<struct<{', '.join(f'{name}: {kind}' for name, kind in JOB.items())}>>"


def stored(spark: SparkSession, output: str, commits: list[Row], buckets: list[int] | None = None) -> DataFrame:
    """Current rows of some buckets, or of all: each from the last batch that wrote it."""
    folders = {str(c["batch"]): c["folder"] for c in commits}
    latest = {}
    if folders:
        written = spark.read.schema("bucket int").parquet(*[f"{output}/{folder}/buckets" for folder in folders.values()])
        batch = F.regexp_extract("_metadata.file_path", r"/batch-(\d+)-[^/]*/buckets/", 1).cast("long")
        latest = {r["bucket"]: folders[str(r["batch"])] for r in written.groupBy("bucket").agg(F.max(batch).alias("batch")).collect()}  # at most BUCKETS rows
    paths = [f"{output}/{folder}/rows/bucket={bucket}" for bucket, folder in latest.items() if buckets is None or bucket in buckets]
    return spark.read.schema(PEOPLE).parquet(*paths) if paths else spark.createDataFrame([], PEOPLE)


def start_job_features_stream(
    spark: SparkSession, profiles: str, institutions: DataFrame, output: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over the Parquet file or folder ``profiles``.

    With ``available_now`` it handles what is there and stops; otherwise it keeps running.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int").alias("bucket")

    def write(batch: DataFrame, before: list[Row], folder: str) -> bool:
        session = batch.sparkSession
        latest = materialize(batch.where("id is not null and timestamp is not null").groupBy("id").agg(F.max_by(F.struct("*"), "timestamp").alias("row")).select("row.*"), "batch-people")
        touched = [r["bucket"] for r in latest.select(bucket).distinct().collect()]
        known = stored(session, output, before, touched).select("id", "snapshot_at")
        newer = materialize(latest.join(known, "id", "left").where("snapshot_at is null or timestamp > snapshot_at").drop("snapshot_at"), "newer-people")
        changed = [r["bucket"] for r in newer.select(bucket).distinct().collect()]
        if not changed:
            return False
        rows = build_feature_rows(newer, institutions)
        jobs = rows.groupBy("id").agg(F.collect_list(F.struct(*JOB)).alias("jobs"))  # one profile's jobs
        people = newer.select("id", F.col("timestamp").alias("snapshot_at")).join(jobs, "id", "left")
        others = stored(session, output, before, changed).join(newer.select("id"), "id", "left_anti")
        people.unionByName(others).select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/rows")
        session.createDataFrame([(b,) for b in changed], "bucket int").coalesce(1).write.parquet(f"{folder}/buckets")
        return True

    reader = spark.readStream.schema(PROFILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    narrow = reader.parquet(streamed_path(profiles)).select("id", "timestamp", "recommendations_count", "experience", "education")
    writer = narrow.writeStream.option("checkpointLocation", checkpoint).foreachBatch(once(output, checkpoint, write))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_current(spark: SparkSession, output: str) -> DataFrame:
    """The feature table as it is now, with NULLs filled by the medians of all its rows."""
    people = stored(spark, output, committed(spark, output))
    rows = people.select("id", "snapshot_at", F.explode("jobs").alias("job")).select("id", "job.*", "snapshot_at")
    return impute_median(materialize(rows, "current-features")).select(*FEATURE_COLUMNS, "snapshot_at")


def run_job_features_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream a folder's profiles to the end and return the feature table."""
    tables, work = TableFolder(spark, folder), work_dir or scratch_path(spark, "job-features-stream")
    start_job_features_stream(spark, tables.path("profiles"), tables.institutions(), f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return read_current(spark, f"{work}/table")
