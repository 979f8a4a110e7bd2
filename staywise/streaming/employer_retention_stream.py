"""Keep each employer's share of jobs kept a year current while profile snapshots arrive.

The stream's state holds, for every person, what their latest snapshot adds to each
employer.  A later snapshot takes its place; an earlier or repeated one changes nothing.
Each micro-batch writes the people it brought, and the current figures come from the latest
row of every person.  So the order and the batches in which snapshots arrive make no
difference, and a batch costs only as much as the people in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywise.functions.duration import retained_label
from staywise.sources.schemas import PROFILE_SCHEMA
from staywise.sources.tables import TableFolder, streamed_path
from staywise.streaming.commits import committed, once
from staywise.workspace import scratch_path

PEOPLE = "id string, seen long, employers array<struct<company_id: long, jobs: long, retained_jobs: long>>"


def contributions(snapshots: DataFrame) -> DataFrame:
    """``id, seen, employers``: the jobs that each snapshot adds to the employers it lists.

    Profiles without jobs or without education add nothing, but still replace earlier ones.
    """
    eligible = F.coalesce((F.size("experience") > 0) & (F.size("education") > 0), F.lit(False))
    listed = F.when(eligible, F.filter("experience", lambda job: job["company_id"].isNotNull())).otherwise(F.array().cast(PROFILE_SCHEMA["experience"].dataType))
    entries = F.transform(listed, lambda job: F.struct(job["company_id"].alias("company_id"), retained_label(job["duration"]).alias("kept")))
    rows = snapshots.where("id is not null and timestamp is not null").select("id", F.unix_micros("timestamp").alias("seen"), entries.alias("entries"))

    def jobs(company: Column, kept: bool = False) -> Column:
        return F.size(F.filter("entries", lambda e: (e["company_id"] == company) & ((e["kept"] == 1) if kept else F.lit(True)))).cast("long")

    companies = F.array_distinct(F.transform("entries", lambda e: e["company_id"]))
    employers = F.transform(companies, lambda c: F.struct(c.alias("company_id"), jobs(c).alias("jobs"), jobs(c, kept=True).alias("retained_jobs")))
    return rows.select("id", "seen", employers.alias("employers"))


def latest(people: DataFrame) -> DataFrame:
    """The row of each person's latest snapshot."""
    return people.groupBy("id").agg(F.max("seen").alias("seen"), F.max_by("employers", "seen").alias("employers"))


def start_employer_retention_stream(spark: SparkSession, profiles: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet file or folder ``profiles``.

    With ``available_now`` it handles what is there and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(PROFILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    people = latest(contributions(reader.parquet(streamed_path(profiles))))

    def write(batch: DataFrame, before: list, folder: str) -> bool:
        batch.write.parquet(folder)
        return True

    writer = people.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(once(output, checkpoint, write))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_current(spark: SparkSession, output: str, companies: DataFrame) -> DataFrame:
    """``company_id, name, people, jobs, retained_jobs, share`` of all employers with jobs.

    ``companies`` holds one row per company; an employer without one has no name.
    """
    folders = [f"{output}/{r['folder']}" for r in committed(spark, output)]
    people = spark.read.schema(PEOPLE).parquet(*folders) if folders else spark.createDataFrame([], PEOPLE)
    sums = latest(people).select(F.inline("employers")).groupBy("company_id").agg(F.count("*").alias("people"), F.sum("jobs").alias("jobs"), F.sum("retained_jobs").alias("retained_jobs"))
    current = sums.join(companies.select("company_id", "name"), "company_id", "left")
    return current.select("company_id", "name", "people", "jobs", "retained_jobs", (F.col("retained_jobs") / F.col("jobs")).alias("share"))


def run_employer_retention_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream a folder's profiles to the end and return the employers' figures."""
    tables, work = TableFolder(spark, folder), work_dir or scratch_path(spark, "employer-retention")
    start_employer_retention_stream(spark, tables.path("profiles"), f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return read_current(spark, f"{work}/table", tables.companies())
