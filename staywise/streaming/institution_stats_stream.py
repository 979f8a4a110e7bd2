"""Keep school statistics current while search pages arrive.

Pages stream in as Parquet files.  Pages of pending schools (static input:
the name list minus the schools already collected) are parsed as they
arrive, and a streaming aggregate keeps, per school, the values of the
latest successful page by ``(fetched_at, page_id)``.  The aggregate state
lives in the query's checkpoint, so a restarted query continues from the
last committed batch without losing or doubling rows, whatever the order
and batch split of the arriving files.

Each micro-batch upserts its changed schools into the output table.  Every
version is a new folder, and becomes current by a row appended to
``<output>/commits``.  Nothing is overwritten, so a stop at any point leaves
the last complete version.  The row names the checkpoint and batch it came
from: a replayed batch is skipped, while a query with a new checkpoint goes
on from the stored table.  The later page of a school wins.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywise.functions.html_stats import page_values
from staywise.operators.institutions import VALUE_FIELDS, pending_institutions, statistics_columns, successful_pages
from staywise.sources.schemas import INSTITUTION_PAGE_SCHEMA
from staywise.sources.tables import streamed_path

OUTPUT_COLUMNS = ("university", "avg_cost_after_aid", "graduation_rate", "acceptance_rate", "page_id", "fetched_at")


COMMIT_SCHEMA = "version long, folder string, checkpoint string, batch long"


def _commits(spark: SparkSession, output_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{output_path}/commits")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None  # no batch has been applied yet
        raise


def _latest(commits: DataFrame | None):
    return None if commits is None else commits.orderBy(F.desc("version")).first()


def read_current(spark: SparkSession, output_path: str) -> DataFrame | None:
    """The current version of the upserted table, or None before the first batch."""
    latest = _latest(_commits(spark, output_path))
    return None if latest is None else spark.read.parquet(f"{output_path}/{latest['folder']}")


def _upsert(output_path: str, checkpoint_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = _commits(spark, output_path)
        if commits is not None and commits.where((F.col("checkpoint") == checkpoint_path) & (F.col("batch") >= batch_id)).limit(1).count():
            return  # this batch was already applied before a restart
        latest = _latest(commits)
        changed = batch.select(*OUTPUT_COLUMNS)
        if latest is not None:
            changed = changed.unionByName(spark.read.parquet(f"{output_path}/{latest['folder']}"))
        newest = changed.groupBy("university").agg(F.max_by(F.struct(*OUTPUT_COLUMNS[1:]), F.struct("fetched_at", "page_id")).alias("row"))
        version = 0 if latest is None else latest["version"] + 1
        folder = f"version-{version}-{uuid.uuid4().hex}"
        newest.select("university", "row.*").write.parquet(f"{output_path}/{folder}")
        commit = spark.createDataFrame([(version, folder, checkpoint_path, batch_id)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{output_path}/commits")

    return apply


def latest_values_stream(pages: DataFrame, pending: DataFrame) -> DataFrame:
    """Streaming aggregate: per pending school, parsed values of its latest page."""
    wanted = pending.select(F.col("title").alias("query"))
    candidates = successful_pages(pages).join(wanted, "query", "inner")
    parsed = candidates.select("query", "page_id", "fetched_at", page_values(F.col("html")).alias("v"))
    latest = parsed.groupBy("query").agg(
        F.max_by(F.struct("page_id", "fetched_at", "v"), F.struct("fetched_at", "page_id")).alias("p")
    )
    flat = latest.select(
        F.col("query").alias("university"),
        F.col("p.page_id").alias("page_id"),
        F.col("p.fetched_at").alias("fetched_at"),
        *[F.col(f"p.v.{f}").alias(f) for f in VALUE_FIELDS],
    )
    return flat.select("university", *statistics_columns(), "page_id", "fetched_at")


def start_institution_stats_stream(
    spark: SparkSession,
    pages_dir: str,
    names: DataFrame,
    done: DataFrame,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upserting stream over the Parquet file or folder ``pages_dir``.

    With ``available_now`` the query processes what is
    there and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(INSTITUTION_PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pages = reader.parquet(streamed_path(pages_dir))
    pending = pending_institutions(names, done)
    stream = latest_values_stream(pages, pending)
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(_upsert(output_path, checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_institution_stats_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over ``folder``'s ``institution_pages`` table to completion."""
    from staywise.sources.tables import TableFolder
    from staywise.workspace import scratch_path

    t = TableFolder(spark, folder)
    work = work_dir or scratch_path(spark, "institution_stats_stream")
    query = start_institution_stats_stream(
        spark,
        t.path("institution_pages"),
        t.institution_names(),
        t.institutions(),
        f"{work}/table",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    current = read_current(spark, f"{work}/table")
    if current is None:
        from staywise.sources.schemas import INSTITUTION_SCHEMA

        empty = spark.createDataFrame([], INSTITUTION_SCHEMA.add("page_id", "long"))
        return empty
    return current.select("university", "avg_cost_after_aid", "graduation_rate", "acceptance_rate", "page_id")
