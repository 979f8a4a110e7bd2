"""Which folders of an output belong to which micro-batch of a stream.

A micro-batch writes its rows to a new folder, and they count once a row naming the
folder is appended to ``<output>/commits``.  Nothing is overwritten: after a stop, a batch
that had not got that far is written again, and what it left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

COMMIT_SCHEMA = "checkpoint string, batch long, folder string, at timestamp"


def committed(spark: SparkSession, output: str) -> list[Row]:
    """The commits of the checkpoint that began last, in order; a row for each batch.

    A stream with a new checkpoint reads its source from the start, so its own batches
    hold everything and those of earlier checkpoints no longer count.
    """
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{output}/commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # no batch has been applied yet
    began: dict[str, object] = {}
    for row in rows:
        began[row["checkpoint"]] = min(began.get(row["checkpoint"], row["at"]), row["at"])
    last = max(began, key=began.__getitem__)
    return sorted((r for r in rows if r["checkpoint"] == last), key=lambda r: r["batch"])


def once(output: str, checkpoint: str, write: Callable[[DataFrame, list[Row], str], bool]):
    """A ``foreachBatch`` function that applies every batch exactly once.

    ``write`` gets the batch, the commits so far and the new folder, and tells whether it
    wrote anything.
    """

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = [r for r in committed(spark, output) if r["checkpoint"] == checkpoint]
        if any(r["batch"] >= number for r in before):
            return  # applied before a restart
        folder = f"batch-{number}-{uuid.uuid4().hex}"
        if write(batch, before, f"{output}/{folder}"):
            commit = spark.createDataFrame([(checkpoint, number, folder)], "checkpoint string, batch long, folder string")
            commit.selectExpr("*", "current_timestamp() as at").coalesce(1).write.mode("append").parquet(f"{output}/commits")

    return apply
