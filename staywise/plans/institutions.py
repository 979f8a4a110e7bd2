"""School-statistics collection jobs.

``run_institution_stats`` keeps an output folder of collected statistics
(headed CSV, see ``sources.institution_csv``): it computes the rows of the
schools still pending against that folder, appends them, and returns them.
Running it again appends nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staywise.operators import institutions as ins
from staywise.sources.institution_csv import append_institution_stats, read_institution_csv, write_institution_csv
from staywise.sources.tables import TableFolder
from staywise.workspace import materialize, scratch_path


def collect_institution_stats(spark: SparkSession, names: DataFrame, pages: DataFrame, output_path: str) -> DataFrame:
    """Append rows for the schools pending against ``output_path``; return them.

    The new rows are checkpointed before the append, so the returned frame
    is the set that was written, even though the folder now holds it.
    """
    done = read_institution_csv(spark, output_path)
    new_rows = materialize(ins.institution_stats(names, done, pages), "new_institution_rows")
    append_institution_stats(new_rows, output_path)
    return new_rows


def start_output(institutions: DataFrame, output_path: str) -> None:
    """Seed a new statistics folder with the rows collected so far.

    A folder that exists already is left as it is.
    """
    try:
        institutions.sparkSession.read.text(output_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        write_institution_csv(institutions, output_path)


def run_pending_institutions(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return ins.pending_institutions(t.institution_names(), t.institutions())


def run_extract_page_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ins.extract_page_stats(TableFolder(spark, folder).institution_pages())


def run_normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return ins.normalize_amounts(ins.extract_page_stats(TableFolder(spark, folder).institution_pages()))


def run_normalize_percents(spark: SparkSession, folder: str) -> DataFrame:
    return ins.normalize_percents(ins.extract_page_stats(TableFolder(spark, folder).institution_pages()))


def run_institution_stats(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Collect statistics for pending schools into ``output_path``.

    Without ``output_path`` a fresh folder under the shared checkpoint
    folder is seeded with the ``institutions`` table first.
    """
    t = TableFolder(spark, folder)
    if output_path is None:
        output_path = scratch_path(spark, "institution_stats")
        start_output(t.institutions(), output_path)
    return collect_institution_stats(spark, t.institution_names(), t.institution_pages(), output_path)


def run_append_institution_stats(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Seed a folder with the collected rows, append the new ones, read it all back."""
    t = TableFolder(spark, folder)
    path = output_path or scratch_path(spark, "institution_stats")
    start_output(t.institutions(), path)
    collect_institution_stats(spark, t.institution_names(), t.institution_pages(), path)
    return read_institution_csv(spark, path)
