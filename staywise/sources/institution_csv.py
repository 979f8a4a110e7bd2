"""The collected school statistics as a headed UTF-8 CSV folder.

Lookup runs append their rows to one output folder; each run adds new part
files and never rewrites existing ones, so a stopped run loses nothing.
Quotes inside quoted fields are doubled in both directions (a school name
may hold quotes and commas).  NULL is an empty field, and an empty name is a pair of
quotes with nothing between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.sources.schemas import INSTITUTION_CSV_HEADERS, INSTITUTION_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    # Names compare exactly; Spark would otherwise trim them when writing.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: What an empty name is read as at first, to tell it from NULL.  No name can hold these characters.
_EMPTY_NAME = "\uffff\uffff"

#: A name may span lines, so a file is read by one task; this bounds its size.
ROWS_PER_FILE = 200_000


def _as_export(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.col(field.name).cast(field.dataType).alias(header)
            for field, header in zip(INSTITUTION_SCHEMA.fields, INSTITUTION_CSV_HEADERS)
        ]
    )


def write_institution_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write school statistics rows (``INSTITUTION_SCHEMA`` columns) as CSV."""
    _as_export(df).write.mode(mode).options(**_CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def append_institution_stats(df: DataFrame, path: str) -> None:
    """Append rows to the statistics folder, leaving existing files untouched."""
    write_institution_csv(df, path, mode="append")


def read_institution_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read statistics CSV folders or files; columns are matched by header.

    Every file has a header line of its own and may order its columns as it likes.
    A file without one of the headers is an error.  A folder without files has no
    rows.
    """
    width = len(INSTITUTION_CSV_HEADERS)
    schema = ", ".join(f"c{i} string" for i in range(width))
    options = _CSV_OPTIONS | {"header": "false", "multiLine": "true", "emptyValue": _EMPTY_NAME}
    lines = spark.read.schema(schema).options(**options).csv(path).select(
        F.col("_metadata.file_path").alias("file"), F.array(*[f"c{i}" for i in range(width)]).alias("fields")
    )
    is_header = F.coalesce(F.array_sort("fields") == F.array(*[F.lit(h) for h in sorted(INSTITUTION_CSV_HEADERS)]), F.lit(False))
    headers = lines.where(is_header).groupBy("file").agg(F.first("fields").alias("header"))  # a row for each file
    rows = lines.where(~is_header).join(headers, "file", "left")
    known = F.coalesce(F.col("header"), F.raise_error(F.concat(F.lit("school statistics without the expected header: "), F.col("file"))).cast("array<string>"))
    values = {header: F.element_at("fields", F.array_position(known, header).cast("int")) for header in INSTITUTION_CSV_HEADERS}
    texts = {header: F.when(value != _EMPTY_NAME, value) for header, value in values.items()}
    name = INSTITUTION_CSV_HEADERS[0]
    texts[name] = F.when(values[name] == _EMPTY_NAME, "").otherwise(values[name])
    return rows.select(*[texts[header].cast(field.dataType).alias(field.name) for field, header in zip(INSTITUTION_SCHEMA.fields, INSTITUTION_CSV_HEADERS)])
