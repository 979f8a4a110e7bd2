"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring one) keeps types stable
across files and lets a job fail early, by name, when a required column is
missing from the stored data.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

JOB_ENTRY = StructType(
    [
        StructField("title", StringType()),
        StructField("subtitle", StringType()),
        StructField("company_id", LongType()),
        StructField("location", StringType()),
        StructField("start_date", StringType()),
        StructField("end_date", StringType()),
        StructField("duration", StringType()),
        StructField("duration_short", StringType()),
        StructField("description", StringType()),
    ]
)

EDUCATION_ENTRY = StructType(
    [
        StructField("title", StringType()),
        StructField("degree", StringType()),
        StructField("field", StringType()),
        StructField("start_year", IntegerType()),
        StructField("end_year", IntegerType()),
    ]
)

# One scraped snapshot of a person's profile.
PROFILE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("city", StringType()),
        StructField("position", StringType()),
        StructField("current_company_id", LongType()),
        StructField("about", StringType()),
        StructField("followers", LongType()),
        StructField("connections", LongType()),
        StructField("recommendations_count", LongType()),
        StructField("experience", ArrayType(JOB_ENTRY)),
        StructField("education", ArrayType(EDUCATION_ENTRY)),
        StructField("timestamp", TimestampType()),
    ]
)

# Columns the retention features cannot do without.
REQUIRED_PROFILE_FIELDS = ("id", "experience", "education", "recommendations_count")

# One scraped snapshot of a company page.
COMPANY_SCHEMA = StructType(
    [
        StructField("company_id", LongType()),
        StructField("name", StringType()),
        StructField("industry", StringType()),
        StructField("company_size", StringType()),
        StructField("employee_count", LongType()),
        StructField("headquarters", StringType()),
        StructField("founded", IntegerType()),
        StructField("about", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

# Collected school statistics, one row per lookup as it was appended.
INSTITUTION_SCHEMA = StructType(
    [
        StructField("university", StringType()),
        StructField("avg_cost_after_aid", DoubleType()),
        StructField("graduation_rate", DoubleType()),
        StructField("acceptance_rate", DoubleType()),
    ]
)

# Header names used by CSV exports of the school statistics, in column order.
INSTITUTION_CSV_HEADERS = ("University", "Avg Cost After Aid", "Graduation Rate", "Acceptance Rate")

# The list of school names to look up.
INSTITUTION_NAME_SCHEMA = StructType([StructField("title", StringType())])

# Stored search-result pages, one per fetch.
INSTITUTION_PAGE_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("query", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("html", StringType()),
    ]
)

# Static word vectors keyed by lower-case word.
WORD_VECTOR_SCHEMA = StructType(
    [StructField("word", StringType()), StructField("vector", ArrayType(FloatType()))]
)

# Inflected form -> dictionary lemma.
LEMMA_SCHEMA = StructType([StructField("form", StringType()), StructField("lemma", StringType())])
