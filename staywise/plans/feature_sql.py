"""Expected-result SQL (DuckDB dialect) for the feature jobs.

Each constant states, over the raw tables registered as views under their
own names, what the matching job returns.  The statements are written
independently of the Spark code: prior tenure uses a window over the job
position instead of prefix sums, and the education means use a plain join
and ``avg`` instead of pre-aggregated school totals.  Tests compare the jobs
with these statements.
"""

# Whole years / months stated in a text: first digit run, ASCII white space, unit.
_YEARS = "coalesce(TRY_CAST(regexp_extract({t}, '([0-9]+)[ \\t\\n\\x0B\\f\\r]+year', 1) AS INTEGER), 0)"
_MONTHS = "coalesce(TRY_CAST(regexp_extract({t}, '([0-9]+)[ \\t\\n\\x0B\\f\\r]+month', 1) AS INTEGER), 0)"


def years_sql(t: str) -> str:
    return _YEARS.format(t=t)


def months_sql(t: str) -> str:
    return _MONTHS.format(t=t)


# Latest snapshot per person, eligible people, and one row per job.
CAREER_CTES = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC) AS rn
    FROM profiles WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
  ) WHERE rn = 1
),
eligible AS (
  SELECT * FROM latest
  WHERE experience IS NOT NULL AND len(experience) > 0 AND education IS NOT NULL AND len(education) > 0
),
jobs AS (
  SELECT id, recommendations_count, len(experience) AS num_jobs, len(education) AS num_education,
         CAST(unnest(range(len(experience))) AS INTEGER) AS pos, unnest(experience) AS job
  FROM eligible
),
job_months AS (
  SELECT *, CAST(12 * {years_sql('job.duration_short')} + {months_sql('job.duration_short')} AS BIGINT) AS tenure
  FROM jobs
),
history AS (
  SELECT *,
    avg(tenure) OVER (PARTITION BY id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_past_months,
    avg(tenure) OVER (PARTITION BY id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS avg_later_months
  FROM job_months
),
education_entries AS (
  SELECT id, unnest(list_transform(education, lambda e: e.title)) AS school FROM eligible
),
education_means AS (
  SELECT e.id,
         avg(i.acceptance_rate) AS mean_acceptance_rate,
         avg(i.graduation_rate) AS mean_graduation_rate,
         avg(i.avg_cost_after_aid) AS mean_avg_cost_after_aid
  FROM education_entries e LEFT JOIN institutions i ON e.school = i.university
  GROUP BY e.id
),
feature_rows AS (
  SELECT h.id, h.pos,
         CASE WHEN {years_sql('h.job.duration')} >= 1 THEN 1 ELSE 0 END AS retained,
         h.job.title AS title, h.job.subtitle AS subtitle,
         m.mean_acceptance_rate, m.mean_graduation_rate, m.mean_avg_cost_after_aid,
         h.avg_past_months,
         coalesce(h.recommendations_count, 0) AS recommendations_count,
         h.num_education, h.pos AS num_past_experience,
         h.job.company_id AS company_id
  FROM history h LEFT JOIN education_means m ON h.id = m.id
)"""

_IMPUTED = (
    "mean_acceptance_rate",
    "mean_graduation_rate",
    "mean_avg_cost_after_aid",
    "num_past_experience",
    "num_education",
    "avg_past_months",
)


def _medians_cte(source: str, name: str = "medians", where: str = "") -> str:
    cols = ",\n  ".join(f"median(CAST({c} AS DOUBLE)) AS median_{c}" for c in _IMPUTED)
    return f"{name} AS (SELECT\n  {cols}\nFROM {source} {where})"


def _filled(c: str, medians: str = "medians") -> str:
    return f"CAST(coalesce(CAST({c} AS DOUBLE), {medians}.median_{c}) AS DOUBLE) AS {c}"


FEATURE_SELECT = (
    "id, pos, retained, title, subtitle, "
    + ", ".join(_filled(c) for c in ("mean_acceptance_rate", "mean_graduation_rate", "mean_avg_cost_after_aid", "avg_past_months"))
    + ", recommendations_count, "
    + ", ".join(_filled(c) for c in ("num_education", "num_past_experience"))
)

# Imputed per-job feature table.
JOB_FEATURE_CTES = CAREER_CTES + ",\n" + _medians_cte("feature_rows") + f""",
job_features AS (SELECT {FEATURE_SELECT} FROM feature_rows, medians),
model_rows AS (
  SELECT * FROM job_features
  WHERE title IS NOT NULL AND trim(title, ' ') <> '' AND subtitle IS NOT NULL AND trim(subtitle, ' ') <> ''
)"""

READ_PROFILES_SQL = "WITH " + CAREER_CTES + "\nSELECT * FROM latest"

READ_COMPANIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY updated_at DESC) AS rn
  FROM companies WHERE company_id IS NOT NULL AND updated_at IS NOT NULL
) WHERE rn = 1"""

READ_INSTITUTIONS_SQL = "SELECT university, avg_cost_after_aid, graduation_rate, acceptance_rate FROM institutions"

READ_INSTITUTION_NAMES_SQL = "SELECT title FROM institution_names"

ELIGIBLE_PROFILES_SQL = (
    "WITH " + CAREER_CTES + "\nSELECT id, CAST(len(experience) AS INTEGER) AS num_jobs, "
    "CAST(len(education) AS INTEGER) AS num_education FROM eligible"
)

EXPLODE_JOBS_SQL = "WITH " + CAREER_CTES + "\nSELECT id, pos, recommendations_count, CAST(num_jobs AS INTEGER) AS num_jobs FROM jobs"

JOB_FIELDS_SQL = (
    "WITH " + CAREER_CTES + "\nSELECT id, pos, job.title AS title, job.subtitle AS subtitle, "
    "job.duration AS duration, job.duration_short AS duration_short FROM jobs"
)

EXPLODE_EDUCATION_SQL = "WITH " + CAREER_CTES + "\nSELECT id, school FROM education_entries"

EXPLODE_PRIOR_JOBS_SQL = (
    "WITH " + CAREER_CTES + """
SELECT a.id, a.pos, b.pos AS prior_pos, b.job.duration_short AS duration_short
FROM jobs a JOIN jobs b ON a.id = b.id AND b.pos < a.pos"""
)

PRIOR_JOBS_SQL = (
    "WITH " + CAREER_CTES + """
SELECT a.id, a.pos,
  coalesce(list(b.job.duration_short ORDER BY b.pos) FILTER (WHERE b.pos IS NOT NULL), []::VARCHAR[]) AS prior_durations
FROM jobs a LEFT JOIN jobs b ON a.id = b.id AND b.pos < a.pos
GROUP BY a.id, a.pos"""
)

HISTORY_COUNTS_SQL = (
    "WITH " + CAREER_CTES + "\nSELECT id, pos, CAST(num_education AS INTEGER) AS num_education, pos AS num_past_experience FROM jobs"
)

PARSE_DURATION_SQL = (
    "WITH " + CAREER_CTES + f"\nSELECT id, pos, job.duration AS duration, {years_sql('job.duration')} AS years, "
    f"{months_sql('job.duration')} AS months FROM jobs"
)

TOTAL_MONTHS_SQL = "WITH " + CAREER_CTES + "\nSELECT id, pos, job.duration_short AS duration_short, tenure AS total_months FROM job_months"

LABEL_RETENTION_SQL = (
    "WITH " + CAREER_CTES + f"\nSELECT id, pos, CASE WHEN {years_sql('job.duration')} >= 1 THEN 1 ELSE 0 END AS retained FROM jobs"
)

LABEL_RETENTION_MONTHS_SQL = (
    "WITH " + CAREER_CTES + f"\nSELECT id, pos, CASE WHEN 12 * {years_sql('job.duration')} + {months_sql('job.duration')} >= 12 "
    "THEN 1 ELSE 0 END AS retained FROM jobs"
)

FILL_DEFAULTS_SQL = (
    "WITH " + CAREER_CTES + f"\nSELECT id, pos, {years_sql('job.duration')} AS years, {months_sql('job.duration')} AS months, "
    "coalesce(recommendations_count, 0) AS recommendations_count FROM jobs"
)

PRIOR_TENURE_SQL = "WITH " + CAREER_CTES + "\nSELECT id, pos, avg_past_months FROM history"

PRIOR_TENURE_REVERSED_SQL = (
    "WITH " + CAREER_CTES + "\nSELECT id, pos, CAST(num_jobs - 1 - pos AS INTEGER) AS num_past_experience, "
    "avg_later_months AS avg_past_months FROM history"
)

ATTACH_HISTORY_SQL = (
    "WITH " + CAREER_CTES + "\nSELECT id, pos, job.title AS title, pos AS num_past_experience, avg_past_months FROM history"
)

ENRICH_EDUCATION_SQL = (
    "WITH " + CAREER_CTES + """
SELECT e.id, e.school, i.avg_cost_after_aid, i.graduation_rate, i.acceptance_rate
FROM education_entries e LEFT JOIN institutions i ON e.school = i.university"""
)

EDUCATION_FEATURES_SQL = "WITH " + CAREER_CTES + "\nSELECT * FROM education_means"

ATTACH_EDUCATION_SQL = (
    "WITH " + CAREER_CTES + "\nSELECT id, pos, mean_acceptance_rate, mean_graduation_rate, mean_avg_cost_after_aid FROM feature_rows"
)

SELECT_FEATURES_SQL = (
    "WITH " + CAREER_CTES + "\nSELECT id, pos, retained, title, subtitle, mean_acceptance_rate, mean_graduation_rate, "
    "mean_avg_cost_after_aid, avg_past_months, recommendations_count, CAST(num_education AS INTEGER) AS num_education, "
    "num_past_experience FROM feature_rows"
)

SANITIZE_NUMERIC_SQL = (
    "WITH " + CAREER_CTES + "\nSELECT id, pos, "
    + ", ".join(
        f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) AND {c} >= 0 THEN CAST({c} AS DOUBLE) END AS {c}"
        for c in ("mean_acceptance_rate", "mean_graduation_rate", "mean_avg_cost_after_aid", "avg_past_months", "num_education", "num_past_experience")
    )
    + " FROM feature_rows"
)

COLUMN_MEDIANS_SQL = "WITH " + CAREER_CTES + ",\n" + _medians_cte("feature_rows") + "\nSELECT * FROM medians"

IMPUTE_MEDIAN_SQL = (
    "WITH " + CAREER_CTES + ",\n" + _medians_cte("feature_rows") + "\nSELECT id, pos, "
    + ", ".join(_filled(c) for c in _IMPUTED)
    + " FROM feature_rows, medians"
)

_TRAIN_FRACTION = "(('0x' || substr(md5('42:' || id || ':' || CAST(pos AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"

IMPUTE_TRAIN_MEDIANS_SQL = (
    "WITH " + CAREER_CTES + f""",
split_rows AS (SELECT *, {_TRAIN_FRACTION} < 0.8 AS is_train FROM feature_rows),
""" + _medians_cte("split_rows", where="WHERE is_train") + "\nSELECT id, pos, is_train, "
    + ", ".join(_filled(c) for c in _IMPUTED)
    + " FROM split_rows, medians"
)

JOB_FEATURES_SQL = "WITH " + JOB_FEATURE_CTES + "\nSELECT * FROM job_features"

DROP_BLANK_TEXT_SQL = "WITH " + JOB_FEATURE_CTES + "\nSELECT id, pos, title, subtitle FROM model_rows"

_COMPANY_SIZES = """
company_sizes AS (
  SELECT company_id, employee_count FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY updated_at DESC) AS rn
    FROM companies WHERE company_id IS NOT NULL AND updated_at IS NOT NULL
  ) WHERE rn = 1
)"""

FILTER_BY_COMPANY_SIZE_SQL = (
    "WITH " + CAREER_CTES + "," + _COMPANY_SIZES + """
SELECT j.id, j.pos, j.job.company_id AS company_id, c.employee_count
FROM jobs j JOIN company_sizes c ON j.job.company_id = c.company_id
WHERE c.employee_count >= 50"""
)

COMPANY_FILTERED_FEATURES_SQL = (
    "WITH " + CAREER_CTES + "," + _COMPANY_SIZES + """,
kept_rows AS (
  SELECT f.* FROM feature_rows f JOIN company_sizes c ON f.company_id = c.company_id
  WHERE c.employee_count >= 50
),
""" + _medians_cte("kept_rows") + f"\nSELECT {FEATURE_SELECT} FROM kept_rows, medians"
)
