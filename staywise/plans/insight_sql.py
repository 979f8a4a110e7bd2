"""Expected-result SQL (DuckDB dialect) for the insight jobs."""

from staywise.plans.feature_sql import CAREER_CTES, READ_COMPANIES_SQL

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_MONTH = (
    "(SELECT year(d) * 12 + month(d) FROM (SELECT try_strptime(regexp_extract({t}, '(?i)^" + _SPACE + "*([a-z]{{3}} [0-9]{{4}})" + _SPACE + "*$', 1), '%b %Y') AS d))"
).replace(r"\x{85}\p{Z}", r"\x{{85}}\p{{Z}}")

NORMALIZED_TITLE_COUNTS_SQL = "WITH " + CAREER_CTES + f"""
SELECT regexp_replace(lower(title), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS title, count(*) AS count, count(DISTINCT title) AS spellings
FROM feature_rows WHERE title IS NOT NULL GROUP BY 1"""

COMPANY_SIZE_BANDS_SQL = f"""
WITH latest AS ({READ_COMPANIES_SQL}),
bare AS (SELECT *, regexp_replace(lower(company_size), '({_SPACE}|,)+|employees{_SPACE}*$', '', 'g') AS band FROM latest),
bounds AS (
  SELECT *, CASE WHEN regexp_full_match(band, '[0-9]+(-[0-9]+|[+])') THEN TRY_CAST(regexp_extract(band, '^[0-9]+') AS BIGINT) END AS size_lower,
         CASE WHEN regexp_full_match(band, '[0-9]+-[0-9]+') THEN TRY_CAST(regexp_extract(band, '[0-9]+$') AS BIGINT) END AS size_upper
  FROM bare
)
SELECT company_id, company_size, employee_count, size_lower, size_upper, coalesce(employee_count, size_lower) AS min_employees FROM bounds"""

MATCH_SCHOOL_NAMES_SQL = "WITH " + CAREER_CTES + f""",
typed AS (SELECT s AS typed, count(*) AS entries FROM (SELECT unnest(education).title AS s FROM latest) WHERE s IS NOT NULL GROUP BY s),
names AS (SELECT *, trim(regexp_replace(lower(typed), '{_SPACE}+', ' ', 'g')) AS name FROM typed),
known AS (SELECT university, trim(regexp_replace(lower(university), '{_SPACE}+', ' ', 'g')) AS name FROM institutions)
SELECT typed, CASE WHEN name = '' THEN NULL WHEN typed IN (SELECT university FROM known WHERE university IS NOT NULL) THEN typed
              ELSE (SELECT min(university) FROM known k WHERE k.name = n.name) END AS university, entries
FROM names n"""

CHRONOLOGICAL_PRIOR_TENURE_SQL = "WITH " + CAREER_CTES + f""",
dated AS (SELECT id, pos, tenure, {_MONTH.format(t='job.start_date')} AS start FROM job_months)
SELECT a.id, a.pos, CAST(CASE WHEN a.start IS NOT NULL THEN count(b.id) END AS INTEGER) AS num_past_experience, avg(b.tenure) AS avg_past_months
FROM dated a LEFT JOIN dated b ON a.id = b.id AND b.start < a.start
GROUP BY a.id, a.pos, a.start"""

TENURE_SURVIVAL_SQL = "WITH " + CAREER_CTES + f""",
companies_now AS ({READ_COMPANIES_SQL}),
entries AS (SELECT "timestamp" AS seen, unnest(experience) AS job FROM latest),
flagged AS (SELECT *, coalesce(regexp_full_match(job.end_date, '(?i){_SPACE}*present{_SPACE}*'), false) AS ongoing FROM entries),
spans AS (
  SELECT job.company_id AS company_id, ongoing,
         CASE WHEN ongoing THEN year(seen) * 12 + month(seen) ELSE {_MONTH.format(t='job.end_date')} END - {_MONTH.format(t='job.start_date')} AS tenure
  FROM flagged
),
placed AS (SELECT coalesce(c.industry, '') AS industry, tenure, ongoing FROM spans s LEFT JOIN companies_now c USING (company_id) WHERE tenure >= 0),
ends AS (SELECT industry, tenure AS month, count(*) AS ended FROM placed WHERE NOT ongoing GROUP BY ALL),
risks AS (SELECT e.industry, e.month, e.ended, count(*) AS at_risk FROM ends e JOIN placed p ON p.industry = e.industry AND p.tenure >= e.month GROUP BY ALL)
SELECT industry, CAST(month AS INTEGER) AS month, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY industry ORDER BY month) AS survival
FROM risks"""

RETENTION_INSIGHTS_SQL = "WITH " + CAREER_CTES + """,
long AS (
  SELECT 'recommendations_count' AS factor, CAST(recommendations_count AS DOUBLE) AS value, retained FROM feature_rows
  UNION ALL SELECT 'mean_graduation_rate', round(mean_graduation_rate, 8), retained FROM feature_rows
  UNION ALL SELECT 'mean_avg_cost_after_aid', round(mean_avg_cost_after_aid, 8), retained FROM feature_rows
),
known AS (SELECT *, value IS NOT NULL AND NOT isnan(value) AS present FROM long),
banded AS (
  SELECT factor, retained, CASE WHEN present THEN value END AS value,
         CASE WHEN present THEN 1 + (5 * (rank() OVER (PARTITION BY factor, present ORDER BY value) - 1)) // count(*) OVER (PARTITION BY factor, present) ELSE 0 END AS band
  FROM known
)
SELECT factor, CAST(band AS INTEGER) AS band, min(value) AS min_value, max(value) AS max_value, count(*) AS jobs,
       CAST(sum(retained) AS BIGINT) AS retained_jobs, sum(retained) / count(*) AS share
FROM banded GROUP BY factor, band"""


MATCH_EMPLOYER_NAMES_SQL = "WITH " + CAREER_CTES + f""",
companies_now AS ({READ_COMPANIES_SQL}),
typed AS (
  SELECT job.subtitle AS subtitle, count(*) AS jobs FROM (SELECT unnest(experience) AS job FROM latest)
  WHERE job.company_id IS NULL AND job.subtitle IS NOT NULL GROUP BY 1
),
employers AS (SELECT *, trim(regexp_replace(lower(split_part(subtitle, '·', 1)), '{_SPACE}+', ' ', 'g')) AS employer FROM typed),
known AS (SELECT company_id, trim(regexp_replace(lower(name), '{_SPACE}+', ' ', 'g')) AS name FROM companies_now),
compared AS (
  SELECT subtitle, company_id, levenshtein(employer, name) AS distance FROM employers, known
  WHERE employer <> '' AND name <> '' AND 10 * levenshtein(employer, name) <= greatest(length(employer), length(name))
),
nearest AS (SELECT *, rank() OVER (PARTITION BY subtitle ORDER BY distance) AS place FROM compared)
SELECT subtitle, any_value(jobs) AS jobs, CASE WHEN count(company_id) = 1 THEN min(company_id) END AS company_id,
       CAST(min(distance) AS INTEGER) AS distance, count(company_id) AS candidates
FROM typed LEFT JOIN (SELECT * FROM nearest WHERE place = 1) USING (subtitle) GROUP BY subtitle"""

HIRE_SOURCES_SQL = "WITH " + CAREER_CTES + f""",
companies_now AS ({READ_COMPANIES_SQL}),
dated AS (
  SELECT j.id, j.pos, r.retained, j.job.company_id AS company_id, {_MONTH.format(t='j.job.start_date')} AS start
  FROM jobs j JOIN feature_rows r USING (id, pos)
),
moves AS (
  SELECT a.company_id, a.retained, b.company_id AS previous_company_id, row_number() OVER (PARTITION BY a.id, a.pos ORDER BY b.start DESC, b.pos) AS place
  FROM dated a JOIN dated b ON a.id = b.id AND b.start < a.start
)
SELECT m.company_id, previous_company_id, any_value(c.name) AS name, any_value(p.name) AS previous_name, count(*) AS hires,
       CAST(sum(retained) AS BIGINT) AS retained_hires, sum(retained) / count(*) AS share
FROM moves m LEFT JOIN companies_now c ON c.company_id = m.company_id LEFT JOIN companies_now p ON p.company_id = previous_company_id
WHERE place = 1 AND m.company_id <> previous_company_id GROUP BY 1, 2"""
