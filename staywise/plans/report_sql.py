"""Expected-result SQL (DuckDB dialect) for the report and baseline-metric jobs."""

from staywise.plans.feature_sql import JOB_FEATURE_CTES

_W = "WITH " + JOB_FEATURE_CTES

_TOP = """,
title_counts AS (SELECT title, count(*) AS cnt FROM job_features WHERE title IS NOT NULL GROUP BY title),
top_titles AS (
  SELECT title, cnt, row_number() OVER (ORDER BY cnt DESC, title ASC) AS rk FROM title_counts
  QUALIFY rk <= 10
)"""

VALUE_COUNTS_SQL = _W + "\nSELECT title, count(*) AS count FROM job_features WHERE title IS NOT NULL GROUP BY title"

TOP_VALUES_SQL = _W + _TOP + "\nSELECT CAST(rk AS INTEGER) AS rank, title, cnt AS count FROM top_titles"

KEEP_TOP_VALUES_SQL = _W + _TOP + "\nSELECT id, pos, title, retained FROM job_features WHERE title IN (SELECT title FROM top_titles)"

RETENTION_BY_TOP_VALUE_SQL = _W + _TOP + """
SELECT t.title, CAST(c.retained AS INTEGER) AS retained,
       (SELECT count(*) FROM job_features f WHERE f.title = t.title AND f.retained = c.retained) AS count
FROM top_titles t, (VALUES (0), (1)) c(retained)"""

TOP_TITLE_RETENTION_SQL = _W + _TOP + """
SELECT CAST(t.rk AS INTEGER) AS rank, t.title, t.cnt AS jobs,
       (SELECT count(*) FROM job_features f WHERE f.title = t.title AND f.retained = 1) AS retained_jobs,
       (SELECT count(*) FROM job_features f WHERE f.title = t.title AND f.retained = 1) / t.cnt AS share
FROM top_titles t"""


def _histogram(shared: bool) -> str:
    feats = ("avg_past_months", "num_education", "num_past_experience")
    longs = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, retained, CAST({f} AS DOUBLE) AS x FROM job_features WHERE {f} IS NOT NULL" for f in feats
    )
    if shared:
        ranges = """ranges0 AS (
  SELECT l.feature, c.retained, min(l.x) AS lo0, max(l.x) AS hi0
  FROM long_rows l, (SELECT DISTINCT retained FROM long_rows) c
  GROUP BY l.feature, c.retained
)"""
    else:
        ranges = "ranges0 AS (SELECT feature, retained, min(x) AS lo0, max(x) AS hi0 FROM long_rows GROUP BY feature, retained)"
    return _W + f""",
long_rows AS ({longs}),
{ranges},
ranges AS (
  SELECT feature, retained,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM ranges0
),
binned AS (
  SELECT l.feature, l.retained,
         CAST(least(30, 1 + floor(30 * (l.x - r.lo) / (r.hi - r.lo))) AS INTEGER) AS bin
  FROM long_rows l JOIN ranges r ON l.feature = r.feature AND l.retained = r.retained
),
counts AS (SELECT feature, retained, bin, count(*) AS cnt FROM binned GROUP BY ALL)
SELECT r.feature, CAST(r.retained AS INTEGER) AS retained, CAST(b.bin AS INTEGER) AS bin,
       r.lo + (b.bin - 1) * (r.hi - r.lo) / 30 AS lower,
       r.lo + b.bin * (r.hi - r.lo) / 30 AS upper,
       coalesce(c.cnt, 0) AS count
FROM ranges r CROSS JOIN range(1, 31) b(bin)
LEFT JOIN counts c ON c.feature = r.feature AND c.retained = r.retained AND c.bin = b.bin"""


HISTOGRAM_BY_LABEL_SQL = _histogram(False)
HISTOGRAM_SHARED_EDGES_SQL = _histogram(True)

_CORR_COLS = (
    "retained",
    "mean_acceptance_rate",
    "mean_graduation_rate",
    "mean_avg_cost_after_aid",
    "avg_past_months",
    "recommendations_count",
    "num_education",
    "num_past_experience",
)


def _correlation() -> str:
    parts = []
    for a in _CORR_COLS:
        for b in _CORR_COLS:
            parts.append(
                f"SELECT '{a}' AS a, '{b}' AS b, "
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL "
                f"WHEN var_samp(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) = 0 "
                f"OR var_samp(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
                f"ELSE corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS corr FROM job_features"
            )
    return _W + "\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation()

LABEL_DISTRIBUTION_SQL = _W + """
SELECT CAST(retained AS INTEGER) AS retained, count(*) AS rows, (SELECT count(*) FROM model_rows) AS total,
       count(*) / (SELECT count(*) FROM model_rows) AS share
FROM model_rows GROUP BY retained"""

CLASS_WEIGHTS_SQL = _W + """
SELECT CAST(retained AS INTEGER) AS retained, count(*) AS rows,
       (SELECT count(*) FROM model_rows) / (2.0 * count(*)) AS weight
FROM model_rows GROUP BY retained"""

WITH_CLASS_WEIGHTS_SQL = _W + """,
w AS (SELECT retained, (SELECT count(*) FROM model_rows) / (2.0 * count(*)) AS weight FROM model_rows GROUP BY retained)
SELECT m.id, m.pos, m.retained, w.weight AS class_weight FROM model_rows m JOIN w USING (retained)"""

_ROW_FRACTION = "(('0x' || substr(md5('42:' || id || ':' || CAST(pos AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"
_PERSON_FRACTION = "(('0x' || substr(md5('42:' || id), 1, 8))::UBIGINT / 4294967296.0)"

SPLIT_TRAIN_TEST_SQL = _W + f"\nSELECT id, pos, CASE WHEN {_ROW_FRACTION} < 0.8 THEN 'train' ELSE 'test' END AS split FROM model_rows"

SPLIT_BY_PERSON_SQL = _W + f"\nSELECT id, pos, CASE WHEN {_PERSON_FRACTION} < 0.8 THEN 'train' ELSE 'test' END AS split FROM model_rows"

_PRED = """,
pred AS (
  SELECT retained, avg_past_months / (avg_past_months + 12) AS score,
         CASE WHEN avg_past_months / (avg_past_months + 12) > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM model_rows
),
cm AS (
  SELECT count(*) FILTER (WHERE retained = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE retained = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE retained = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE retained = 0 AND prediction = 0) AS tn
  FROM pred
)"""

CONFUSION_MATRIX_SQL = _W + _PRED + "\nSELECT tp, fn, fp, tn FROM cm"

PRECISION_RECALL_F1_SQL = _W + _PRED + """,
pr AS (
  SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM cm
)
SELECT precision, recall, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr"""

ACCURACY_SQL = _W + _PRED + "\nSELECT CASE WHEN tp + fn + fp + tn = 0 THEN NULL ELSE (tp + tn) / (tp + fn + fp + tn) END AS accuracy FROM cm"

_AUC = """,
by_score AS (
  SELECT score, count(*) FILTER (WHERE retained = 1) AS pos_n, count(*) FILTER (WHERE retained = 0) AS neg_n
  FROM pred GROUP BY score
),
cum AS (
  SELECT score, pos_n, neg_n,
         coalesce(sum(neg_n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM by_score
),
totals AS (SELECT sum(pos_n) AS p, sum(neg_n) AS n FROM by_score)
"""

ROC_AUC_EXACT_SQL = _W + _PRED + _AUC + """SELECT CASE WHEN t.p = 0 OR t.n = 0 THEN NULL
  ELSE (SELECT sum(pos_n * (neg_below + 0.5 * neg_n)) FROM cum) / (t.p * t.n) END AS auc,
  CAST(t.p AS BIGINT) AS positives, CAST(t.n AS BIGINT) AS negatives
FROM totals t"""

ROC_AUC_SQL = _W + _PRED + _AUC + """SELECT CASE WHEN t.p = 0 OR t.n = 0 THEN NULL
  ELSE (SELECT sum(pos_n * (neg_below + 0.5 * neg_n)) FROM cum) / (t.p * t.n) END AS auc
FROM totals t"""

RETENTION_BY_PRIOR_JOBS_SQL = _W + """
SELECT CAST(num_past_experience AS INTEGER) AS num_past_experience, count(*) AS jobs,
       count(*) FILTER (WHERE retained = 1) AS retained_jobs,
       count(*) FILTER (WHERE retained = 1) / count(*) AS share,
       avg(avg_past_months) AS mean_prior_tenure
FROM job_features WHERE num_past_experience IS NOT NULL GROUP BY num_past_experience"""
