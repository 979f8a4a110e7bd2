"""Expected-result SQL (DuckDB dialect) for the text-feature jobs."""

from staywise.plans.feature_sql import JOB_FEATURE_CTES

# Unicode White_Space characters, spelled out because RE2's \s is ASCII-only.
_WHITE = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
TOKEN_REGEX = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}" + _WHITE + "]"

TEXT_CTES = JOB_FEATURE_CTES + f""",
docs AS (
  SELECT DISTINCT text FROM (
    SELECT title AS text FROM model_rows UNION ALL SELECT subtitle AS text FROM model_rows
  ) WHERE text IS NOT NULL
),
token_lists AS (SELECT text, regexp_extract_all(lower(text), '{TOKEN_REGEX}') AS toks FROM docs),
tokens AS (
  SELECT text, CAST(unnest(range(len(toks))) AS INTEGER) AS token_index, unnest(toks) AS token FROM token_lists
),
lemmatized AS (
  SELECT t.text, t.token_index, t.token, coalesce(l.lemma, t.token) AS lemma
  FROM tokens t LEFT JOIN lemmas l ON l.form = t.token
),
looked_up AS (
  SELECT z.text, z.token_index, z.lemma, w.word IS NOT NULL AS known,
         coalesce(w.vector, list_transform(range(100), lambda i: CAST(0 AS FLOAT))) AS vector
  FROM lemmatized z LEFT JOIN word_vectors w ON w.word = z.lemma
),
dims AS (
  SELECT text, known, CAST(unnest(range(len(vector))) AS INTEGER) AS d, unnest(vector) AS v FROM looked_up
),
pooled_zero AS (
  SELECT text, list(mean ORDER BY d) AS vector FROM (
    SELECT text, d, sum(CAST(v AS DOUBLE)) / count(*) AS mean FROM dims GROUP BY text, d
  ) GROUP BY text
),
pooled_skip AS (
  SELECT text, list(mean ORDER BY d) AS vector FROM (
    SELECT text, d, sum(CAST(v AS DOUBLE)) / count(*) AS mean FROM dims WHERE known GROUP BY text, d
  ) GROUP BY text
),
zero_vector AS (SELECT list_transform(range(100), lambda i: CAST(0 AS DOUBLE)) AS z),
mean_pool AS (
  SELECT d.text, coalesce(p.vector, z.z) AS vector FROM docs d LEFT JOIN pooled_zero p USING (text), zero_vector z
),
mean_pool_skip AS (
  SELECT d.text, coalesce(p.vector, z.z) AS vector FROM docs d LEFT JOIN pooled_skip p USING (text), zero_vector z
),
embedded AS (
  SELECT m.*, list_concat(t.vector, s.vector,
         [CAST(mean_acceptance_rate AS DOUBLE), CAST(mean_graduation_rate AS DOUBLE), CAST(mean_avg_cost_after_aid AS DOUBLE),
          CAST(num_past_experience AS DOUBLE), CAST(num_education AS DOUBLE), CAST(recommendations_count AS DOUBLE),
          CAST(avg_past_months AS DOUBLE)]) AS features
  FROM model_rows m JOIN mean_pool t ON t.text = m.title JOIN mean_pool s ON s.text = m.subtitle
)"""

_W = "WITH " + TEXT_CTES

TEXT_DOCUMENTS_SQL = _W + "\nSELECT text FROM docs"
TOKENIZE_SQL = _W + "\nSELECT text, token_index, token FROM tokens"
LEMMATIZE_SQL = _W + "\nSELECT text, token_index, token, lemma FROM lemmatized"
LOOKUP_VECTORS_SQL = _W + "\nSELECT text, token_index, lemma, known, vector FROM looked_up"
MEAN_POOL_SQL = _W + "\nSELECT text, vector FROM mean_pool"
MEAN_POOL_SKIP_SQL = _W + "\nSELECT text, vector FROM mean_pool_skip"
TO_VECTORS_SQL = MEAN_POOL_SQL
EMBED_FEATURES_SQL = _W + "\nSELECT * FROM embedded"
ASSEMBLE_FEATURES_SQL = _W + "\nSELECT id, pos, features FROM embedded"
