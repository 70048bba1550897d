WITH sizes AS (
  SELECT version, model, feature_set, count(*) AS stored FROM model_store GROUP BY ALL
), complete AS (
  SELECT c.version, c.model, c.feature_set FROM model_commits c JOIN sizes s USING (version, model, feature_set)
  WHERE c.n_rows = s.stored
), newest AS (
  SELECT model, feature_set, max(version) AS version FROM complete GROUP BY ALL
), latest AS (
  SELECT m.* FROM model_store m JOIN newest n USING (model, feature_set, version)
  WHERE m.feature_set = 'reduced'
), nb AS (
  SELECT label, n, positives, sum(n) OVER () AS total FROM latest WHERE model = 'bernoulli_nb'
), recs AS (
  SELECT row_number() OVER () AS rid, r.batch_id, r.category AS actual,
         [CAST(d.code AS DOUBLE), p.code, month(r.dates), day(r.dates), hour(r.dates), minute(r.dates)] AS x
  FROM incident_reports r
  JOIN code_book d ON d.feature = 'day_of_week' AND d.value = r.day_of_week
  JOIN code_book p ON p.feature = 'pd_district' AND p.value = r.pd_district
  WHERE r.dates IS NOT NULL AND r.category IN (SELECT value FROM code_book WHERE feature = 'category')
), nb_scores AS (
  SELECT r.rid, 'bernoulli_nb' AS model, m.label,
         CASE WHEN m.n = 0 THEN NULL ELSE ln(m.n / m.total) + list_sum(list_transform(range(1, 7), lambda j:
           CASE WHEN r.x[j] > 0 THEN ln((m.positives[j] + 1) / (m.n + 2)) ELSE ln(1 - (m.positives[j] + 1) / (m.n + 2)) END))
         END AS score
  FROM recs r, nb m
), lin_scores AS (
  SELECT r.rid, m.model, m.label,
         list_sum(list_transform(range(1, 7), lambda j: r.x[j] * m.weights[j])) + m.intercept AS score
  FROM recs r, latest m WHERE m.model IN ('sgd', 'passive_aggressive')
), all_scores AS (
  SELECT * FROM nb_scores UNION ALL SELECT * FROM lin_scores
), best AS (
  SELECT rid, model, label AS predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY rid, model ORDER BY score DESC NULLS LAST, label) AS k
    FROM all_scores WHERE score IS NOT NULL) WHERE k = 1
)
SELECT b.model, r.actual, b.predicted, count(*) AS rows
FROM best b JOIN recs r USING (rid) GROUP BY b.model, r.actual, b.predicted
