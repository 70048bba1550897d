WITH sizes AS (
  SELECT version, model, feature_set, count(*) AS stored FROM model_store GROUP BY ALL
), complete AS (
  SELECT c.version, c.model, c.feature_set FROM model_commits c JOIN sizes s USING (version, model, feature_set)
  WHERE c.n_rows = s.stored AND c.model = 'bernoulli_nb' AND c.feature_set = 'reduced'
), start AS (
  SELECT m.label, m.n, m.positives FROM model_store m
  JOIN (SELECT max(version) AS version FROM complete) v USING (version)
  WHERE m.model = 'bernoulli_nb' AND m.feature_set = 'reduced'
), new_rows AS (
  SELECT r.category AS label,
         [d.code > 0, p.code > 0, month(r.dates) > 0, day(r.dates) > 0, hour(r.dates) > 0, minute(r.dates) > 0] AS z
  FROM incident_reports r
  JOIN code_book d ON d.feature = 'day_of_week' AND d.value = r.day_of_week
  JOIN code_book p ON p.feature = 'pd_district' AND p.value = r.pd_district
  WHERE r.dates IS NOT NULL AND r.batch_id > (SELECT max(version) FROM complete)
    AND r.category IN (SELECT value FROM code_book WHERE feature = 'category')
), added AS (
  SELECT label, count(*) AS n,
         [count(*) FILTER (WHERE z[1]), count(*) FILTER (WHERE z[2]), count(*) FILTER (WHERE z[3]),
          count(*) FILTER (WHERE z[4]), count(*) FILTER (WHERE z[5]), count(*) FILTER (WHERE z[6])] AS p
  FROM new_rows GROUP BY label
)
SELECT c.value AS label, coalesce(s.n, 0) + coalesce(a.n, 0) AS n,
       list_transform(range(1, 7), lambda j: coalesce(s.positives[j], 0) + coalesce(a.p[j], 0)) AS positives
FROM code_book c LEFT JOIN start s ON s.label = c.value LEFT JOIN added a ON a.label = c.value
WHERE c.feature = 'category'
