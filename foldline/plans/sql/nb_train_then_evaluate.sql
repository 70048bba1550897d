WITH rows AS (
  SELECT r.batch_id, r.category AS label,
         [d.code > 0, p.code > 0, month(r.dates) > 0, day(r.dates) > 0,
          hour(r.dates) > 0, minute(r.dates) > 0] AS z
  FROM incident_reports r
  JOIN code_book d ON d.feature = 'day_of_week' AND d.value = r.day_of_week
  JOIN code_book p ON p.feature = 'pd_district' AND p.value = r.pd_district
  WHERE r.dates IS NOT NULL
    AND r.category IN (SELECT value FROM code_book WHERE feature = 'category')
), model AS (
  SELECT c.value AS label, count(t.label) AS n,
         [count(*) FILTER (WHERE t.z[1]), count(*) FILTER (WHERE t.z[2]), count(*) FILTER (WHERE t.z[3]),
          count(*) FILTER (WHERE t.z[4]), count(*) FILTER (WHERE t.z[5]), count(*) FILTER (WHERE t.z[6])] AS pos
  FROM code_book c LEFT JOIN (SELECT * FROM rows WHERE batch_id < 48) t ON t.label = c.value
  WHERE c.feature = 'category' GROUP BY c.value
), scored AS (
  SELECT e.batch_id, e.label AS actual, m.label,
         ln(m.n / (SELECT sum(n) FROM model))
         + sum(CASE WHEN e.z[j] THEN ln((m.pos[j] + 1) / (m.n + 2)) ELSE ln(1 - (m.pos[j] + 1) / (m.n + 2)) END)
           AS score, e.rid
  FROM (SELECT *, row_number() OVER () AS rid FROM rows WHERE batch_id >= 48) e
  CROSS JOIN model m CROSS JOIN range(1, 7) AS j(j)
  WHERE m.n > 0
  GROUP BY e.batch_id, e.label, m.label, m.n, e.rid
), best AS (
  SELECT batch_id, actual, label AS predicted
  FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, label) AS k FROM scored)
  WHERE k = 1
), acc AS (
  SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS n_correct,
         count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
  FROM best GROUP BY batch_id
)
SELECT batch_id, n, n_correct, accuracy, avg(accuracy) OVER () AS mean_accuracy FROM acc
