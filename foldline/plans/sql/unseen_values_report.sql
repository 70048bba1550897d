WITH vals AS (
  SELECT 'incident_reports' AS source, 'category' AS feature, category AS value FROM incident_reports
  UNION ALL SELECT 'incident_reports', 'day_of_week', day_of_week FROM incident_reports
  UNION ALL SELECT 'incident_reports', 'pd_district', pd_district FROM incident_reports
  UNION ALL SELECT 'incident_queries', 'day_of_week', day_of_week FROM incident_queries
  UNION ALL SELECT 'incident_queries', 'pd_district', pd_district FROM incident_queries
)
SELECT source, feature, value, count(*) AS rows
FROM vals v
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_book c WHERE c.feature = v.feature AND c.value = v.value)
GROUP BY source, feature, value
