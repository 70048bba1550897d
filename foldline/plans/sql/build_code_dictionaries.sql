WITH vals AS (
  SELECT DISTINCT 'category' AS feature, category AS value FROM incident_reports WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'address', address FROM incident_reports WHERE address IS NOT NULL
  UNION SELECT DISTINCT 'day_of_week', day_of_week FROM incident_reports WHERE day_of_week IS NOT NULL
  UNION SELECT DISTINCT 'pd_district', pd_district FROM incident_reports WHERE pd_district IS NOT NULL
)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) AS INT) AS code
FROM vals
