SELECT r.batch_id, r.category AS label, d.code AS dow, p.code AS district, r.x, r.y,
       CAST(year(r.dates) AS INT) AS year, CAST(month(r.dates) AS INT) AS month,
       CAST(day(r.dates) AS INT) AS day, CAST(hour(r.dates) AS INT) AS hour,
       CAST(minute(r.dates) AS INT) AS minute
FROM incident_reports r
JOIN code_book d ON d.feature = 'day_of_week' AND d.value = r.day_of_week
JOIN code_book p ON p.feature = 'pd_district' AND p.value = r.pd_district
WHERE r.dates IS NOT NULL AND r.x IS NOT NULL AND NOT isnan(r.x) AND r.y IS NOT NULL AND NOT isnan(r.y)
  AND r.category IN (SELECT value FROM code_book WHERE feature = 'category')
