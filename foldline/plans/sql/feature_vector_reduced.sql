SELECT r.batch_id, r.category AS label,
       [CAST(d.code AS DOUBLE), p.code, month(r.dates), day(r.dates), hour(r.dates), minute(r.dates)] AS features
FROM incident_reports r
JOIN code_book d ON d.feature = 'day_of_week' AND d.value = r.day_of_week
JOIN code_book p ON p.feature = 'pd_district' AND p.value = r.pd_district
WHERE r.dates IS NOT NULL
  AND r.category IN (SELECT value FROM code_book WHERE feature = 'category')
