WITH rows AS (
  SELECT r.batch_id, d.code AS dow, p.code AS district, r.x, r.y, year(r.dates) AS year,
         month(r.dates) AS month, day(r.dates) AS day, hour(r.dates) AS hour, minute(r.dates) AS minute
  FROM incident_reports r
  JOIN code_book d ON d.feature = 'day_of_week' AND d.value = r.day_of_week
  JOIN code_book p ON p.feature = 'pd_district' AND p.value = r.pd_district
  WHERE r.dates IS NOT NULL AND r.x IS NOT NULL AND NOT isnan(r.x) AND r.y IS NOT NULL AND NOT isnan(r.y)
    AND r.category IN (SELECT value FROM code_book WHERE feature = 'category')
), v AS (
  SELECT batch_id, count(*) AS n, var_samp(dow) AS dow, var_samp(district) AS district,
         var_samp(x) AS x, var_samp(y) AS y, var_samp(year) AS year, var_samp(month) AS month,
         var_samp(day) AS day, var_samp(hour) AS hour, var_samp(minute) AS minute
  FROM rows GROUP BY batch_id
)
SELECT batch_id, feature, n, variance
FROM v UNPIVOT INCLUDE NULLS (variance FOR feature IN (dow, district, x, y, year, month, day, hour, minute))
