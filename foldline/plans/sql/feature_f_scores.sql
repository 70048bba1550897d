WITH addr AS (
  SELECT address, row_number() OVER (ORDER BY address) AS addr
  FROM (SELECT DISTINCT address FROM incident_reports WHERE address IS NOT NULL)
), usable AS (
  SELECT r.category, d.code AS dow, p.code AS district, a.addr, r.x, r.y, year(r.dates) AS year, month(r.dates) AS month,
         day(r.dates) AS day, hour(r.dates) AS hour, minute(r.dates) AS minute
  FROM incident_reports r
  JOIN addr a ON a.address = r.address
  JOIN code_book d ON d.feature = 'day_of_week' AND d.value = r.day_of_week
  JOIN code_book p ON p.feature = 'pd_district' AND p.value = r.pd_district
  JOIN code_book c ON c.feature = 'category' AND c.value = r.category
  WHERE r.dates IS NOT NULL AND r.x IS NOT NULL AND NOT isnan(r.x) AND r.y IS NOT NULL AND NOT isnan(r.y)
), long AS (
  SELECT 1 AS position, 'dow' AS feature, category, CAST(dow AS DOUBLE) AS v FROM usable
  UNION ALL SELECT 2, 'district', category, CAST(district AS DOUBLE) FROM usable
  UNION ALL SELECT 3, 'addr', category, CAST(addr AS DOUBLE) FROM usable
  UNION ALL SELECT 4, 'x', category, CAST(x AS DOUBLE) FROM usable
  UNION ALL SELECT 5, 'y', category, CAST(y AS DOUBLE) FROM usable
  UNION ALL SELECT 6, 'year', category, CAST(year AS DOUBLE) FROM usable
  UNION ALL SELECT 7, 'month', category, CAST(month AS DOUBLE) FROM usable
  UNION ALL SELECT 8, 'day', category, CAST(day AS DOUBLE) FROM usable
  UNION ALL SELECT 9, 'hour', category, CAST(hour AS DOUBLE) FROM usable
  UNION ALL SELECT 10, 'minute', category, CAST(minute AS DOUBLE) FROM usable
), means AS (
  SELECT *, avg(v) OVER (PARTITION BY position) AS overall, avg(v) OVER (PARTITION BY position, category) AS own FROM long
), scores AS (
  SELECT position, feature, count(*) AS n, count(DISTINCT category) AS g, sum((own - overall) ^ 2) AS b, sum((v - own) ^ 2) AS w
  FROM means GROUP BY ALL
), ranked AS (
  SELECT *, (b / (g - 1)) / (w / (n - g)) AS f_score FROM scores
)
SELECT feature, f_score, CAST(row_number() OVER (ORDER BY f_score DESC NULLS LAST, position) AS INT) AS rank,
       row_number() OVER (ORDER BY f_score DESC NULLS LAST, position) <= 6 AND f_score IS NOT NULL AS kept
FROM ranked
