SELECT batch_id, category, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS share
FROM incident_reports
WHERE category IS NOT NULL
GROUP BY batch_id, category
