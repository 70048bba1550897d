SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, address) AS INT) AS rank, address,
       count(*) AS rows,
       count(*) / (SELECT count(*) FROM incident_reports WHERE address IS NOT NULL) AS share
FROM incident_reports
WHERE address IS NOT NULL
GROUP BY address
ORDER BY rows DESC, address
LIMIT 20
