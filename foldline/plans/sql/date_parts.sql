SELECT batch_id, dates, CAST(year(dates) AS INT) AS year, CAST(month(dates) AS INT) AS month,
       CAST(day(dates) AS INT) AS day, CAST(hour(dates) AS INT) AS hour,
       CAST(minute(dates) AS INT) AS minute
FROM incident_reports
