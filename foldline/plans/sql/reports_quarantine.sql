SELECT r.*,
  CASE
    WHEN r.dates IS NULL OR r.category IS NULL OR r.descript IS NULL OR r.day_of_week IS NULL
      OR r.pd_district IS NULL OR r.resolution IS NULL OR r.address IS NULL OR r.x IS NULL OR r.y IS NULL
      THEN 'null_field'
    WHEN isnan(r.x) OR isnan(r.y) THEN 'nan_coordinate'
    WHEN r.day_of_week NOT IN (SELECT value FROM code_book WHERE feature = 'day_of_week')
      OR r.pd_district NOT IN (SELECT value FROM code_book WHERE feature = 'pd_district') THEN 'unknown_code'
    WHEN r.category NOT IN (SELECT value FROM code_book WHERE feature = 'category') THEN 'unknown_label'
  END AS reject_reason
FROM incident_reports r
