SELECT r.batch_id, r.day_of_week, r.pd_district, d.code AS dow, p.code AS district
FROM incident_reports r
LEFT JOIN code_book d ON d.feature = 'day_of_week' AND d.value = r.day_of_week
LEFT JOIN code_book p ON p.feature = 'pd_district' AND p.value = r.pd_district
