SELECT value AS label, CAST(row_number() OVER (ORDER BY value) AS INT) AS position
FROM code_book WHERE feature = 'category'
