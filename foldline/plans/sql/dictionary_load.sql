SELECT value, code FROM code_book WHERE feature = 'pd_district'
