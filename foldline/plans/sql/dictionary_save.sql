SELECT feature, value, code FROM code_book
