-- with: sheet_rows
SELECT date, viewing, store, store_code, content FROM view_rows
