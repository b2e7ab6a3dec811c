-- with: sheet_rows
SELECT * FROM brochure_rows
