-- with: sheet_rows
SELECT date, store_code, sum(viewing) AS viewing FROM view_rows WHERE date IS NOT NULL GROUP BY ALL
