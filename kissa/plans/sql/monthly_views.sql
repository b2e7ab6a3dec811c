-- with: sheet_rows
SELECT CAST(date_trunc('month', date) AS TIMESTAMP) AS month, store_code, sum(viewing) AS viewing
FROM view_rows WHERE date IS NOT NULL GROUP BY ALL
