-- with: sheet_rows
SELECT date_trunc('month', date) AS month, store_code, count(*) AS shiruru_distribution
FROM brochure_rows WHERE date IS NOT NULL GROUP BY ALL
