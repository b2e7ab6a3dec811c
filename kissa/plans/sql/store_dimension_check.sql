SELECT 'store' AS kind, store AS value, count(*) AS occurrences FROM stores GROUP BY store
HAVING count(*) > 1 OR store IS NULL
UNION ALL
SELECT 'store_code', CAST(store_code AS VARCHAR), count(*) FROM stores GROUP BY store_code
HAVING count(*) > 1 OR store_code IS NULL
