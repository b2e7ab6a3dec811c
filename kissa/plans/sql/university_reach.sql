-- with: order_rows
SELECT CAST(year(ordered_at) - CASE WHEN month(ordered_at) < 4 THEN 1 ELSE 0 END AS BIGINT) AS fiscal_year,
       store_code, university, count(DISTINCT connected_id) AS persons, count(*) AS orders
FROM order_rows WHERE store_code IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL
