-- with: order_rows
SELECT store_code, CAST(isodow(ordered_at) AS BIGINT) AS weekday, CAST(hour(ordered_at) AS BIGINT) AS hour,
       count(*) AS orders
FROM order_rows WHERE store_code IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL
