-- with: order_rows
SELECT month, store_code, drink, orders, orders / sum(orders) OVER (PARTITION BY month, store_code) AS share
FROM (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, store_code, drink, count(*) AS orders
      FROM order_rows WHERE store_code IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL)
