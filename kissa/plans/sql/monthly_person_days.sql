-- with: order_rows
SELECT date_trunc('month', ordered_at) AS month, store_code, count(DISTINCT DU_id) AS DU
FROM order_rows WHERE ordered_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL
