-- with: order_rows
SELECT CAST(ordered_at AS DATE) AS date, store_code, count(connected_id) AS visit_total,
       count(DISTINCT connected_id) AS visit_du
FROM order_rows WHERE ordered_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL
