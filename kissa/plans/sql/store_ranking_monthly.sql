-- with: order_rows
SELECT month, rank, store_code, DU FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY DU DESC, store_code) AS rank FROM (
    SELECT date_trunc('month', ordered_at) AS month, store_code, count(DISTINCT DU_id) AS DU
    FROM order_rows WHERE ordered_at IS NOT NULL AND store_code > 0 AND store_code < 500
      AND store_code NOT IN (117, 120)
    GROUP BY ALL))
WHERE rank <= 5
