-- with: order_rows
SELECT gap_days, count(*) AS occurrences FROM (
  SELECT CAST(d - lag(d) OVER (PARTITION BY connected_id ORDER BY d) AS BIGINT) AS gap_days FROM (
    SELECT DISTINCT connected_id, CAST(ordered_at AS DATE) AS d FROM order_rows
    WHERE connected_id IS NOT NULL AND ordered_at IS NOT NULL))
WHERE gap_days IS NOT NULL GROUP BY ALL
