-- with: order_rows meetup_rows
SELECT feed, CASE WHEN src = 1 THEN 'sheet' ELSE f END AS batch, month, store_code,
       CAST(sum(gain) OVER w - gain AS BIGINT) AS value_before, CAST(sum(gain) OVER w AS BIGINT) AS value_after
FROM (
  SELECT 'order' AS feed, date_trunc('month', ordered_at) AS month, store_code, src, f, count(*) AS gain FROM (
    SELECT *, row_number() OVER (PARTITION BY DU_id ORDER BY src, f, line_no) AS n FROM order_rows
    WHERE DU_id IS NOT NULL AND ordered_at IS NOT NULL AND store_code IS NOT NULL)
  WHERE n = 1 GROUP BY ALL
  UNION ALL
  SELECT 'meetup', date_trunc('month', start_at), store_code, src, f, sum(attendance * (pickup_flag + 1))
  FROM meetup_rows WHERE start_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL)
WHERE gain > 0
WINDOW w AS (PARTITION BY feed, month, store_code ORDER BY src, f)
