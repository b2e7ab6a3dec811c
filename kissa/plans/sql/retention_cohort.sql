-- with: order_rows
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, m.m) AS BIGINT) AS month_offset,
       any_value(z.cohort_size) AS cohort_size, count(*) AS active_persons
FROM (SELECT DISTINCT connected_id, CAST(date_trunc('month', ordered_at) AS DATE) AS m FROM order_rows
      WHERE connected_id IS NOT NULL AND ordered_at IS NOT NULL) m
JOIN (SELECT connected_id, CAST(date_trunc('month', min(ordered_at)) AS DATE) AS cohort_month FROM order_rows
      WHERE connected_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL) f USING (connected_id)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
        SELECT connected_id, CAST(date_trunc('month', min(ordered_at)) AS DATE) AS cohort_month FROM order_rows
        WHERE connected_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL) GROUP BY ALL) z USING (cohort_month)
GROUP BY 1, 2
