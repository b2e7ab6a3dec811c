-- with: order_rows meetup_rows
SELECT CAST(date_trunc('month', m.start_at) AS DATE) AS month, m.store_code, count(*) AS attended,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM order_rows o WHERE o.connected_id = m.connected_id AND o.store_code = m.store_code
           AND o.ordered_at > m.start_at AND o.ordered_at <= m.start_at + INTERVAL 30 DAY)) AS converted
FROM meetup_rows m
WHERE m.attendance = 1 AND m.connected_id IS NOT NULL AND m.start_at IS NOT NULL AND m.store_code IS NOT NULL
GROUP BY ALL
