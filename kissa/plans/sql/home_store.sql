-- with: meetup_rows
SELECT p.connected_id, b.store_code, coalesce(b.n, 0) AS reservations
FROM (SELECT DISTINCT connected_id FROM meetup_rows WHERE connected_id IS NOT NULL) p
LEFT JOIN (SELECT connected_id, store_code, n FROM (
    SELECT connected_id, store_code, n,
           row_number() OVER (PARTITION BY connected_id ORDER BY n DESC, store_code) AS rk
    FROM (SELECT connected_id, store_code, count(*) AS n FROM meetup_rows
          WHERE connected_id IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL)) WHERE rk = 1) b
USING (connected_id)
