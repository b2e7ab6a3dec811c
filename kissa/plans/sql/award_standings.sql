-- with: order_rows meetup_rows sheet_rows
SELECT strftime(s, '%Y%m') AS period_start, strftime(t - INTERVAL 1 DAY, '%Y%m') AS period_end, feed, store_code,
       CAST(points AS BIGINT) AS points, CAST(pending AS BIGINT) AS pending, is_final,
       (SELECT 1 + count(*) FROM unnest(everyone) x(o) WHERE o.points > r.points) AS rank,
       (SELECT 1 + count(*) FROM unnest(everyone) x(o) WHERE o.points > r.points + r.pending) AS best_rank,
       (SELECT 1 + count(*) FROM unnest(everyone) x(o)
        WHERE o.code <> r.store_code AND o.points + o.pending > r.points) AS worst_rank
FROM (
  SELECT *, list({'code': store_code, 'points': points, 'pending': pending}) OVER (PARTITION BY s, t, feed) AS everyone
  FROM (
    SELECT s, t, feed, c.store_code, coalesce(sum(f.points), 0) AS points, coalesce(sum(f.pending), 0) AS pending,
           CASE feed WHEN 'orders' THEN coalesce((SELECT max(ordered_at) FROM order_rows WHERE store_code < 500) >= t, false)
                     WHEN 'views' THEN coalesce((SELECT max(date) FROM view_rows) >= t, false)
                     ELSE NOT EXISTS (SELECT 1 FROM meetup_rows
                                      WHERE planned_attendance = 1 AND start_at >= s AND start_at < t) END AS is_final
    FROM (SELECT m AS s, m + INTERVAL 3 MONTH AS t FROM (
            SELECT unnest(generate_series(date_trunc('month', min(ordered_at)),
                                          date_trunc('month', max(ordered_at)) - INTERVAL 2 MONTH, INTERVAL 1 MONTH)) AS m
            FROM order_rows WHERE store_code < 500)) p
    CROSS JOIN (SELECT unnest(['orders', 'reservations', 'views']) AS feed) k
    CROSS JOIN (SELECT DISTINCT store_code FROM stores
                WHERE store_code > 0 AND store_code < 500 AND store_code NOT IN (117, 120)) c
    LEFT JOIN (
      SELECT 'orders' AS of_feed, ordered_at AS at, store_code, 1 AS points, 0 AS pending
      FROM (SELECT min(ordered_at) AS ordered_at, store_code FROM order_rows WHERE DU_id IS NOT NULL GROUP BY DU_id, store_code)
      UNION ALL
      SELECT 'reservations', start_at, store_code, attendance * (pickup_flag + 1), planned_attendance * (pickup_flag + 1)
      FROM meetup_rows
      UNION ALL
      SELECT 'views', date, store_code, viewing, 0 FROM view_rows) f
    ON f.of_feed = feed AND f.store_code = c.store_code AND f.at >= s AND f.at < t
    GROUP BY ALL)) r
