-- with: order_rows sheet_rows
SELECT feed, store_code, min(day) AS first_day, max(day) AS last_day, count(*) AS open_days
FROM (
  SELECT o.feed, o.store_code, o.day,
         (SELECT max(d.date) FROM (SELECT 'orders' AS feed, date, store_code FROM ({daily_visits})
                                   UNION ALL SELECT 'views', date, store_code FROM ({daily_views})) d
          WHERE d.feed = o.feed AND d.store_code = o.store_code AND d.date < o.day) AS data_before
  FROM (SELECT f.feed, g.store_code, g.day, f.latest
        FROM (SELECT coalesce(t.store_code, s.store_code) AS store_code,
                     CAST(try_strptime(replace(t.target_day, '/', '-'), '%Y-%m-%d') AS DATE) AS day
              FROM daily_targets t
              LEFT JOIN stores s ON regexp_replace(t.store, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') = s.store
              GROUP BY ALL HAVING count(t.holiday) = 0 AND count(t.day_off) = 0) g
        CROSS JOIN (SELECT 'orders' AS feed, max(date) AS latest FROM ({daily_visits})
                    WHERE store_code > 0 AND store_code < 500 AND store_code NOT IN (117, 120)
                    UNION ALL
                    SELECT 'views', max(date) FROM ({daily_views})
                    WHERE store_code > 0 AND store_code < 500 AND store_code NOT IN (117, 120)) f
        WHERE g.store_code > 0 AND g.store_code < 500 AND g.store_code NOT IN (117, 120) AND g.day <= f.latest) o
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT 'orders' AS feed, date, store_code FROM ({daily_visits})
                                   UNION ALL SELECT 'views', date, store_code FROM ({daily_views})) d
                    WHERE d.feed = o.feed AND d.store_code = o.store_code AND d.date = o.day))
GROUP BY feed, store_code, data_before
