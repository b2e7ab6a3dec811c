-- with: order_rows report_rows
SELECT coalesce(r.date, o.date) AS date, coalesce(r.store_code, o.store_code) AS store_code,
       coalesce(r.reported_customers, 0) AS reported_customers, coalesce(o.orders, 0) AS orders,
       coalesce(r.reported_customers, 0) - coalesce(o.orders, 0) AS difference
FROM (SELECT CAST("shift-in_at" AS DATE) AS date, store_code, sum(customer_count) AS reported_customers
      FROM report_rows WHERE "shift-in_at" IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL) r
FULL OUTER JOIN (SELECT CAST(ordered_at AS DATE) AS date, store_code, count(*) AS orders FROM order_rows
                 WHERE ordered_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL) o
  ON r.date = o.date AND r.store_code = o.store_code
