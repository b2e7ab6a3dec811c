-- with: order_rows meetup_rows period
SELECT store_code, false AS is_total, count(*) AS pending_count, sum(1 + pickup_flag) AS pending_points
FROM meetup_rows, period
WHERE planned_attendance = 1 AND start_at >= period.s AND start_at < period.t
GROUP BY store_code
UNION ALL
SELECT NULL, true, count(*), coalesce(sum(1 + pickup_flag), 0)
FROM meetup_rows, period
WHERE planned_attendance = 1 AND start_at >= period.s AND start_at < period.t
