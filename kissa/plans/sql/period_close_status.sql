-- with: order_rows meetup_rows sheet_rows period
SELECT 'orders' AS feed, max(ordered_at) AS observed_at, coalesce(max(ordered_at) >= any_value(period.t), false) AS is_final,
       CAST(NULL AS BIGINT) AS pending_count, CAST(NULL AS BIGINT) AS pending_points
FROM period LEFT JOIN order_rows ON ordered_at >= period.s AND store_code < 500
UNION ALL
SELECT 'views', CAST(max(date) AS TIMESTAMP), coalesce(CAST(max(date) AS TIMESTAMP) >= any_value(period.t), false),
       NULL, NULL
FROM period LEFT JOIN view_rows ON date >= CAST(period.s AS DATE)
UNION ALL
SELECT 'reservations',
       min(start_at) FILTER (WHERE planned_attendance = 1 AND start_at >= period.s),
       coalesce(min(start_at) FILTER (WHERE planned_attendance = 1 AND start_at >= period.s) >= any_value(period.t), true),
       count(*) FILTER (WHERE planned_attendance = 1 AND start_at >= period.s AND start_at < period.t),
       coalesce(sum(1 + pickup_flag) FILTER (WHERE planned_attendance = 1 AND start_at >= period.s AND start_at < period.t), 0)
FROM period LEFT JOIN meetup_rows ON true
