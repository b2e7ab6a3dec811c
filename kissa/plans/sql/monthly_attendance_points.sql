-- with: meetup_rows
SELECT date_trunc('month', start_at) AS month, store_code, sum(attendance) AS attendance_count,
       sum(planned_attendance) AS planned_attendance_count, sum(attendance * (pickup_flag + 1)) AS attendance_point,
       sum(planned_attendance * (pickup_flag + 1)) AS planned_attendance_point
FROM meetup_rows WHERE start_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL
