-- with: event_rows
SELECT CAST(date_trunc('month', e.start_at) AS DATE) AS month, s.store_code, count(*) AS events,
       sum(e.student_attendance_max) AS capacity, sum(coalesce(e.student_reserved, 0)) AS reserved,
       sum(e.student_attendance) AS attended,
       CASE WHEN sum(e.student_attendance_max) = 0 THEN NULL
            ELSE sum(e.student_attendance) / sum(e.student_attendance_max) END AS fill_rate
FROM event_rows e JOIN stores s ON e.store = s.store
WHERE e.status = '開催済み' GROUP BY ALL
