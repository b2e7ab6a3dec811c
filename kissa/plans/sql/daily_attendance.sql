-- with: meetup_rows
SELECT CAST(start_at AS DATE) AS date, store_code, sum(attendance) AS attendance,
       sum(planned_attendance) AS planned_attendance, count(*) AS cancell
FROM meetup_rows WHERE start_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL
