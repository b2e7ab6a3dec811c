-- with: event_rows meetup_rows
SELECT coalesce(e.event_id, m.event_id) AS event_id, e.event_attendance, m.reservation_attendance,
       e.event_attendance - m.reservation_attendance AS diff
FROM (SELECT event_id, max(student_attendance) AS event_attendance FROM event_rows GROUP BY ALL) e
FULL OUTER JOIN (SELECT event_id, sum(attendance) AS reservation_attendance FROM meetup_rows GROUP BY ALL) m
  ON e.event_id IS NOT DISTINCT FROM m.event_id
