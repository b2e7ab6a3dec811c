-- with: order_rows meetup_rows anchor
SELECT u.*, s.store FROM (
  SELECT coalesce(o.connected_id, m.connected_id) AS connected_id,
         coalesce(o.visit, 0) AS visit, o.first_ordered_at, o.last_ordered_at,
         CASE WHEN o.connected_id IS NOT NULL THEN coalesce(oa.visit_since_april, 0) END AS visit_since_april,
         coalesce(m.attendance, 0) AS attendance, coalesce(m.cancel, 0) AS cancel,
         m.first_event_datetime, m.last_event_datetime,
         CASE WHEN m.connected_id IS NOT NULL THEN coalesce(ma.attendance_since_april, 0) END AS attendance_since_april,
         coalesce(m.university, o.university) AS university, coalesce(m.faculty, o.faculty) AS faculty,
         coalesce(m.grade, o.grade) AS grade, coalesce(m.store_code, o.store_code, 0) AS store_code
  FROM ({user_visit_profile}) o
  FULL OUTER JOIN ({user_attendance_profile}) m ON o.connected_id = m.connected_id
  LEFT JOIN (SELECT connected_id, count(DISTINCT DU_id) AS visit_since_april FROM order_rows, anchor
             WHERE ordered_at >= anchor.t GROUP BY ALL) oa ON oa.connected_id = o.connected_id
  LEFT JOIN (SELECT connected_id, sum(attendance) AS attendance_since_april FROM meetup_rows, anchor
             WHERE start_at >= anchor.t GROUP BY ALL) ma ON ma.connected_id = m.connected_id) u
LEFT JOIN stores s ON s.store_code = u.store_code
WHERE u.store_code < 500
