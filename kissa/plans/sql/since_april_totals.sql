-- with: order_rows meetup_rows
SELECT p.connected_id,
       coalesce((SELECT count(DISTINCT o.DU_id) FROM order_rows o WHERE o.connected_id = p.connected_id
                   AND o.ordered_at >= a.anchor), 0) AS visit_since_april,
       coalesce((SELECT sum(m.attendance) FROM meetup_rows m WHERE m.connected_id = p.connected_id
                   AND m.start_at >= a.anchor), 0) AS attendance_since_april
FROM (SELECT connected_id FROM order_rows WHERE connected_id IS NOT NULL
      UNION SELECT connected_id FROM meetup_rows WHERE connected_id IS NOT NULL) p,
     (SELECT make_timestamp(year(max(ordered_at)), 4, 1, 0, 0, 0) AS anchor FROM order_rows) a
