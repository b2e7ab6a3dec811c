-- with: order_rows meetup_rows sheet_rows
SELECT k.date, k.store_code, s.store,
       coalesce(v.visit_total, 0) AS visit_total, coalesce(v.visit_du, 0) AS visit_du,
       coalesce(m.attendance, 0) AS attendance, coalesce(m.planned_attendance, 0) AS planned_attendance,
       coalesce(m.cancell, 0) AS cancell, coalesce(w.viewing, 0) AS viewing,
       coalesce(g.total_goal, 0.0) AS total_goal, coalesce(g.DU_goal, 0.0) AS DU_goal,
       coalesce(g.Meetup_goal, 0.0) AS Meetup_goal, coalesce(g.SHIRURU_goal, 0.0) AS SHIRURU_goal,
       coalesce(g.MCS_goal, 0.0) AS MCS_goal
FROM (SELECT date, store_code FROM (
        SELECT CAST(ordered_at AS DATE) AS date, store_code FROM order_rows WHERE ordered_at IS NOT NULL
        UNION SELECT CAST(start_at AS DATE), store_code FROM meetup_rows WHERE start_at IS NOT NULL
        UNION SELECT date, store_code FROM view_rows WHERE date IS NOT NULL
        UNION SELECT target_day, store_code FROM goal_rows)
      WHERE store_code > 0 AND store_code < 500 AND store_code NOT IN (117, 120)) k
LEFT JOIN (SELECT CAST(ordered_at AS DATE) AS date, store_code, count(connected_id) AS visit_total,
                  count(DISTINCT connected_id) AS visit_du FROM order_rows GROUP BY ALL) v USING (date, store_code)
LEFT JOIN (SELECT CAST(start_at AS DATE) AS date, store_code, sum(attendance) AS attendance,
                  sum(planned_attendance) AS planned_attendance, count(*) AS cancell FROM meetup_rows GROUP BY ALL) m
  USING (date, store_code)
LEFT JOIN (SELECT date, store_code, sum(viewing) AS viewing FROM view_rows GROUP BY ALL) w USING (date, store_code)
LEFT JOIN goal_rows g ON g.target_day = k.date AND g.store_code = k.store_code
LEFT JOIN stores s ON s.store_code = k.store_code
