-- with: order_rows meetup_rows sheet_rows
SELECT k.month, k.store_code, s.store,
       coalesce(v.DU, 0) AS DU, coalesce(m.attendance_count, 0) AS attendance_count,
       coalesce(m.planned_attendance_count, 0) AS planned_attendance_count,
       coalesce(m.attendance_point, 0) AS attendance_point,
       coalesce(m.planned_attendance_point, 0) AS planned_attendance_point,
       coalesce(g.kpi_du, 0.0) AS kpi_du, coalesce(g.kpi_meetup, 0.0) AS kpi_meetup,
       coalesce(g.kpi_shiruru, 0.0) AS kpi_shiruru, coalesce(g.kpi_mcs, 0.0) AS kpi_mcs,
       coalesce(w.viewing, 0) AS viewing, coalesce(b.shiruru_distribution, 0) AS shiruru_distribution
FROM (SELECT month, store_code FROM (
        SELECT date_trunc('month', ordered_at) AS month, store_code FROM order_rows WHERE ordered_at IS NOT NULL
        UNION SELECT date_trunc('month', start_at), store_code FROM meetup_rows WHERE start_at IS NOT NULL
        UNION SELECT CAST(date_trunc('month', date) AS TIMESTAMP), store_code FROM view_rows WHERE date IS NOT NULL
        UNION SELECT date_trunc('month', date), store_code FROM brochure_rows WHERE date IS NOT NULL
        UNION SELECT target_month, store_code FROM monthly_goal_rows)
      WHERE store_code > 0 AND store_code < 500 AND store_code NOT IN (117, 120)) k
LEFT JOIN (SELECT date_trunc('month', ordered_at) AS month, store_code, count(DISTINCT DU_id) AS DU
           FROM order_rows GROUP BY ALL) v USING (month, store_code)
LEFT JOIN (SELECT date_trunc('month', start_at) AS month, store_code, sum(attendance) AS attendance_count,
                  sum(planned_attendance) AS planned_attendance_count,
                  sum(attendance * (pickup_flag + 1)) AS attendance_point,
                  sum(planned_attendance * (pickup_flag + 1)) AS planned_attendance_point
           FROM meetup_rows GROUP BY ALL) m USING (month, store_code)
LEFT JOIN (SELECT CAST(date_trunc('month', date) AS TIMESTAMP) AS month, store_code, sum(viewing) AS viewing
           FROM view_rows GROUP BY ALL) w USING (month, store_code)
LEFT JOIN (SELECT date_trunc('month', date) AS month, store_code, count(*) AS shiruru_distribution
           FROM brochure_rows GROUP BY ALL) b USING (month, store_code)
LEFT JOIN monthly_goal_rows g ON g.target_month = k.month AND g.store_code = k.store_code
LEFT JOIN stores s ON s.store_code = k.store_code
