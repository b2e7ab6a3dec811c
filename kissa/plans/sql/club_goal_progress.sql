-- with: meetup_rows
SELECT bukatsu_id, any_value(bukatsu) AS bukatsu,
       CAST(year(start_at) - CASE WHEN month(start_at) < 4 THEN 1 ELSE 0 END AS BIGINT) AS fiscal_year,
       sum(attendance) AS attended, any_value(goal_attendance) AS goal_attendance,
       CASE WHEN any_value(goal_attendance) IS NULL OR any_value(goal_attendance) = 0 THEN NULL
            ELSE sum(attendance) / any_value(goal_attendance) END AS progress
FROM meetup_rows WHERE bukatsu IS NOT NULL AND start_at IS NOT NULL GROUP BY bukatsu_id, 3
