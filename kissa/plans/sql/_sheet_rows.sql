view_rows AS (
  SELECT CAST(try_strptime(replace(date, '/', '-'), '%Y-%m-%d') AS DATE) AS date,
         coalesce(viewing, 0) AS viewing, store, coalesce(store_code, 0) AS store_code, content
  FROM view_counts
),
brochure_rows AS (
  SELECT coalesce(b.member_id, 0) AS member_id, b.company, coalesce(s.store_code, 0) AS store_code, b.store,
         b.university, b.faculty, b.grade, b.gender,
         CASE WHEN regexp_matches(b.acted_at, '^\d{4}[-/]\d{1,2}[-/]\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2})?)?$')
              THEN try_strptime(replace(replace(b.acted_at, '/', '-'), 'T', ' '),
                                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END AS date,
         b.bunri
  FROM brochure_actions b LEFT JOIN stores s ON b.store = s.store
  WHERE b.action = 'パンフレットがほしい'
),
goal_distinct AS (
  SELECT DISTINCT store, store_code, target_month, connection_key, connection_number, target_day, day,
         total_goal, du_goal, meetup_goal, shiruru_goal, mcs_goal, holiday, day_off
  FROM daily_targets
),
goal_resolved AS (
  SELECT g.store,
         CASE WHEN (SELECT count(store_code) FROM daily_targets) > 0 THEN coalesce(g.store_code, s.store_code, 0)
              ELSE coalesce(s.store_code, s2.store_code, 0) END AS store_code,
         try_strptime(g.target_month || '/1', '%Y/%m/%d') AS target_month,
         g.connection_key, g.connection_number,
         CAST(try_strptime(replace(g.target_day, '/', '-'), '%Y-%m-%d') AS DATE) AS target_day, g.day,
         coalesce(g.total_goal, 0) AS total_goal, g.du_goal AS DU_goal, g.meetup_goal AS Meetup_goal,
         g.shiruru_goal AS SHIRURU_goal, g.mcs_goal AS MCS_goal
  FROM goal_distinct g
  LEFT JOIN stores s ON regexp_replace(g.store, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') = s.store
  LEFT JOIN stores s2 ON (CASE WHEN ends_with(regexp_replace(g.store, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g'), '店')
                               THEN left(regexp_replace(g.store, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g'),
                                         length(regexp_replace(g.store, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')) - 1)
                               ELSE regexp_replace(g.store, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') || '店' END) = s2.store
),
goal_rows AS (
  SELECT * FROM goal_resolved WHERE target_day IS NOT NULL
),
monthly_goal_rows AS (
  SELECT * FROM (
    SELECT CASE WHEN regexp_matches(target_month, '^\d{4}[-/]\d{1,2}[-/]\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2})?)?$')
                THEN try_strptime(replace(replace(target_month, '/', '-'), 'T', ' '),
                                  ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END AS target_month,
           coalesce(store_code, 0) AS store_code, store, kpi_order, kpi_du, kpi_meetup, kpi_shiruru, kpi_mcs
    FROM monthly_targets) WHERE target_month IS NOT NULL
)
