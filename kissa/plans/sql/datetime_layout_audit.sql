SELECT table_name, column_name, count(*) AS total_rows, count(*) FILTER (WHERE v IS NULL) AS null_rows,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT ok) AS unreadable_rows
FROM (
  SELECT t, c, v, CASE WHEN c = 'end_time'
           THEN coalesce(regexp_matches(v, '^\d{1,2}:\d{2}$') AND try_cast(split_part(v, ':', 1) AS INT) < 24
                         AND try_cast(split_part(v, ':', 2) AS INT) < 60, false)
           ELSE coalesce(regexp_matches(v, '^\d{4}[-/]\d{1,2}[-/]\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2})?)?$')
                AND try_strptime(replace(replace(v, '/', '-'), 'T', ' '),
                                 ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) IS NOT NULL, false) END AS ok,
         t AS table_name, c AS column_name
  FROM (SELECT 'drink_orders' AS t, 'registered_at' AS c, registered_at AS v FROM drink_orders
        UNION ALL SELECT 'meetup_reservations', 'event_day', event_day FROM meetup_reservations
        UNION ALL SELECT 'hosted_events', 'event_day', event_day FROM hosted_events
        UNION ALL SELECT 'hosted_events', 'end_time', end_time FROM hosted_events
        UNION ALL SELECT 'hosted_events', 'created_at', created_at FROM hosted_events
        UNION ALL SELECT 'view_counts', 'date', date FROM view_counts
        UNION ALL SELECT 'brochure_actions', 'acted_at', acted_at FROM brochure_actions
        UNION ALL SELECT 'daily_targets', 'target_day', target_day FROM daily_targets
        UNION ALL SELECT 'monthly_targets', 'target_month', target_month FROM monthly_targets))
GROUP BY ALL
