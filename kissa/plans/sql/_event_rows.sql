event_kept AS (
  SELECT e.* REPLACE (
           CASE WHEN regexp_matches(e.event_day, '^\d{4}[-/]\d{1,2}[-/]\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2})?)?$')
                THEN CAST(try_strptime(replace(replace(e.event_day, '/', '-'), 'T', ' '),
                                       ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) END AS event_day),
         CASE WHEN e.source = 'sheet' THEN 1 ELSE 0 END AS src, coalesce(e.file_name, '') AS f
  FROM hosted_events e
  WHERE NOT (e.source = 'sheet' AND e.event_id IS NULL)
),
event_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id, event_day, start_time, end_time, company, store, status, event_type,
                   company_attendance, student_attendance_max, target, meetup_type, student_reserved,
                   student_attendance, created_at, canceled_at, pickup
      ORDER BY src, f, line_no) AS rn
    FROM event_kept) WHERE rn = 1
),
event_rows AS (
  SELECT event_id, company, store, status, event_type, company_attendance, student_attendance_max, target,
         CASE meetup_type WHEN 'オンラインMeetup (自宅から参加)' THEN 'オンライン' WHEN 'Meetup (店舗開催)' THEN '対面'
              ELSE meetup_type END AS meetup_type,
         student_reserved, student_attendance,
         try_strptime(replace(created_at, '/', '-'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS created_at,
         try_strptime(replace(canceled_at, '/', '-'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS canceled_at,
         pickup, start_at,
         coalesce(CASE WHEN regexp_matches(end_time, '^\d{1,2}:\d{2}$')
                       THEN try_strptime(strftime(event_day, '%Y-%m-%d') || ' ' || end_time, '%Y-%m-%d %H:%M') END,
                  start_at + INTERVAL 1 HOUR) AS end_at
  FROM (SELECT *, CASE WHEN regexp_matches(start_time, '^\d{1,2}:\d{2}$')
                       THEN try_strptime(strftime(event_day, '%Y-%m-%d') || ' ' || start_time, '%Y-%m-%d %H:%M') END AS start_at
        FROM event_dedup)
  WHERE start_at IS NOT NULL
)
