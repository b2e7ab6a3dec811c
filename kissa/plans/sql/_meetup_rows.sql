meetup_kept AS (
  SELECT r.* REPLACE (
           CASE WHEN regexp_matches(r.event_day, '^\d{4}[-/]\d{1,2}[-/]\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2})?)?$')
                THEN CAST(try_strptime(replace(replace(r.event_day, '/', '-'), 'T', ' '),
                                       ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) END AS event_day),
         CASE WHEN r.source = 'sheet' THEN 1 ELSE 0 END AS src, coalesce(r.file_name, '') AS f
  FROM meetup_reservations r
  WHERE NOT (r.source = 'sheet'
             AND EXISTS (SELECT 1 FROM meetup_exclusions x WHERE x.meetup_id = r.event_id))
),
meetup_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id, event_day, event_time, connected_id, member_id, store, company, meetup_type,
                   status, cancel_note, reservation_reason, grade, enrollment_year_month, reservation_day,
                   graduation_year_month, university, bunri, faculty, major, gender, hometown, satisfaction,
                   reservation_way, pickup, bukatsu_id
      ORDER BY src, f, line_no) AS rn
    FROM meetup_kept) WHERE rn = 1
),
club_last AS (
  SELECT CAST(CAST(bukatsu_id AS BIGINT) AS VARCHAR) AS bukatsu_id, bukatsu, goal_attendance FROM (
    SELECT *, row_number() OVER (PARTITION BY CAST(bukatsu_id AS BIGINT) ORDER BY sheet_row DESC) AS rn
    FROM clubs WHERE bukatsu_id IS NOT NULL) WHERE rn = 1
),
meetup_rows AS (
  SELECT m.*,
         coalesce(strftime(m.start_at, '%Y-%m-%d %H:%M:%S'), 'NaT') || '_' || CAST(m.event_id AS VARCHAR) || '_'
           || coalesce(m.connected_id, 'nan') AS reservation_id,
         m.start_at + INTERVAL 1 HOUR AS end_at,
         c.bukatsu, c.goal_attendance
  FROM (
    SELECT d.* EXCLUDE (meetup_type, bukatsu_id),
           try_strptime(strftime(d.event_day, '%Y-%m-%d') || ' '
                        || nullif(regexp_extract(d.event_time, '(\d{2}:\d{2}:\d{2})', 1), ''),
                        '%Y-%m-%d %H:%M:%S') AS start_at,
           s.store_code,
           CASE d.meetup_type WHEN 'オンラインMeetup' THEN 'オンライン' WHEN 'Meetup (店舗開催)' THEN '対面'
                ELSE d.meetup_type END AS meetup_type,
           CASE WHEN d.status = '参加' THEN 1 ELSE 0 END AS attendance,
           CASE WHEN d.status = '参加予定' AND coalesce(d.cancel_note, '') NOT IN ('キャンセル', '無断欠席')
                THEN 1 ELSE 0 END AS planned_attendance,
           CASE WHEN d.status = 'キャンセル' OR (d.status = '参加予定' AND d.cancel_note = 'キャンセル')
                THEN 1 ELSE 0 END AS cancell,
           CASE WHEN d.status = '無断欠席' OR (d.status = '参加予定' AND d.cancel_note = '無断欠席')
                THEN 1 ELSE 0 END AS no_show,
           CASE WHEN d.pickup = '注力している' THEN 1 ELSE 0 END AS pickup_flag,
           regexp_replace(d.bukatsu_id, '^(\d+)\.0+$', '\1') AS bukatsu_id
    FROM meetup_dedup d LEFT JOIN stores s ON d.store = s.store) m
  LEFT JOIN club_last c ON m.bukatsu_id = c.bukatsu_id
)
