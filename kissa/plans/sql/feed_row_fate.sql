-- with: order_rows meetup_rows event_rows
SELECT feed, CASE WHEN src = 1 THEN 'sheet' ELSE 'archive' END AS source, nullif(f, '') AS file_name, line_no,
       coalesce(early, CASE WHEN n > 1 THEN 'duplicate' END, late, 'published') AS fate,
       CASE WHEN early IS NULL AND n > 1 THEN CASE WHEN kept.src = 1 THEN 'sheet' ELSE 'archive' END END AS kept_source,
       CASE WHEN early IS NULL AND n > 1 THEN nullif(kept.f, '') END AS kept_file_name,
       CASE WHEN early IS NULL AND n > 1 THEN kept.line_no END AS kept_line_no
FROM (
  SELECT 'order' AS feed, p.src, p.f, p.line_no, NULL AS early,
         CASE WHEN s.store_code IS NULL THEN 'unmapped_store' WHEN s.store_code >= 500 THEN 'out_of_scope' END AS late,
         row_number() OVER w AS n, first({'src': p.src, 'f': p.f, 'line_no': p.line_no}) OVER w AS kept
  FROM order_parsed p LEFT JOIN stores s ON p.store = s.store
  WINDOW w AS (PARTITION BY connected_id, order_id, ordered_at ORDER BY p.src, p.f, p.line_no)
  UNION ALL
  SELECT 'meetup', src, f, line_no, NULL, NULL, row_number() OVER w, first({'src': src, 'f': f, 'line_no': line_no}) OVER w
  FROM meetup_kept
  WINDOW w AS (PARTITION BY event_id, event_day, event_time, connected_id, member_id, store, company, meetup_type,
                            status, cancel_note, reservation_reason, grade, enrollment_year_month, reservation_day,
                            graduation_year_month, university, bunri, faculty, major, gender, hometown, satisfaction,
                            reservation_way, pickup, bukatsu_id ORDER BY src, f, line_no)
  UNION ALL
  SELECT 'meetup', 1, coalesce(file_name, ''), line_no, 'excluded', NULL, 1, NULL FROM meetup_reservations
  WHERE source = 'sheet' AND event_id IN (SELECT meetup_id FROM meetup_exclusions WHERE meetup_id IS NOT NULL)
  UNION ALL
  SELECT 'event', src, f, line_no, NULL,
         CASE WHEN event_day IS NULL OR NOT coalesce(regexp_matches(start_time, '^\d{1,2}:\d{2}$'), false)
                   OR try_strptime(start_time, '%H:%M') IS NULL THEN 'no_start' END,
         row_number() OVER w, first({'src': src, 'f': f, 'line_no': line_no}) OVER w
  FROM event_kept
  WINDOW w AS (PARTITION BY event_id, event_day, start_time, end_time, company, store, status, event_type,
                            company_attendance, student_attendance_max, target, meetup_type, student_reserved,
                            student_attendance, created_at, canceled_at, pickup ORDER BY src, f, line_no)
  UNION ALL
  SELECT 'event', 1, coalesce(file_name, ''), line_no, 'no_id', NULL, 1, NULL FROM hosted_events
  WHERE source = 'sheet' AND event_id IS NULL)
