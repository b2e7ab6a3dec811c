-- with: meetup_rows
SELECT connected_id, sum(attendance) AS attendance, count(cancel_note) AS cancel,
       min(start_at) AS first_event_datetime, max(start_at) AS last_event_datetime,
       (SELECT store_code FROM meetup_rows i WHERE i.connected_id = o.connected_id AND i.store_code IS NOT NULL
        GROUP BY store_code ORDER BY count(*) DESC, store_code LIMIT 1) AS store_code,
       arg_max(university, (src, f, line_no)) FILTER (WHERE university IS NOT NULL) AS university,
       arg_max(faculty, (src, f, line_no)) FILTER (WHERE faculty IS NOT NULL) AS faculty,
       arg_max(grade, (src, f, line_no)) FILTER (WHERE grade IS NOT NULL) AS grade
FROM meetup_rows o WHERE connected_id IS NOT NULL GROUP BY connected_id
