-- with: meetup_rows
SELECT reservation_id, start_at, end_at, event_id, connected_id, member_id, store_code, store, company, meetup_type,
       attendance, planned_attendance, cancell, no_show, reservation_reason, grade, enrollment_year_month,
       reservation_day, graduation_year_month, university, bunri, faculty, major, gender, hometown, satisfaction,
       reservation_way, pickup_flag, bukatsu_id, bukatsu, goal_attendance
FROM meetup_rows
