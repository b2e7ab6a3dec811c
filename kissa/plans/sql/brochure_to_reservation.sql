-- with: meetup_rows sheet_rows
SELECT CAST(date_trunc('month', b.date) AS DATE) AS month, count(*) AS requests,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM meetup_rows m WHERE m.member_id = b.member_id
           AND m.start_at > b.date AND m.start_at <= b.date + INTERVAL 60 DAY)) AS followed
FROM brochure_rows b WHERE b.member_id <> 0 AND b.date IS NOT NULL
GROUP BY ALL
