-- with: meetup_rows
SELECT grade, gender, meetup_type, count(*) AS reservations, sum(cancell) AS cancels, sum(no_show) AS no_shows,
       sum(no_show) / count(*) AS no_show_rate
FROM meetup_rows GROUP BY ALL
