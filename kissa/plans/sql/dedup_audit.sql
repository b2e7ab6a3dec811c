-- with: order_rows meetup_rows event_rows report_rows
SELECT 'order' AS feed, (SELECT count(*) FROM drink_orders) AS rows_in, (SELECT count(*) FROM order_rows) AS rows_out
UNION ALL SELECT 'meetup', (SELECT count(*) FROM meetup_kept), (SELECT count(*) FROM meetup_rows)
UNION ALL SELECT 'event', (SELECT count(*) FROM event_kept), (SELECT count(*) FROM event_dedup)
UNION ALL SELECT 'goal', (SELECT count(*) FROM daily_targets),
                 (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (tab, sheet_row) FROM daily_targets))
UNION ALL SELECT 'report', (SELECT count(*) FROM form_responses), (SELECT count(*) FROM report_latest)
