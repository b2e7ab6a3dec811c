-- with: event_rows meetup_rows sheet_rows
SELECT company, fiscal_year, count(DISTINCT e) AS events, count(*) FILTER (kind = 'M') AS attended,
       count(DISTINCT m) AS attendees, count(*) FILTER (kind = 'B') AS brochures, count(DISTINCT b) AS requesters,
       coalesce(len(list_intersect(list(DISTINCT m) FILTER (m IS NOT NULL), list(DISTINCT b) FILTER (b IS NOT NULL))), 0)
         AS responded_to_both
FROM (
  SELECT company, year(start_at - INTERVAL 3 MONTH) AS fiscal_year, 'E' AS kind, event_id AS e, NULL AS m, NULL AS b
  FROM event_rows WHERE status = '開催済み'
  UNION ALL
  SELECT company, year(start_at - INTERVAL 3 MONTH), 'M', NULL, member_id, NULL FROM meetup_rows WHERE attendance = 1
  UNION ALL
  SELECT company, year(date - INTERVAL 3 MONTH), 'B', NULL, NULL, nullif(member_id, 0) FROM brochure_rows)
WHERE company IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL
