-- with: meetup_rows report_rows sheet_rows
SELECT DISTINCT feed, store FROM (
  SELECT 'order' AS feed, store FROM drink_orders
  UNION ALL SELECT 'meetup', store FROM meetup_kept
  UNION ALL SELECT 'shiruru', store FROM brochure_actions WHERE action = 'パンフレットがほしい'
  UNION ALL SELECT 'goal', store FROM goal_resolved WHERE store_code = 0
  UNION ALL SELECT 'report', store FROM report_pivot)
WHERE store IS NOT NULL AND store NOT IN (SELECT store FROM stores)
