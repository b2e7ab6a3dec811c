period AS (
  SELECT date_trunc('month', max(ordered_at)) - INTERVAL 2 MONTH AS s,
         date_trunc('month', max(ordered_at)) + INTERVAL 1 MONTH AS t
  FROM order_rows
)
