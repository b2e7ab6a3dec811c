anchor AS (
  SELECT make_timestamp(year(max(ordered_at)), 4, 1, 0, 0, 0) AS t FROM order_rows
)
