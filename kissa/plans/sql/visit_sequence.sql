-- with: order_rows
SELECT connected_id, order_id, ordered_at, visit_count FROM order_rows
