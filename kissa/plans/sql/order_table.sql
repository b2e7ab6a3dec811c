-- with: order_rows
SELECT order_id, ordered_at, store_code, store, connected_id, visit_count, "group", grade, graduation_year,
       university, faculty, type, DU_id, drink
FROM order_rows WHERE store_code < 500
