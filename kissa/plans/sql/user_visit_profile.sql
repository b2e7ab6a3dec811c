-- with: order_rows
SELECT connected_id, count(DU_id) AS visit, min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at,
       arg_min(store_code, (src, f, line_no)) FILTER (WHERE store_code IS NOT NULL) AS store_code,
       arg_max(grade, (src, f, line_no)) FILTER (WHERE grade IS NOT NULL) AS grade,
       arg_max(university, (src, f, line_no)) FILTER (WHERE university IS NOT NULL) AS university,
       arg_max(faculty, (src, f, line_no)) FILTER (WHERE faculty IS NOT NULL) AS faculty
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY DU_id ORDER BY src, f, line_no) AS rn
                     FROM order_rows WHERE connected_id IS NOT NULL) WHERE rn = 1)
GROUP BY connected_id
