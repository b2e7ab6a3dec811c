order_parsed AS (
  SELECT order_id, connected_id, store, group_label AS "group", university, grade, graduation_year,
         faculty, type, drink,
         CASE WHEN regexp_matches(registered_at, '^\d{4}[-/]\d{1,2}[-/]\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2})?)?$')
              THEN try_strptime(replace(replace(registered_at, '/', '-'), 'T', ' '),
                                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END AS ordered_at,
         CASE WHEN source = 'sheet' THEN 1 ELSE 0 END AS src, coalesce(file_name, '') AS f, line_no
  FROM drink_orders
),
order_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY connected_id, order_id, ordered_at ORDER BY src, f, line_no) AS rn
    FROM order_parsed) WHERE rn = 1
),
order_rows AS (
  SELECT d.order_id, d.ordered_at, s.store_code, d.store, d.connected_id,
         CASE WHEN d.connected_id IS NOT NULL
              THEN row_number() OVER (PARTITION BY d.connected_id ORDER BY d.src, d.f, d.line_no) END AS visit_count,
         d."group", d.grade, d.graduation_year,
         replace(replace(replace(d.university, ' /', ''), '大学 ', '大学'), 'その他 ', 'その他') AS university,
         d.faculty, d.type,
         coalesce(strftime(d.ordered_at, '%Y-%m-%d'), 'NaT') || '_' || d.connected_id || '_'
           || coalesce(CAST(s.store_code AS VARCHAR), 'nan') AS DU_id,
         d.drink, d.src, d.f, d.line_no
  FROM order_dedup d LEFT JOIN stores s ON d.store = s.store
)
