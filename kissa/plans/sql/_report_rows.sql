form_marked AS (
  SELECT *, CASE WHEN kind = 'page_break'
                 THEN coalesce(CAST(nullif(regexp_extract(translate(coalesce(title, ''), '０１２３４５６７８９', '0123456789'), '\d+'), '') AS BIGINT), 0) END AS brk
  FROM form_items
),
form_section_rows AS (
  SELECT position, question_id, title, coalesce(last_value(brk IGNORE NULLS) OVER (ORDER BY position
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS section, kind
  FROM form_marked
),
common_q AS (
  SELECT title, arg_min(question_id, position) AS question_id FROM form_section_rows
  WHERE kind = 'question' AND section = 0 GROUP BY title
),
report_answers AS (
  SELECT response_id, a.question_id AS question_id,
         CASE WHEN a.question_id IS NULL THEN NULL ELSE coalesce(a.text_values[1], '') END AS value
  FROM (SELECT response_id, unnest(answers) AS a FROM form_responses)
),
report_pivot AS (
  SELECT f.response_id, f.create_time,
    max(CASE WHEN q.title = '店舗名（シフトインした店舗）' THEN ra.value END) AS store,
    max(CASE WHEN q.title = 'スタッフナンバー（7桁）' THEN ra.value END) AS staff_number,
    max(CASE WHEN q.title = 'スタッフ名（フルネーム）' THEN ra.value END) AS staff_name,
    max(CASE WHEN q.title = 'シフトイン日時' THEN ra.value END) AS shift_in,
    max(CASE WHEN q.title = '接客数' THEN ra.value END) AS customer_count,
    max(CASE WHEN q.title = '対象数' THEN ra.value END) AS target_count,
    max(CASE WHEN q.title = '未告知数' THEN ra.value END) AS non_announcement,
    max(CASE WHEN q.title = '誘致数' THEN ra.value END) AS invitation,
    max(CASE WHEN q.title = '非接客時間（OP / CL / 貸切 / 席利用シフト）' THEN ra.value END) AS non_serving_time,
    max(CASE WHEN q.title = '接客時間（日中 / PICSシフト）' THEN ra.value END) AS serving_time
  FROM form_responses f
  LEFT JOIN report_answers ra ON ra.response_id = f.response_id
  LEFT JOIN common_q q ON q.question_id = ra.question_id
  GROUP BY f.response_id, f.create_time
),
report_typed AS (
  SELECT p.response_id AS responseId, timezone('Asia/Tokyo', CAST(p.create_time AS TIMESTAMPTZ)) AS ts_local,
         s.store_code, p.store,
         CAST(trunc(CAST(p.staff_number AS DOUBLE)) AS BIGINT) AS staff_number,
         regexp_replace(p.staff_name, '[ 　]+', '', 'g') AS staff_name,
         p.shift_in,
         CAST(trunc(CAST(p.customer_count AS DOUBLE)) AS BIGINT) AS customer_count,
         CAST(trunc(CAST(p.target_count AS DOUBLE)) AS BIGINT) AS target_count,
         CAST(trunc(CAST(p.non_announcement AS DOUBLE)) AS BIGINT) AS non_announcement,
         coalesce(CAST(trunc(try_cast(p.invitation AS DOUBLE)) AS BIGINT), 0) AS invitation
  FROM report_pivot p LEFT JOIN stores s ON p.store = s.store
),
report_shift AS (
  SELECT *, CASE
      WHEN shift_in IS NULL THEN NULL
      WHEN len(string_split_regex(trim(shift_in), '\s+')) = 2 AND length(shift_in) - length(replace(shift_in, '-', '')) = 2
        THEN CASE WHEN regexp_matches(shift_in, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}$')
                  THEN try_strptime(shift_in, '%Y-%m-%d %H:%M') END
      ELSE CASE WHEN regexp_matches(CAST(year(ts_local) AS VARCHAR) || '-' || shift_in, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}$')
                THEN try_strptime(CAST(year(ts_local) AS VARCHAR) || '-' || shift_in, '%Y-%m-%d %H:%M') END
    END AS shift_in_at
  FROM report_typed
),
report_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shift_in_at, staff_number ORDER BY ts_local DESC, responseId DESC) AS rn
    FROM report_shift) WHERE rn = 1
),
report_rows AS (
  SELECT responseId, date_trunc('second', ts_local) AS "timestamp", store_code, store, staff_number, staff_name,
         shift_in_at AS "shift-in_at", customer_count, target_count, non_announcement AS "non-announcement", invitation
  FROM report_latest WHERE shift_in_at <= date_trunc('second', ts_local)
)
