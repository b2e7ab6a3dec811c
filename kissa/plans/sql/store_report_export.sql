-- with: report_rows
SELECT store_code, responseId, header, question_id, value FROM (
  SELECT r.store_code, r.responseId, h.header, CAST(NULL AS VARCHAR) AS question_id, h.value
  FROM report_rows r, LATERAL (VALUES
    ('responseId', r.responseId), ('timestamp', strftime(r."timestamp", '%Y-%m-%d %H:%M:%S')),
    ('店舗番号', CAST(r.store_code AS VARCHAR)), ('店舗', r.store), ('スタッフナンバー', CAST(r.staff_number AS VARCHAR)),
    ('スタッフ名', r.staff_name), ('シフトイン日時', strftime(r."shift-in_at", '%Y-%m-%d %H:%M:%S')),
    ('接客数', CAST(r.customer_count AS VARCHAR)), ('対象数', CAST(r.target_count AS VARCHAR)),
    ('未告知数', CAST(r."non-announcement" AS VARCHAR)), ('誘致数', CAST(r.invitation AS VARCHAR))) h(header, value)
  WHERE r.store_code IS NOT NULL
  UNION ALL
  SELECT r.store_code, r.responseId, q.title AS header, q.question_id, a.value
  FROM report_rows r
  JOIN form_section_rows q ON q.kind = 'question' AND q.section = r.store_code
   AND q.question_id IN (SELECT question_id FROM report_answers)
  LEFT JOIN report_answers a ON a.response_id = r.responseId AND a.question_id = q.question_id
  WHERE r.store_code IS NOT NULL)
