-- with: report_rows
SELECT position, question_id, title, section FROM form_section_rows WHERE kind = 'question'
