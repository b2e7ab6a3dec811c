-- with: report_rows
SELECT * FROM report_rows
