-- with: report_rows
SELECT * FROM report_pivot
