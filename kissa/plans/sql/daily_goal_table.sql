-- with: sheet_rows
SELECT * FROM goal_rows
