-- with: sheet_rows
SELECT * FROM monthly_goal_rows
