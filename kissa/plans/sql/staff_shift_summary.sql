-- with: report_rows
SELECT a.staff_number, a.month, a.shifts, a.customers, a.targets, a.invitations, m.store_code, a.staff_name
FROM (SELECT staff_number, CAST(date_trunc('month', "shift-in_at") AS DATE) AS month, count(*) AS shifts,
             sum(customer_count) AS customers, sum(target_count) AS targets, sum(invitation) AS invitations,
             arg_max(staff_name, ("timestamp", responseId)) AS staff_name
      FROM report_rows GROUP BY 1, 2) a
LEFT JOIN (SELECT staff_number, month, store_code FROM (
             SELECT staff_number, month, store_code,
                    row_number() OVER (PARTITION BY staff_number, month ORDER BY n DESC, store_code) AS rk
             FROM (SELECT staff_number, CAST(date_trunc('month', "shift-in_at") AS DATE) AS month, store_code,
                          count(*) AS n
                   FROM report_rows WHERE store_code IS NOT NULL GROUP BY 1, 2, 3)) WHERE rk = 1) m
  ON a.staff_number = m.staff_number AND a.month IS NOT DISTINCT FROM m.month
