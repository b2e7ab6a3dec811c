-- with: order_rows sheet_rows
SELECT date, store_code,
       CAST(sum(du) OVER w AS BIGINT) AS mtd_visit_du, sum(goal) OVER w AS mtd_du_goal,
       sum(goal) OVER w - sum(du) OVER w AS gap
FROM (SELECT coalesce(a.date, g.date) AS date, coalesce(a.store_code, g.store_code) AS store_code,
             coalesce(a.du, 0) AS du, coalesce(g.goal, 0.0) AS goal
      FROM (SELECT CAST(ordered_at AS DATE) AS date, store_code, count(DISTINCT connected_id) AS du FROM order_rows
            WHERE ordered_at IS NOT NULL AND store_code > 0 AND store_code < 500 AND store_code NOT IN (117, 120)
            GROUP BY ALL) a
      FULL OUTER JOIN (SELECT target_day AS date, store_code, sum(coalesce(DU_goal, 0.0)) AS goal FROM goal_rows
                       WHERE store_code > 0 AND store_code < 500 AND store_code NOT IN (117, 120) GROUP BY ALL) g
        ON a.date = g.date AND a.store_code = g.store_code)
WINDOW w AS (PARTITION BY store_code, date_trunc('month', date) ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
