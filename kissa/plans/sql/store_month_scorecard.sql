-- with: order_rows meetup_rows sheet_rows
SELECT month, store_code,
       CASE WHEN kpi_du = 0 THEN NULL ELSE DU / kpi_du END AS du_rate,
       CASE WHEN kpi_meetup = 0 THEN NULL ELSE attendance_point / kpi_meetup END AS meetup_rate,
       CASE WHEN kpi_shiruru = 0 THEN NULL ELSE shiruru_distribution / kpi_shiruru END AS shiruru_rate,
       CASE WHEN kpi_mcs = 0 THEN NULL ELSE viewing / kpi_mcs END AS mcs_rate
FROM ({monthly_store_mart})
