-- with: order_rows meetup_rows sheet_rows
SELECT p.connected_id,
       coalesce((SELECT count(*) FROM brochure_rows b WHERE b.member_id IN
                   (SELECT member_id FROM meetup_rows x WHERE x.connected_id = p.connected_id)), 0) AS brochures,
       coalesce((SELECT count(*) FROM meetup_rows m WHERE m.connected_id = p.connected_id), 0) AS reservations,
       coalesce((SELECT sum(attendance) FROM meetup_rows m WHERE m.connected_id = p.connected_id), 0) AS attended,
       coalesce((SELECT count(DISTINCT DU_id) FROM order_rows o WHERE o.connected_id = p.connected_id), 0) AS person_days
FROM (SELECT connected_id FROM order_rows WHERE connected_id IS NOT NULL
      UNION SELECT connected_id FROM meetup_rows WHERE connected_id IS NOT NULL) p
