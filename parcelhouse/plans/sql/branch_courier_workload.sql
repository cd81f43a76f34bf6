SELECT c.branch_id AS home_branch_id, CAST(count(DISTINCT f.courier_key) AS BIGINT) AS couriers,
  CAST(count(*) AS BIGINT) AS shipments, count(*) / count(DISTINCT f.courier_key) AS shipments_per_courier,
  CAST(count(*) FILTER (WHERE o.branch_id = c.branch_id) AS BIGINT) AS home_pickups
FROM fact f JOIN dim_courier c ON f.courier_key = c.courier_key
LEFT JOIN dim_branch o ON f.origin_branch_key = o.branch_key
GROUP BY c.branch_id
